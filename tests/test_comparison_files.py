"""Comparison files with differing headers."""

from cohortlens.plans.comparison_files import ingest_comparisons


def test_columns_are_found_by_name(spark, tmp_path):
    """Made-up files: as named, upper case in another order, without two columns, and without lines."""
    files = {
        "a": 'model,auc_roc,accuracy,precision,recall,log_loss,best_params\n rf ,0.9,N/A,1,1,0.3,"{""C"": 1, ""g"": null}"\nsvm,0.95,1,1,1,0.3,\nx,1,1,1,1,nan,\n',
        "b": "LOG_LOSS, Recall,PRECISION,ACCURACY,AUC_ROC,MODEL\n2e-1,1,1,1,0.5,xgb\n",
        "c": "model,auc_roc,accuracy,precision\nrf,1,1,1\n",
        "d": "model,auc_roc,accuracy,precision,recall,log_loss\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    found = {r.file[-5]: tuple(r)[1:] for r in ingest_comparisons(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert found == {
        "a": (True, [], 3, "SVM", 0.3), "b": (True, [], 1, "XGB", 0.2), "c": (False, ["recall", "log_loss"], 1, None, None), "d": (True, [], 0, None, None),
    }
    lines = spark.read.parquet(str(tmp_path / "out/lines")).collect()
    assert sorted(r.model for r in lines) == ["RF", "SVM", "X", "XGB"]
    assert {r.best_params for r in lines if r.model == "RF"} == {'{"C": 1, "g": null}'}
    assert [r.missing_columns for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [["recall", "log_loss"]]

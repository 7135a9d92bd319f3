"""Parameter values keep their text, and streams read tables stored as folders of files."""

import os
from cohortlens.streaming import jobs as SJ


def test_stream_reads_a_folder_of_part_files(spark, sf_tiny, tmp_path):
    panels = spark.read.parquet(os.path.join(sf_tiny, "panels.parquet"))
    panels.repartition(2).write.parquet(str(tmp_path / "panels.parquet"))
    got = SJ.stream_class_balance(spark, str(tmp_path), str(tmp_path / "state")).collect()
    want = panels.groupBy("diagnosed_pa").count().collect()
    assert {(r["diagnosed_pa"], r["n"]) for r in got} == {(r["diagnosed_pa"], r["count"]) for r in want}

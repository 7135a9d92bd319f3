"""CSV reading with missing-value tokens and inferred types; profile JSON round trip."""

import os
from cohortlens.sources.tables import read_csv_table


def test_csv_tokens_and_types(spark, tmp_path):
    # Made-up rows exercising the missing-value tokens and each inferred type.
    text = "id,score,flag,name,empty\n1,0.5,true,a,\n2,NA,False,N/A,NULL\n3,1e-3,,nan,\n"
    path = tmp_path / "t.csv"
    path.write_text(text)
    df = read_csv_table(spark, str(path))
    types = dict(df.dtypes)
    assert types == {"id": "bigint", "score": "double", "flag": "boolean", "name": "string", "empty": "double"}
    rows = df.orderBy("id").collect()
    assert rows[1].score is None and rows[1].name is None and rows[2].flag is None and rows[0].flag is True
    assert rows[2].score == 1e-3

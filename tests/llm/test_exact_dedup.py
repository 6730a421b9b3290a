import pytest
from pyspark.sql import functions as F

from riskframe.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicate_documents, exact_duplicates
from tests.oracle import duck

SCHEMA = "doc_id long, text string, keep_id string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    con = duck(data)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
    want = sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_duplicate_documents(spark, data).collect()) == want


def test_odd_rows_and_shared_hashes(spark):
    rows = [(1, "Ab", "x"), (2, "aB", "x"), (3, "äb", "x"), (4, "Äb", "x"), (5, None, "x"), (6, "", "x"), (7, "ab ", None), (7, "ab ", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = {1: (1, 2, True), 2: (1, 2, False), 3: (3, 1, True), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False), 7: (7, 2, True)}
    # The second run gives every text the same hash, so only the texts themselves tell groups apart.
    for options in ({}, {"hashed": lambda text: F.substring(text, 1, 0)}):
        got = exact_duplicates(docs, **options).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert exact_duplicates(docs.limit(0)).collect() == []

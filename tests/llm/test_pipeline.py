from corpus_pipeline import STAGES, run
from riskframe.llm.exact_dedup import exact_duplicates


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in run(spark, odd).collect()}
    assert 0.6 * len(texts) < len(got) < len(texts)
    assert all(r.ids and r.decoded for r in got.values())
    kept = exact_duplicates(docs.where(docs.doc_id.isin(list(got)))).where("not kept").count()
    assert kept == 0


def test_stages_keep_columns_and_odd_rows(spark, odd):
    # Columns named like those that the operators add must come through unchanged.
    rows = [(1, None, "en", "a", "x"), (2, "", "en", "a", "x"), (3, "12 34", None, "a", "x"), (4, "Plain words here.", "en", None, "y"),
            (5, "plain Words here.", "en", "a", "z"), (6, "other text " * 30_000, "en", "a", None),
            (7, "A row that is there twice.", "en", "a", None), (7, "A row that is there twice.", "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep_id string")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).collect() == []
        docs = stage(spark, docs, odd)
        assert docs.columns == ["doc_id", "text", "lang", "source", "keep_id"]
    assert sorted(r.doc_id for r in docs.collect()) == [4, 6, 7]
    assert sorted(r.doc_id for r in STAGES[-1][1](spark, docs, odd).collect()) == [4, 6, 7]


def test_texts_that_share_an_id_are_judged_apart(spark, odd):
    rows = [(1, "the same text"), (2, "The same text"), (2, "quite another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, dict(STAGES)["exact copies"](spark, docs, odd).collect())) == [rows[0], rows[2]]

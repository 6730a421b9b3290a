import pytest
from pyspark.sql import functions as F

from riskframe.llm.quality import document_quality, score_quality


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rows = score_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id").select("good", labels.quality.alias("label")).collect()
    right = {k: [r.good == (k == 1) for r in rows if r.label == k] for k in (0, 1)}
    assert min(map(len, right.values())) > 10
    assert sum(right[1]) / len(right[1]) > 0.97 and sum(right[0]) / len(right[0]) > 0.8
    assert document_quality(spark, sf001).count() == docs.count()


def test_sparse_sites_lean_on_their_parents(spark):
    good, bad = "some plain words stand here in a line", "### ### $$$ | | ### ###"
    fine = [(i < 200) != (i % 10 == 9) for i in range(400)]  # nine in ten on a, one in ten on b
    rows = [(i, good if fine[i] else bad, "a" if i < 200 else "b", "p") for i in range(400)]
    rows += [(400, good, "b", "q"), (401, good, "c", None), (402, None, None, "p"), (403, "", "a", "p"), (404, " ".join([bad] * 20_000), "d", "p"), (0, good, "a", "p")]
    docs = spark.createDataFrame([r + (0.5,) for r in rows], "doc_id long, text string, source string, lang string, quality double")
    labels = spark.createDataFrame([(i, int(fine[i])) for i in range(0, 400, 3)] + [(1, None), (2, 7)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == 405 and score_quality(docs, labels).count() == len(rows)
    assert got[1].good and not got[201].good and not got[404].good
    site = {k: got[i].site_quality for k, i in {"a": 1, "b": 201, "b/q": 400, "c": 401}.items()}
    assert site["b"] < 0.2 and site["a"] > 0.8
    assert site["b"] <= site["b/q"] < 0.7  # one good text does not make a good path on a bad host
    assert 0.5 < site["c"] < got[401].evidence  # one good text alone: between the corpus and its own evidence
    assert all(r.quality == pytest.approx(0.5) for r in score_quality(docs, labels.limit(0)).collect())
    assert score_quality(docs.limit(0), labels).collect() == []

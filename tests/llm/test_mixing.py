import re

import pytest
from pyspark.sql import functions as F

from riskframe.llm.mixing import mixed, mixed_documents, repeated, share_out, word_count


def reshared(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Targets by sharing the rest again and again until no source is above its limit."""
    full, targets = set(), [0.0] * len(sizes)
    while True:
        open_ones = [i for i in range(len(sizes)) if i not in full]
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        for i in open_ones:
            targets[i] = rest * weights[i] / sum(weights[j] for j in open_ones)
        over = {i for i in open_ones if targets[i] > most * sizes[i]}
        for i in over:
            targets[i] = most * sizes[i]
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 2, 1000, 5], [0, 7, 0, 900, 40, 40], [0, 0]])
def test_targets_equal_repeated_resharing(spark, sizes):
    weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(range(len(sizes)), sizes, weights)), "at long, source_size long, weight double")
    got = [r.target for r in share_out(rows).orderBy("at").collect()]
    assert got == pytest.approx(reshared(sizes, weights, 3) if sum(sizes) else [0.0] * len(sizes))


def test_words_are_runs_between_ascii_spaces(spark):
    texts = ["", None, " \t\n", " a  b\x0bc\r", "a b c", "x\x1fy", "é 漢字 \U0001f600"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    want = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert [r.n for r in rows.select(word_count(F.col("text")).alias("n")).collect()] == want


def test_taken_words_are_close_to_targets_and_reruns_agree(spark, sf001):
    mix = mixed_documents(spark, sf001)
    rows = mix.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixed_documents(spark, sf001).collect()))
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        # Off by no more than the longest text, drawn by chance.
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)


def test_odd_rows(spark):
    rows = [(1, "a b", None, 9), (2, None, "x", 9), (3, "", "x", 9), (4, "w " * 50, "y", 9), (4, "w " * 50, "y", 9), (None, "c", "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = mixed(docs).collect()
    assert sorted((r.size, r.source_size, r.source or "") for r in mix) == [(0, 0, "x"), (0, 0, "x"), (1, 1, ""), (2, 2, ""), (50, 100, "y"), (50, 100, "y")]
    assert all(0 <= r.copies <= 3 for r in mix)
    assert mixed(docs.limit(0)).collect() == []


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(i, "one two", "ab"[i % 8 == 0]) for i in range(80)], "doc_id long, text string, source string")
    copies = mixed(docs, weights=(1, 5))
    want = sorted(r.doc_id for r in copies.collect() for _ in range(r.copies))
    got = repeated(docs, copies)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == want

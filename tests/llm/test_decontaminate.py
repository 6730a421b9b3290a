import random
import re

import pytest

from riskframe.llm.decontaminate import contaminated_documents, find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=13):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(mine), len(hit), sorted(found)


def as_set(spans):
    return {w for a, b in spans for w in range(a, b)}


@pytest.mark.parametrize("block_bytes", [8 << 20, 150])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["Ab", "b,", "c", "dé", "e-f"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([20, 30, 14, 13, 6, 5, 40])] + [(8, ""), (9, None), (10, "zz! yy")]
    docs = [(i, text(rng.randrange(60)), None) for i in range(30)]
    docs += [(90 + i, f"zz qq {t or ''}. Zz yy", None) for i, t in items] + [(200, None, None), (201, "", "x"), (202, "... !", "x")]
    docs += [(203, "zz yy " * 30_000, None), (204, docs[3][1], None), (204, docs[3][1], None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, overlap string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_words(frame, bench, block_bytes=block_bytes).collect()
    assert len(got) == len(docs)
    for row in got:
        if row.doc_id != 203:
            assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == brute(row.text, items)
            assert len(as_set(row.overlap.spans)) == row.overlap.n_hit
        else:
            assert row.overlap.n_hit == row.overlap.n_words == 60_000
    none = find_benchmark_words(frame, bench.limit(0)).collect()
    assert {r.overlap.n_hit for r in none} == {0} and len(none) == len(docs)


def test_tables(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    rows = contaminated_documents(spark, odd).collect()
    assert len(rows) == 1000 and any(r.contaminated for r in rows)
    for r in sorted(rows, key=lambda r: -r.n_hit)[:40] + rows[:60]:
        n, hit, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))

from zlib import crc32

import numpy as np
import pytest

from riskframe.llm import ans
from riskframe.llm.bpe import load_tokenizer
from riskframe.llm.token_files import document_token_files, read_tokens, split_blocks, write_tokens


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 1_500_000])
def test_round_trip_and_checkpoints(n):
    rng = np.random.default_rng(n)
    symbols = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32)
    table = ans.FrequencyTable(np.bincount(symbols, minlength=40_001))
    block = ans.encode(symbols, table)
    assert (ans.decode(block, table) == symbols).all()
    if n > ans.LANES * ans.ROWS:
        entropy = -np.log2(np.bincount(symbols)[symbols] / n).sum() / 8
        assert len(block) < 1.05 * entropy + 5000
        assert (ans.decode(block, table, 1, 2) == symbols[ans.LANES * ans.ROWS :][: ans.LANES * ans.ROWS]).all()
        damaged = bytearray(block)
        damaged[-3] ^= 1
        with pytest.raises(ValueError):
            ans.decode(bytes(damaged), table)


def test_files(spark, tmp_path):
    tokenizer = load_tokenizer()
    rows = [(5, "Hello, World! don't", "x"), (-3, None, "x"), (9, "", "x"), (7, "é\n<|endoftext|> 12", None), (8, "long text " * 60_000, None), (7, "again", None)]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, tokens string"), f"{tmp_path}/a", tokenizer)
    got = sorted(read_tokens(spark, f"{tmp_path}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-3, 5, 7, 7, 8, 9]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    want = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    assert sorted((r.doc_id, list(np.frombuffer(r.tokens, "<u4"))) for r in got) == want
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/b", tokenizer)
    assert read_tokens(spark, f"{tmp_path}/b").collect() == []


def test_files_stay_small(spark, tmp_path):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('one two ', 50) AS text")
    write_tokens(docs, f"{tmp_path}/a", load_tokenizer(), file_tokens=2_000)
    files = spark.read.format("binaryFile").load(f"{tmp_path}/a/blocks").collect()
    tokens = [sum(int(counts.sum()) for _, counts, _ in split_blocks(f.content)) for f in files]
    assert sum(tokens) == 600 * 101 and max(tokens) < 2 * 2_000
    got = read_tokens(spark, f"{tmp_path}/a").orderBy("doc_id").collect()
    assert [r.start for r in got] == [101 * i for i in range(600)]


def test_tables(spark, odd):
    tokenizer, start = load_tokenizer(), 0
    got = {r.doc_id: tuple(r)[1:] for r in document_token_files(spark, odd).collect()}
    for r in sorted(spark.read.parquet(f"{odd}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[r.doc_id] == (start, len(ids), crc32(ids))
        start += len(ids)

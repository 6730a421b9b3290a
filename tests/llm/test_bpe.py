from hashlib import sha256

import pyarrow as pa

from riskframe.llm.bpe import WordEncoder, decode, encode, load_tokenizer, tokenized_documents

TEXTS = [
    "Hello, World!  It's\nfine\t<|endoftext|> x<|startoftext|>y", "", None, " \n ", "ß İstanbul क़ é ﬁ 12345 don't",
    "a b c\x1cd\x85e", "日本語のテキスト 🙂🙂", "A. B.. ,C", "word " * 60_000, "word " * 3, "x" * 5000,
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_same_as_library(spark):
    tokenizer = load_tokenizer()
    rows = [(i, t, "z", "z") for i, t in enumerate(TEXTS)] + [(3, TEXTS[0], "z", "z")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block string")
    got = sorted(decode(encode(docs, tokenizer), tokenizer).collect(), key=lambda r: (r.doc_id, r.ids))
    want = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows)
    assert [(r.doc_id, r.ids) for r in got] == want
    assert [r.decoded for r in got] == [tokenizer.decode(ids, skip_special_tokens=False) for _, ids in want]
    at_once = encode(docs, tokenizer, decoded=True).collect()
    assert sorted(map(tuple, at_once)) == [tuple(r) for r in got]
    assert encode(docs.limit(0), tokenizer).collect() == encode(docs.limit(0), tokenizer, decoded=True).collect() == []


def test_unknown_ids(spark):
    tokenizer = load_tokenizer()
    frame = spark.createDataFrame([(1, [320, None, 999_999, -1, 321]), (2, []), (3, None)], "k int, ids array<int>")
    got = {r.k: r.decoded for r in decode(frame, tokenizer).collect()}
    assert got == {1: tokenizer.decode([320, 321], skip_special_tokens=False), 2: "", 3: None}


def test_tables(spark, odd):
    tokenizer = load_tokenizer()
    got = {r.doc_id: r for r in tokenized_documents(spark, odd).collect()}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[r.doc_id])[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_words_with_marks():
    tokenizer = load_tokenizer()
    encoder = WordEncoder(tokenizer.to_str())
    letters = ["", "dog", "ÉTÉ", "don't", "x×y", "ªº", "startoftext", "a1", "é̸", "<|endoftext|"]
    marks = ["", ".", "***", "'s", "'", "?!\"", "|>", "<|endoftext|>", "…", "≠"]
    words = [a + b for a in letters for b in marks]
    sizes, ids = encoder(pa.array(words))
    want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]

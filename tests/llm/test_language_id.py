import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm.language_id import ByteModels, document_languages, held_out, identify_languages, train


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def brute_code_length(samples: list[bytes], text: bytes) -> float:
    """Bits of a text, one byte at a time, with counts looked up by context."""
    counts: dict = {}
    for sample in samples:
        data = b"\n\n\n" + sample
        for i in range(3, len(data)):
            for order in range(4):
                counts.setdefault(data[i - order : i], {}).setdefault(data[i], 0)
                counts[data[i - order : i]][data[i]] += 1

    def chances(context: bytes) -> list[float]:
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        seen = counts.get(context)
        if not seen:
            return shorter
        total, left = sum(seen.values()) + len(seen), sum(p for b, p in enumerate(shorter) if b not in seen)
        return [seen[b] / total if b in seen else len(seen) / total * p / left for b, p in enumerate(shorter)]

    data = b"\n\n\n" + text
    return -sum(math.log2(chances(data[i - 3 : i])[data[i]]) for i in range(3, len(data)))


def test_code_lengths_and_odd_texts(spark):
    learned = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "a hat that fits", "en"), (4, None, "fr"), (5, "no label", None)]
    models = train(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert models.languages == ["de", "en"]
    text = "that dog is ünter the hat"
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "12 + 3", None), (5, "Katze " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    got = {r.doc_id: r.language for r in identify_languages(docs, models).collect()}
    bits = brute_code_length([b"the cat and the dog", b"a hat that fits"], text.encode())
    assert got[1].lang_pred == "en" and got[1].bits_per_byte == pytest.approx(bits / len(text.encode()), rel=1e-4)
    assert [got[i].lang_pred for i in (2, 3, 4, 5)] == ["und", "und", "und", "de"]
    assert got[2].score == 0
    empty = train(docs.limit(0).withColumn("lang", F.lit("en")))
    assert {r.language.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
    assert docs.where(held_out()).count() < 5


def test_more_languages_leave_a_model_as_it_is():
    rng = np.random.default_rng(3)
    # Made-up languages: each has its own letters in every run of four bytes.
    letters = [rng.integers(97, 123, 6) for _ in range(40)]
    grams = [np.unique(rng.choice(own, (600, 4)) @ 256 ** np.arange(4)) for own in letters]
    counts = pd.concat([pd.DataFrame({"language": f"l{i:02}", "gram": g, "n": rng.integers(1, 9, len(g))}) for i, g in enumerate(grams)])
    texts = pa.array(["".join(map(chr, rng.choice(own, 50))) for own in letters])
    together = ByteModels(counts, contexts=100).code_lengths(texts)
    assert (together.argmin(1) == np.arange(40)).mean() > 0.9
    for i in (0, 17, 39):
        alone = ByteModels(counts[counts.language == f"l{i:02}"], contexts=100).code_lengths(texts)
        assert np.allclose(alone[:, 0], together[:, i])

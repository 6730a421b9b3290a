"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes is counted on
labelled texts and then frozen.  The probability of the next byte comes from
the longest known context; bytes not seen there escape to the next shorter
one, without those already ruled out, down to equal chances for all 256.
A text's exact code length under each language is the sum over all its bytes,
and the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import keyed_uniform
from riskframe.llm.common import annotate, chunks, filled_text
from riskframe.sources.tables import read_table

UNKNOWN = "und"
ORDER = 3  # bytes of context
PAD = "\n" * ORDER  # context of a text's first bytes
LETTER = r"\p{L}"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context of three bytes, next byte, first position of each text) over
    texts that are not empty."""
    padded = pc.binary_join_element_wise(PAD, texts, "")
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    ends = np.frombuffer(padded.buffers()[1], np.int32)[: len(texts) + 1]
    data = data[ends[0] : ends[-1]]
    wide = data.astype(np.uint32)
    context = (wide[:-3] << 16) | (wide[1:-2] << 8) | wide[2:-1]
    real = np.ones(len(context), bool)
    starts = ends[1:-1] - ends[0]
    for back in range(1, ORDER + 1):
        real[starts - back] = False
    sizes = np.diff(ends) - ORDER
    return context[real], data[3:][real], np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def count_grams(labelled: DataFrame, language: str, text: str) -> DataFrame:
    """(language, gram, n): how often each run of four bytes occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                labels = part.column(language)
                for value in labels.unique().to_pylist():
                    texts = filled_text(part.filter(pc.equal(labels, value)).column(text))
                    texts = texts.filter(pc.greater(pc.binary_length(texts), 0))
                    if len(texts):
                        context, byte, _ = _grams(texts)
                        grams, n = np.unique((context.astype(np.int64) << 8) | byte, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([value] * len(grams)), pa.array(grams), pa.array(n.astype(np.int64))],
                            ["language", "gram", "n"],
                        )

    counted = labelled.select(language, text).mapInArrow(run, "language string, gram long, n long")
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-byte chances in each context, from its own counts and, for bytes
    that it has not seen, from the chances in the next shorter context.
    The escape gets as much weight as there are different bytes seen."""
    seen = counts > 0
    unseen = np.where(seen, 0, shorter)
    left = unseen.sum(1, keepdims=True)
    total = counts.sum(1, keepdims=True)
    escape = np.where(left > 0, seen.sum(1, keepdims=True), 0)
    escaped = escape * unseen / np.maximum(left, 1e-30)
    return np.where(total > 0, (counts + escaped) / np.maximum(total + escape, 1), shorter).astype(np.float32)


def _frequent(run: pd.DataFrame, order: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent contexts of ``order`` bytes, in order, and how often
    each byte follows them."""
    context, byte = np.divmod(run.gram.to_numpy(np.int64), 256)
    n = run.n.to_numpy(np.int64)
    found, where = np.unique(context % 256**order, return_inverse=True)
    kept = np.sort(np.argsort(-np.bincount(where, n), kind="stable")[:most])
    place = np.full(len(found), -1)
    place[kept] = np.arange(len(kept))
    known = place[where] >= 0
    table = np.zeros((len(kept), 256), np.float32)
    np.add.at(table, (place[where][known], byte[known]), n[known])
    return found[kept], table


class ByteModels:
    """Frozen code lengths: for every context and next byte, the bits that
    each language needs.  Each language keeps its ``contexts`` most frequent
    contexts of each length, however many languages there are; the others use
    their shorter context."""

    def __init__(self, counts: pd.DataFrame, contexts: int = 4_000):
        self.languages = sorted(counts.language.unique())
        runs = [counts[counts.language == name] for name in self.languages]
        # Row 0 stands for no knowledge at all: equal chances.
        chances = [np.full((1, 256), 1 / 256, np.float32) for _ in runs]
        # For every byte string of the current length, the number of its longest ending
        # that any language keeps, and for that ending the row of each language.
        self.state = np.zeros(1, np.uint32)
        rows = np.zeros((len(runs), 1), np.int32)
        for order in range(ORDER + 1):
            tables = [_frequent(run, order, contexts) for run in runs]
            found = np.unique(np.concatenate([np.zeros(0, np.int64), *(kept for kept, _ in tables)]))
            new = rows[:, self.state[found % 256 ** max(order - 1, 0)]]
            for k, (kept, table) in enumerate(tables):
                at = np.searchsorted(found, kept)
                blended = _blend(table, chances[k][new[k, at]])
                new[k, at] = len(chances[k]) + np.arange(len(kept))
                chances[k] = np.concatenate([chances[k], blended])
            if order:
                self.state = np.tile(self.state, 256)
            self.state[found] = rows.shape[1] + np.arange(len(found))
            rows = np.concatenate([rows, new], axis=1)
        self.state = self.state.astype(np.min_scalar_type(rows.shape[1]))
        self.rows = rows
        self.bits = [-np.log2(x).ravel() for x in chances]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text (none empty) in each language."""
        context, byte, starts = _grams(texts)
        ending = self.state[context]
        lengths = [
            np.add.reduceat(bits[(rows[ending] << 8) | byte], starts, dtype=np.float64) for rows, bits in zip(self.rows, self.bits)
        ]
        return np.stack(lengths, axis=1)


def train(
    labelled: DataFrame, key: str = "doc_id", language: str = "lang", text: str = "text", texts_per_language: int = 1500
) -> ByteModels:
    """Count and freeze the models on about ``texts_per_language`` texts of
    each language, drawn by a hash of their key.  Only the counts of four-byte
    runs reach the driver; the sample bounds them."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(language).count().collect()}
    drawn = [
        (F.col(language) == name) & (keyed_uniform("language-sample", key) < texts_per_language / size)
        for name, size in sizes.items()
    ]
    sample = usable.where(reduce(lambda a, b: a | b, drawn, F.lit(False)))
    return ByteModels(count_grams(sample, language, text).toPandas())


def identify_languages(
    docs: DataFrame, models: ByteModels, text: str = "text", into: str = "language", keep: list[str] | None = None
) -> DataFrame:
    """Add a struct ``into`` with lang_pred, score and bits_per_byte.

    ``score`` is the chance of the predicted language against the others,
    ``bits_per_byte`` the code length under it.  A null text, a text without
    a letter, or any text when nothing was learned is ``und`` with score 0.
    Equal code lengths go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        models, texts = shared.value, filled_text(batch.column(text))
        lettered = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
        name = np.full(len(texts), UNKNOWN, object)
        score, rate = np.zeros(len(texts)), np.zeros(len(texts))
        if models.languages and lettered.any():
            chosen = texts.filter(pa.array(lettered))
            bits = models.code_lengths(chosen)
            best = bits.argmin(1)
            least = bits.min(1)
            name[lettered] = np.array(models.languages, object)[best]
            score[lettered] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            rate[lettered] = least / pc.binary_length(chosen).to_numpy()
        return [pa.array(name, pa.string()), pa.array(score), pa.array(rate)]

    return annotate(docs, into, "lang_pred string, score double, bits_per_byte double", compute, text, keep)


def held_out(key: str = "doc_id"):
    """A fixed quarter of the rows that no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that
    are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = train(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), models, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score", "language.bits_per_byte")

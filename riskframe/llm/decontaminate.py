"""Removal of benchmark passages from training texts.

A benchmark item is searched by its windows of 13 consecutive words (a
shorter item by all its words).  Every shard of documents gets an FM-index:
its words are sorted by what follows them, the preceding words are kept in a
wavelet matrix, and all windows are searched backwards at once by rank
queries.  Sampled suffix positions turn the matches into places, which are
merged into spans to remove.

Words that no item contains cannot be part of a match, so the index holds
only runs of item words that are long enough for the shortest window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import WORD_BYTES, annotate, filled_text, saved, split_words, translated
from riskframe.sources.tables import read_table

WINDOW = 13  # words
SAMPLE_EVERY = 8  # of the text positions kept in the index


class Ranks:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """A sequence of symbols with rank queries, one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, Ranks(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            a, b = ranks.ones(start), ranks.ones(at)
            start, at = np.where(up, zeros + a, start - a), np.where(up, zeros + b, at - b)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            up, a = ranks.get(at), ranks.ones(at)
            symbol |= up.astype(symbol.dtype) << bit
            at = np.where(up, zeros + a, at - a)
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the symbols from there on.  Symbol 0 ends a run:
    every 0 counts as a smallest symbol of its own, so no comparison goes
    past it.  Each round doubles the number of symbols compared."""
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    step, n = 1, len(symbols)
    while True:
        later = np.zeros(n, np.int64)
        later[: n - step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + later
        order = np.argsort(pair, kind="stable")
        changed = np.concatenate([[0], np.diff(pair[order]) != 0])
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over runs of symbols, each run followed by a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.preceding = WaveletMatrix(symbols[order - 1], largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # Kept positions: every few symbols, and each start of a run, where walking back ends.
        kept = (order % SAMPLE_EVERY == 0) | (symbols[order - 1] == 0)
        self.kept, self.positions, self.size = Ranks(kept), order[kept], len(symbols)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last+1 row of each phrase; phrases are rows of symbols,
        shorter ones filled with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live]
            low[live] = self.first[symbol] + self.preceding.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.preceding.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, by walking back to a kept one."""
        steps, at = np.zeros(len(rows), np.int64), rows.copy()
        while len(walking := np.flatnonzero(~self.kept.get(at))):
            symbol = self.preceding.get(at[walking])
            at[walking] = self.first[symbol] + self.preceding.rank(symbol, at[walking])
            steps[walking] += 1
        return self.positions[self.kept.ones(at)] + steps


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: pd.DataFrame, window: int):
        texts = translated(filled_text(pa.array(items.text, pa.string())), WORD_BYTES)
        rows, codes, self.words = split_words(texts)
        numbers, lengths = codes.astype(np.int64) + 1, np.bincount(rows, minlength=len(items))
        found: dict[tuple, set] = {}
        for item, end, size in zip(items.item_id, np.cumsum(lengths), lengths):
            for start in range(end - size, max(end - size, end - window) + 1 if size else 0):
                found.setdefault(tuple(numbers[start : min(start + window, end)]), set()).add(str(item))
        self.items = [sorted(x) for x in found.values()]
        self.sizes = np.array([len(x) for x in found], np.int64)
        self.table = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(self.table, found):
            row[window - len(phrase) :] = phrase

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, list[list[list[int]]], list[set]]:
        """Per text: its number of words, the merged spans of matched words
        and the items found."""
        rows, codes, words = split_words(translated(texts, WORD_BYTES))
        counts = np.bincount(rows, minlength=len(texts))
        spans, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
        if not len(self.sizes) or not len(rows):
            return counts, spans, items
        number = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False) + 1
        symbols = number.astype(np.int64)[codes]
        # Runs of item words within one text that could hold the shortest phrase.
        cut = np.concatenate([[True], (np.diff(rows) != 0) | (symbols[1:] == 0) | (symbols[:-1] == 0)])
        run = np.cumsum(cut) - 1
        places = np.flatnonzero((symbols > 0) & (np.bincount(run)[run] >= self.sizes.min()))
        if not len(places):
            return counts, spans, items
        last = np.concatenate([np.diff(run[places]) != 0, [True]])
        at = np.arange(len(places)) + np.cumsum(last) - last
        shard, origin = np.zeros(len(places) + int(last.sum()), np.int64), np.zeros(len(places) + int(last.sum()), np.int64)
        shard[at], origin[at] = symbols[places], places
        index = FMIndex(shard, len(self.words))
        low, high = index.search(self.table)
        times = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(times)), times)
        offsets = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
        start = origin[index.locate(low[phrase] + offsets)]
        first_word = np.cumsum(counts) - counts
        for text, which in set(zip(rows[start].tolist(), phrase.tolist())):
            items[text].update(self.items[which])
        edges = np.zeros(len(rows) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + self.sizes[phrase], -1)
        covered = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        breaks = np.concatenate([[True], (np.diff(covered) > 1) | (np.diff(rows[covered]) > 0)]) if len(covered) else []
        for a, b in zip(covered[breaks], covered[np.append(np.flatnonzero(breaks)[1:] - 1, -1)] + 1) if len(covered) else []:
            spans[rows[a]].append([int(a - first_word[rows[a]]), int(b - first_word[rows[a]])])
        return counts, spans, items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "overlap",
    window: int = WINDOW,
    keep: list[str] | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a struct ``into``: n_words, spans (start and end word of each
    passage to remove, end exclusive), n_hit (words in them) and items (ids
    of the items found, sorted as text).

    Words are runs of ASCII letters and digits and of any other non-ASCII
    characters, compared without the case of A-Z.  A null text has no words;
    items without words are never found; a null item id reads "None".

    The items are taken in blocks of about ``block_bytes`` of text, one after
    the other, so that what the driver and every task hold stays bounded
    however many there are.  Between blocks the documents are saved.
    """
    fields = "n_words long, spans array<array<int>>, n_hit long, items array<string>"
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))

        def compute(batch: pa.RecordBatch, phrases=phrases, earlier=number > 0) -> list[pa.Array]:
            counts, spans, found = phrases.value.matches(filled_text(batch.column(text)))
            if earlier:
                for i, old in enumerate(batch.column(into).to_pylist()):
                    spans[i] = merged(spans[i] + old["spans"])
                    found[i].update(old["items"])
            hit = [sum(b - a for a, b in x) for x in spans]
            return [
                pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                pa.array(hit, pa.int64()),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
            ]

        if number == blocks - 1:
            return annotate(docs, into, fields, compute, text, keep)
        needed = None if keep is None else [*keep, text]
        docs = saved(annotate(docs, into, fields, compute, text, needed), "benchmark-words")
        phrases.destroy()


def contaminated(overlap: str = "overlap"):
    """At least a twentieth of the text's words belong to benchmark passages."""
    return (F.col(f"{overlap}.n_hit") > 0) & (20 * F.col(f"{overlap}.n_hit") >= F.col(f"{overlap}.n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, benchmark words and items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "overlap.spans",
    )

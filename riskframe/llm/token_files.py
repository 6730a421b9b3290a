"""Token ids of a corpus in compact binary files.

A token folder holds ``frequencies``, one table of how often each id occurs
in the whole corpus, and ``blocks``, numbered files in ascending order of the
documents.  A file is a row of blocks, each coded with the shared table and
readable by itself: the letters ANSB, the lengths of its three parts, the
document ids, the token counts and the coded tokens, then a line feed.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import ans
from riskframe.llm.bpe import WordEncoder, load_tokenizer
from riskframe.llm.common import LINE_FEED_TO_SPACE, chunks, filled_text, saved, split_words, translated
from riskframe.llm.word_table import BLOCK_BYTES, packed, ranges, unpacked
from riskframe.runtime import default_partitions, output_dir
from riskframe.sources.tables import read_table

MAGIC = b"ANSB"
BLOCK_TOKENS = 2 << 20  # a longer document is a block of its own
FILE_TOKENS = 32 << 20  # about; a task reads a file as a whole
END = 1


def tokenized(docs: DataFrame, tokenizer: Tokenizer, end: int, key: str, text: str) -> DataFrame:
    """(id, tokens) with the packed ids of every whole text and ``end``.
    Each task encodes every distinct word of its texts once."""
    settings = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(settings.value)
        for batch in batches:
            for part in chunks(batch, text, 2 * BLOCK_BYTES):
                rows, codes, words = split_words(translated(filled_text(part.column(text)), LINE_FEED_TO_SPACE))
                sizes, flat = encoder(words)
                starts = np.cumsum(sizes) - sizes
                ends = np.cumsum(np.bincount(rows, minlength=part.num_rows))
                each = (np.append(flat[ranges(starts[x], sizes[x])], end) for x in np.split(codes, ends[:-1]))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(map(packed, each), pa.binary())], ["id", "tokens"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, tokens binary")


def count_symbols(tokens: DataFrame) -> DataFrame:
    """(symbol, n) over all packed tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(0, np.int64), [], 0

        def add() -> np.ndarray:
            more = np.bincount(np.concatenate([np.zeros(0, "<u4"), *waiting]), minlength=len(counts))
            more[: len(counts)] += counts
            return more

        for batch in batches:
            for x in batch.column("tokens"):
                waiting.append(unpacked(x.as_py()))
                size += len(waiting[-1])
                if size >= BLOCK_TOKENS:
                    counts, waiting, size = add(), [], 0
        counts = add()
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["symbol", "n"])

    return tokens.select("tokens").mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))


def read_table_of(spark: SparkSession, path: str) -> ans.FrequencyTable:
    """The shared table; it has at most as many rows as the vocabulary."""
    rows = spark.read.schema("symbol long, n long").parquet(f"{path}/frequencies").toPandas()
    return ans.FrequencyTable(np.bincount(rows.symbol, rows.n) if len(rows) else np.ones(1))


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end: int = END,
    key: str = "doc_id",
    text: str = "text",
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write every text's ids, each followed by ``end``, in ascending order
    of ``key`` (a whole number; rows that repeat one stay side by side).

    A null text counts as empty and has only the end id.  An empty table
    gives a folder without tokens; other columns are ignored.  There are enough
    files for each to hold about ``file_tokens`` at most, but rows that repeat
    a key share one."""
    spark = docs.sparkSession
    tokens = saved(tokenized(docs, tokenizer, end, key, text), "tokens")
    count_symbols(tokens).write.parquet(f"{path}/frequencies")
    total = spark.read.parquet(f"{path}/frequencies").agg(F.sum("n")).first()[0] or 0
    files = max(default_partitions(spark), total // file_tokens + 1)
    table = spark.sparkContext.broadcast(read_table_of(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lists, size = [], [], 0

        def block() -> pa.RecordBatch:
            counts = np.array([len(x) for x in lists], "<u4")
            coded = ans.encode(np.concatenate(lists), table.value)
            parts = np.array(ids, "<i8").tobytes(), counts.tobytes(), coded
            head = MAGIC + struct.pack("<III", *map(len, parts))
            return pa.RecordBatch.from_arrays([pa.array([b"".join([head, *parts])], pa.binary())], ["block"])

        for batch in batches:
            for i, data in zip(batch.column("id").to_pylist(), batch.column("tokens").to_pylist()):
                ids.append(i)
                lists.append(unpacked(data))
                size += len(lists[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, lists, size = [], [], 0
        if ids:
            yield block()

    ordered = tokens.repartitionByRange(files, "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.text(f"{path}/blocks")


def split_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """(document ids, token counts, coded tokens) of each block of a file."""
    at = 0
    while at < len(content):
        if content[at : at + 4] != MAGIC:
            raise ValueError("not a block of tokens")
        a, b, c = struct.unpack_from("<III", content, at + 4)
        at += 16
        yield np.frombuffer(content, "<i8", a // 8, at), np.frombuffer(content, "<u4", b // 4, at + a), content[at + a + b : at + a + b + c]
        at += a + b + c + 1


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document of a token folder.

    ``start`` is the number of tokens of all documents before it, ``tokens``
    its ids as little-endian unsigned 32-bit numbers."""
    table = spark.sparkContext.broadcast(read_table_of(spark, path))
    files = spark.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [sum(int(counts.sum()) for _, counts, _ in split_blocks(x.as_py())) for x in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sums, pa.int64())], ["path", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for ids, counts, coded in split_blocks(content.as_py()):
                    data, ends = ans.decode(coded, table.value).astype("<u4").tobytes(), np.cumsum(counts, dtype=np.int64)
                    starts = ends - counts
                    tokens = [data[4 * a : 4 * b] for a, b in zip(starts, ends)]
                    columns = [pa.array([path] * len(ids)), pa.array(ids), pa.array(starts + before), pa.array(counts.astype(np.int64)), pa.array(tokens, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "start", "n_tokens", "tokens"])
                    before += int(ends[-1])

    # One row per file: their names follow the order of the documents.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(files.mapInArrow(totals, "path string, n long"), "token-totals").select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = files.mapInArrow(run, "path string, doc_id long, start long, n_tokens long, tokens binary")
    return found.join(F.broadcast(offsets), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document and describe what the files hold."""
    path = os.path.join(output_dir(spark, "document-tokens"), "files")
    write_tokens(read_table(spark, data_dir, "documents"), path, load_tokenizer(tokenizer_dir))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))

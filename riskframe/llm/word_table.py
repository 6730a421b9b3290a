"""Work done once per distinct word instead of once per occurrence.

Documents are cut into blocks, and each block lists its distinct words.  The
lists are shuffled by word, so that every word of the corpus meets in one
place and is handled once; the results return to their block by position,
where every occurrence picks up its word's result.  Only distinct words and
packed word numbers are shuffled, never texts, and a frequent word counts
once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskframe.llm.common import LINE_FEED_TO_SPACE, chunks, filled_text, release_memory, split_words, translated
from riskframe.runtime import default_partitions

BLOCK_BYTES = 16 << 20  # text of a block
SLICE = 1 << 18  # occurrences put back at once

WordWork = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte by byte: small ones have the
    same upper bytes."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) + len(
        numbers
    ).to_bytes(8, "little")


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[-8:], "little")
    planes = pa.decompress(data[:-8], 4 * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def joined(lists: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, "<u4"), *map(unpacked, lists)])


def _blocks(batches: Iterator[pa.RecordBatch], text: str):
    for batch in batches:
        for part in chunks(batch, text, BLOCK_BYTES):
            texts = filled_text(part.column(text))
            digest = hashlib.blake2b(digest_size=8)
            for column in part.columns:
                for buffer in pa.concat_arrays([column]).buffers():
                    digest.update(buffer or b"")
            number = int.from_bytes(digest.digest(), "little", signed=True)
            yield number, part, *split_words(translated(texts, LINE_FEED_TO_SPACE))
        release_memory()


def per_distinct_word(
    docs: DataFrame,
    work: Callable[[], WordWork],
    finish: Callable[[np.ndarray, np.ndarray], pa.Array],
    result: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, value) for every row, with ``value`` of SQL type ``result``.

    ``work()`` is called in each task and returns a function from sorted
    distinct words to how many numbers each has and all these numbers, as
    unsigned 32-bit integers in the order of the words.  ``finish``
    turns the numbers of consecutive rows' words in text order, and the places
    where each row's numbers start and end, into the rows' values.

    The rows are read twice and must come in the same order both times, as
    they do from files; a block that changed in between stops the job.
    """
    docs = docs.select(key, text)
    buckets = 4 * default_partitions(docs.sparkSession)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, _, _, words in _blocks(batches, text):
            bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % buckets
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            lists = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), words.take(pa.array(order)))
            places = pa.array([packed(x) for x in np.split(order, first[1:])] if len(found) else [], pa.binary())
            columns = [pa.array(found.astype(np.int32)), pa.array(np.full(len(found), number)), places, pc.binary_join(lists, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "places", "words"])

    ready: list[WordWork] = []  # made once in each task

    def handle(table: pa.Table) -> pa.Table:
        lists = pc.split_pattern(table.column("words").combine_chunks(), " ")
        encoded = lists.flatten().dictionary_encode()
        order = pc.array_sort_indices(encoded.dictionary)
        if not ready:
            ready.append(work())
        sizes, flat = ready[0](encoded.dictionary.take(order))
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        start, codes = np.cumsum(sizes) - sizes, rank[encoded.indices.to_numpy()]
        rows = np.split(codes, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])
        numbers = [packed(flat[ranges(start[x], sizes[x])]) for x in rows]
        columns = [table.column("block"), table.column("places"), pa.array([packed(sizes[x]) for x in rows], pa.binary()), pa.array(numbers, pa.binary())]
        return pa.table(columns, ["block", "places", "sizes", "numbers"])

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, rows, codes, _ in _blocks(batches, text):
            keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column(key)]))
            words = np.bincount(rows, minlength=part.num_rows)
            columns = [pa.array([number]), keys, pa.array([packed(words)]), pa.array([packed(codes)])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "keys", "n_words", "codes"])

    def put_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        place, sizes, flat = (joined(words.column(c).to_pylist()) for c in ("places", "sizes", "numbers"))
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        start, size = np.full(place.max(initial=0) + 1, -1), np.zeros(place.max(initial=0) + 1, np.int64)
        start[place], size[place] = starts, sizes
        out = []
        for row in range(texts.num_rows):
            codes = unpacked(texts.column("codes")[row].as_py())
            ends = np.cumsum(unpacked(texts.column("n_words")[row].as_py()), dtype=np.int64)
            if codes.max(initial=0) >= len(start) or (start[codes] < 0).any():
                raise RuntimeError("the rows came in another order when read again; write them to a table first")
            keys = texts.column("keys")[row].values
            first = 0
            while first < len(ends):  # some rows at a time, to hold less at once
                begin = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + SLICE)))
                some = codes[begin : ends[last - 1]]
                bounds = np.concatenate([[0], np.cumsum(size[some])])[np.concatenate([[begin], ends[first:last]]) - begin]
                out.append(pa.table({key: keys[first:last], "value": finish(flat[ranges(start[some], size[some])], bounds)}))
                first = last
        release_memory()
        return pa.concat_tables(out)

    word_lists = docs.mapInArrow(list_words, "bucket int, block long, places binary, words string")
    handled = word_lists.groupBy("bucket").applyInArrow(handle, "block long, places binary, sizes binary, numbers binary")
    keys = T.StructField("keys", T.ArrayType(docs.schema[key].dataType))
    binary = [T.StructField(c, T.BinaryType()) for c in ("n_words", "codes")]
    numbered = docs.mapInArrow(number_words, T.StructType([T.StructField("block", T.LongType()), keys, *binary]))
    schema = T.StructType([docs.schema[key], T.StructField("value", T._parse_datatype_string(result))])
    return numbered.groupBy("block").cogroup(handled.groupBy("block")).applyInArrow(put_back, schema)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers, for each pair in turn."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)

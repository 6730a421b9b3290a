"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.runtime import output_dir

# Text handled at once inside a task; longer batches are cut between rows.
CHUNK_BYTES = 4 << 20

# Bytes of a text as word characters: A-Z become a-z, ASCII characters other
# than letters and digits become spaces, bytes of other characters stay.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

# For words that end at spaces and line feeds only.
LINE_FEED_TO_SPACE = bytes(0x20 if b == 0x0A else b for b in range(256))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the table read back.

    Later steps then start from files that survive a lost executor, and the
    planner knows the table's size when it chooses a join.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system.  Spark keeps idle Python workers
    for later tasks, and what they hold on to is missing elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def filled_text(column: pa.Array) -> pa.Array:
    """The column as plain strings, null as empty text."""
    column = column.cast(pa.string())
    return pc.fill_null(column, "") if column.null_count else column


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece holds about ``limit``
    bytes of text; a longer single text is a piece of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced through a 256-byte table."""
    texts = pa.concat_arrays([texts])  # drops any slice offset
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(table)))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(row of each word, code of each word, distinct words) of texts whose
    words are separated by spaces; empty words are left out."""
    lists = pc.split_pattern(texts, " ")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        full = codes != empty
        rows, codes = rows[full], codes[full]
    return rows, codes, encoded.dictionary


def annotate(
    df: DataFrame,
    name: str,
    fields: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with ``fields`` computed from each row.

    ``compute`` gets batches of at most about ``CHUNK_BYTES`` of text and
    returns one array per field.  An earlier column called ``name`` is
    replaced; ``keep`` names the input columns to return (default: all).
    """
    kept = [f for f in df.schema.fields if f.name != name and (keep is None or f.name in keep)]
    struct = T._parse_datatype_string(f"struct<{fields}>")
    schema = T.StructType([*kept, T.StructField(name, struct)])
    names = [f.name for f in struct.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                result = pa.StructArray.from_arrays(compute(part), names)
                columns = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, result], [*(f.name for f in kept), name])
        release_memory()

    return df.mapInArrow(run, schema)


def lower_ascii(column):
    """Lower-case A-Z and nothing else."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~bad

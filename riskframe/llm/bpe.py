"""Token ids of whole texts, and texts from token ids.

Encoding works on the table of distinct words: each is encoded once by the
tokenizer, and the ids are joined back to the texts by position.  Decoding
joins every id to its piece of the vocabulary.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from riskframe.llm.common import release_memory
from riskframe.llm.word_table import per_distinct_word, ranges
from riskframe.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
DECODE_AT_ONCE = 1 << 20  # ids; a longer single list is decoded alone


def load_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> Tokenizer:
    """A tokenizer of the folder, by default the one that TOKENIZER_DIR names."""
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes many words at once; none holds a space."""

    # Words of Latin letters with any ASCII marks behind.  Any tokenizer of
    # this kind encodes letters and marks apart, the letters without their
    # case, so that each is encoded once for all words that hold it.
    PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-`{-~]*\z"
    LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
    AT_ONCE = 200  # words

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(settings)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.last = np.array([bool(suffix) and x.endswith(suffix) for x in pieces])
        # Lower-case letters need no normalising and no search for units.  Both
        # tokenizers share one model in memory.
        self.light = Tokenizer(self.tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=False)
        self.light.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        # A tokenizer of another kind gives other ids here and gets whole words only.
        units = [self._letters(["straße"]), self._whole([","]), self._letters(["été"]), self._whole(["?!"])]
        self.splits = np.array_equal(np.concatenate([ids for _, ids in units]), self._whole(["Straße, Été?!"])[1])

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [" ".join(words[k : k + self.AT_ONCE]) for k in range(0, len(words), self.AT_ONCE)]
        ids = [np.array(self.light.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in parts]
        flat = np.concatenate([np.zeros(0, np.uint32), *ids])
        return np.diff(np.flatnonzero(self.last[flat]) + 1, prepend=0), flat

    def _whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in words]
        return np.array([len(x) for x in ids], np.int64), np.array([i for x in ids for i in x], np.uint32)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids)."""
        plain = pc.match_substring_regex(words, self.PLAIN).to_numpy(zero_copy_only=False) & self.splits
        chosen = words.filter(pa.array(plain))
        letters = pc.utf8_lower(pc.utf8_rtrim(chosen, characters=string.punctuation)).dictionary_encode()
        marks = pc.utf8_ltrim(chosen, characters=self.LETTERS).dictionary_encode()
        others = ["", *words.filter(pa.array(~plain)).to_pylist()]
        parts = [self._letters(letters.dictionary.to_pylist()), self._whole(marks.dictionary.to_pylist()), self._whole(others)]
        sizes, flat = (np.concatenate(x) for x in zip(*parts))
        # Every word is made of two parts: letters and marks, or nothing and itself.
        kinds, part = len(letters.dictionary), np.empty((len(words), 2), np.int64)
        nothing = kinds + len(marks.dictionary)
        part[plain, 0] = letters.indices.to_numpy()
        part[plain, 1] = kinds + marks.indices.to_numpy()
        part[~plain, 0] = nothing
        part[~plain, 1] = nothing + 1 + np.arange(len(words) - len(chosen))
        starts = np.cumsum(sizes) - sizes
        return sizes[part].sum(1), flat[ranges(starts[part.ravel()], sizes[part.ravel()])]


def vocabulary_of(tokenizer: Tokenizer) -> list[str | None]:
    """The piece of every id."""
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def joined_pieces(ids: np.ndarray, bounds: np.ndarray, pieces: pa.Array) -> pa.Array:
    """The pieces of consecutive lists of ids, which start and end at
    ``bounds``, with spaces between; ids without a piece are left out."""
    known = (ids >= 0) & (ids < len(pieces))
    ends = np.concatenate([[0], np.cumsum(known)])[bounds]
    return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), pieces.take(pa.array(ids[known]))), " ")


def encode(docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """(key, ids) for every row: the ids that the tokenizer gives to the whole
    text, without added special tokens.

    With ``decoded`` there is a third column of this name, the same as
    ``decode`` adds, made where the ids are put together, which spares the
    cluster a second Python process per core.

    Only for tokenizers that drop white space and never join words across it.
    A null text counts as empty and has no ids; other columns are ignored.
    """
    settings = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_of(tokenizer) if decoded else [])
    pieces: list[pa.Array] = []  # made once in each task

    def work() -> WordEncoder:
        return WordEncoder(settings.value)

    def finish(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))
        if not decoded:
            return lists
        if not pieces:
            pieces.append(pa.array(vocabulary.value, pa.string()))
        return pa.StructArray.from_arrays([lists, joined_pieces(ids, bounds, pieces[0])], ["ids", "decoded"])

    if decoded:
        return per_distinct_word(docs, work, finish, "struct<ids: array<int>, decoded: string>", key, text).select(key, "value.*")
    return per_distinct_word(docs, work, finish, "array<int>", key, text).withColumnRenamed("value", "ids")


def decode(encoded: DataFrame, tokenizer: Tokenizer, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text ``into``: the pieces of the ids, joined by spaces.

    Every task joins the ids to the whole vocabulary, whose size the tokenizer
    fixes.  Null ids and ids outside the vocabulary are left out; null instead
    of a list gives null.  An earlier column ``into`` is replaced.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary_of(tokenizer))
    kept = [f for f in encoded.schema.fields if f.name != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(vocabulary.value, pa.string())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            piece = np.cumsum(sizes, dtype=np.int64) // DECODE_AT_ONCE
            cuts = np.flatnonzero(np.diff(piece)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                lists = part.column(ids)
                flat = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
                text = joined_pieces(flat, np.concatenate([[0], np.cumsum(sizes[start:end])]), pieces)
                columns = [*(part.column(f.name) for f in kept), pc.if_else(lists.is_valid(), text, None)]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), into])
        release_memory()

    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField(into, T.StringType())]))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = load_tokenizer(tokenizer_dir)
    both = encode(read_table(spark, data_dir, "documents"), tokenizer, decoded=True)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

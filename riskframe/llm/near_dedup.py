"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A text is the multiset of its runs of five words.  BagMinHash signs it: every
shingle starts Poisson processes over its weight, split into ranges that
double in width, so that a shingle occurring n times takes part with rate n.
The first point to reach each component of the signature is kept, and two
texts agree in a component with a chance equal to their similarity.  Points
later than the whole signature needs are never made.

Signatures are cut into bands.  Texts that share a band are first compared
with the one among them that shares bands with most texts, on their whole
multisets, instead of with each other; linked texts form classes.  Texts of
different classes that share two bands are compared in the same way.  This
joins large classes with few comparisons.  What may still link two classes is
then found without pivots: similar texts must share one of their rarest
shingles, and all pairs that do are compared.

Two similar texts are missed only if they share no band, which at similarity
0.8 happens once in 30,000 pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.common import WORD_BYTES, annotate, chunks, filled_text, saved, split_words, translated
from riskframe.llm.components import connected_components
from riskframe.sources.tables import read_table

WORDS = 5  # of a shingle
SIMILAR = 0.8
BANDS, ROWS = 26, 5  # at similarity 0.8 a pair shares no band once in 30,000
HASH_BITS = 44  # of a shingle, below the row number
APART = (0, 1, 3)  # of the two bands that a group shares, by round; the result does not depend on it
SLOT_BITS = 22  # of a shingle, by which its frequency is counted
ROUNDING = 1e-6  # shingles by which a computed bound may be off


def mixed(x: np.ndarray) -> np.ndarray:
    """64 well-spread bits from 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word.  Words are runs of letters and digits, other
    non-ASCII characters included, without the case of A-Z."""
    rows, codes, words = split_words(translated(texts, WORD_BYTES))
    return rows, pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]


def shingle_counts(rows: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row and shingle in one number, how often) for all rows; a text of
    fewer than five words is one shingle."""
    size = np.bincount(rows, minlength=n)
    first = np.cumsum(size) - size
    value = np.zeros(len(words) + WORDS, np.uint64)
    for k in range(WORDS):
        # Words of the next text do not count.
        shifted, same = words[k:], rows[k:] == rows[: max(len(rows) - k, 0)]
        value[: len(shifted)] += np.where(same, shifted, 0) * np.uint64(2 * k + 1) + np.uint64(k)
        value[: len(shifted)] = mixed(value[: len(shifted)])
    place = np.arange(len(words)) - first[rows]
    real = place <= np.maximum(size[rows] - WORDS, 0)
    keys = (rows[real].astype(np.uint64) << np.uint64(HASH_BITS)) | (value[: len(words)][real] >> np.uint64(64 - HASH_BITS))
    return np.unique(keys, return_counts=True)


def bag_signatures(keys: np.ndarray, counts: np.ndarray, n: int, size: int) -> np.ndarray:
    """BagMinHash signatures (n rows of ``size`` arrival times) of multisets
    given as in ``shingle_counts``; all infinite for an empty one."""
    row = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
    weight = np.bincount(row, counts, n)
    signature = np.full(n * size, np.inf)
    # By this time almost every component has been reached; the rest try again with more.
    limit = size * (np.log(size) + 4) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        chosen = np.flatnonzero(todo[row])
        # Weight ranges (0,1], (1,2], (2,4], (4,8], ... as far as the count reaches.
        levels = np.ceil(np.log2(counts[chosen])).astype(np.int64) + 1
        element = np.repeat(chosen, levels)
        level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
        below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
        width = np.maximum(below, 1)
        state = mixed((keys[element] << np.uint64(64 - HASH_BITS)) + level.astype(np.uint64) + np.uint64(1))
        owner, most, inside = row[element], limit[row[element]], counts[element] - below
        time = np.zeros(len(element))
        while len(time):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            draw = mixed(state)
            time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
            live = time < most
            state, owner, most, inside, time, width = (x[live] for x in (state, owner, most, inside, time, width))
            draw = mixed(~state)
            cell = ((draw >> np.uint64(32)) * width.astype(np.uint64)) >> np.uint64(32)
            real = cell < inside.astype(np.uint64)
            component = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(signature, owner[real] * size + component[real], time[real])
        todo &= np.isinf(signature.reshape(n, size)).any(1)
        limit = limit * 2
    return signature.reshape(n, size)


def sign(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, sign.digest, sign.bands): 128 bits of the word sequence and one
    hash per band; no bands for a text without words."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        n = batch.num_rows
        rows, words = word_hashes(filled_text(batch.column(text)))
        ends = np.cumsum(np.bincount(rows, minlength=n))
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in np.split(words, ends[:-1])]
        signatures = bag_signatures(*shingle_counts(rows, words, n), n, BANDS * ROWS)
        parts = signatures.astype(np.float32).view(np.uint32).reshape(n, BANDS, ROWS).astype(np.uint64)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for k in range(ROWS):
            band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
        some = np.diff(ends, prepend=0) > 0
        bounds = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(bounds, pa.array(band[some].ravel().view(np.int64)))
        return [pa.array(digests, pa.binary()), bands]

    return annotate(docs.select(key, text), "sign", "digest binary, bands array<long>", compute, text, [key])


def bags(docs: DataFrame) -> DataFrame:
    """(id, bag.shingles) of (id, text): a sorted set of 44-bit hashes with one
    member for each occurrence of each shingle, so that shared members of two
    sets are shared occurrences.  Every text is split into words once, however
    many others it is compared with."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        n = batch.num_rows
        keys, counts = shingle_counts(*word_hashes(filled_text(batch.column("text"))), n)
        occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = np.repeat(keys, counts)
        row = keys >> np.uint64(HASH_BITS)
        hashes = mixed((keys << np.uint64(64 - HASH_BITS)) + occurrence.astype(np.uint64)) >> np.uint64(64 - HASH_BITS)
        members = np.unique((row << np.uint64(HASH_BITS)) | hashes)
        ends = np.cumsum(np.bincount((members >> np.uint64(HASH_BITS)).astype(np.int64), minlength=n))
        hashes = (members & np.uint64((1 << HASH_BITS) - 1)).astype("<u8")
        return [pa.array([x.tobytes() for x in np.split(hashes, ends[:-1])], pa.binary())]

    return annotate(docs, "bag", "shingles binary", compute, keep=["id"])


def members_of(shingles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(size of each text, all its members one after another) of ``bags``."""
    sizes = pc.binary_length(shingles).to_numpy(zero_copy_only=False) // 8
    return sizes, np.frombuffer(b"".join(shingles.to_pylist()), "<u8")


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, given as ``bags``:
    shared occurrences of shingles over all occurrences."""
    sizes, members = [], []
    for side in (left, right):
        size, hashes = members_of(side)
        sizes.append(size)
        members.append((np.repeat(np.arange(len(side), dtype=np.uint64), sizes[-1]) << np.uint64(HASH_BITS)) | hashes)
    both = np.concatenate(members)
    both.sort(kind="stable")  # merges two sorted halves
    shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(left))
    return shared / np.maximum(sizes[0] + sizes[1] - shared, 1)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts, from (id, shingles), are similar enough,
    with all their columns."""
    names = pairs.columns
    whole = pairs.join(texts.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in chunks(batch, "left"):
                for part in chunks(half, "right"):
                    good = overlap(part.column("left"), part.column("right")) >= similarity
                    yield part.select(names).filter(pa.array(good))

    return whole.select(*names, "left", "right").mapInArrow(run, pairs.schema)


def pivot_pairs(labelled: DataFrame, apart: int) -> DataFrame:
    """(a, b, to, from): texts of (id, reach, bands, label) with the pivots of
    their groups, where their classes differ.

    With ``apart`` 0 a group shares one band and its pivot is the text that
    meets most others: large families choose the same few central texts.  Else
    a group shares two bands so far apart, which only very similar texts do,
    and any text of it is the pivot."""
    both = lambda band, i: F.xxhash64(band, F.get("bands", F.pmod(i + apart, F.size("bands"))))
    groups = F.transform("bands", both) if apart else F.col("bands")
    grouped = labelled.select("id", "label", "reach", F.explode(groups).alias("group"))
    order = F.xxhash64("id", "group") if apart else -F.col("reach")
    pivots = grouped.groupBy("group").agg(F.min(F.struct(order.alias("order"), "id", "label")).alias("pivot"), F.count(F.lit(1)).alias("n"))
    pivots = saved(pivots.where("n > 1").select("group", F.col("pivot.id").alias("a"), F.col("pivot.label").alias("to")), "near-dedup-pivots")
    pairs = grouped.join(pivots, "group").where("label != to")
    return pairs.select("a", F.col("id").alias("b"), "to", F.col("label").alias("from")).dropDuplicates(["a", "b"])


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in (shingles); a slot is the
    upper bits of a shingle, so the size does not depend on the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "shingles"):
                slots, n = np.unique(members_of(part.column("shingles"))[1] >> np.uint64(HASH_BITS - SLOT_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n.astype(np.int64))], ["slot", "n"])

    counted = texts.select("shingles").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    often = np.ones(1 << SLOT_BITS, np.int64)
    often[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    return often


def rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(id, label, size, place, shingle) of (id, label, shingles): the rarest
    shingles of each text, one of which every similar text has among its own.

    All texts order their shingles in the same way, by frequency.  If the first
    one that two texts share has ``place`` others before it, they share at most
    ``size - place``.  Shingles that no other text has are left out.
    """
    often = texts.sparkSession.sparkContext.broadcast(slot_counts(texts))
    names = ["id", "label"]
    schema = T.StructType([*(texts.schema[x] for x in names), *T._parse_datatype_string("size int, place int, shingle long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "shingles"):
                sizes, members = members_of(part.column("shingles"))
                row = np.repeat(np.arange(len(sizes)), sizes)
                n = often.value[members >> np.uint64(HASH_BITS - SLOT_BITS)]
                order = np.lexsort((members, n, row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                rare = (place <= (1 - similarity) * sizes[row] + ROUNDING) & (n[order] > 1)
                numbers = [x.astype(np.int32) for x in (sizes[row[rare]], place[rare])]
                shingle = members[order][rare].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(x).take(pa.array(row[rare])) for x in names), *map(pa.array, numbers), pa.array(shingle)], schema.names)

    return texts.select(*names, "shingles").mapInArrow(run, schema)


def remaining_pairs(labelled: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, to, from): all pairs of texts of different classes that can be
    similar enough, among those that share a band with another class."""
    labelled = labelled.select("id", "label", F.explode("bands").alias("band"))
    # A band of two texts has compared them with its pivot.
    bands = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("n"))
    unsettled = labelled.join(bands.where("least < most and n > 2").select("band"), "band", "left_semi").select("id", "label").distinct()
    rare = saved(rare_shingles(saved(unsettled.join(texts, "id"), "near-dedup-unsettled"), similarity), "near-dedup-rare")
    # The largest class that has a shingle meets only the others there, never itself.
    owners = rare.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    owners = owners.agg(F.max(F.struct("n", "label")).alias("top"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    rare = rare.join(owners.select("shingle", F.col("top.label").alias("largest")), "shingle")
    rare = saved(rare.withColumn("inside", F.col("label") == F.col("largest")).drop("largest"), "near-dedup-shared")
    # Two texts share at least this part of both sizes together.
    part = similarity / (1 + similarity)
    smaller = rare.where(F.col("size") - F.col("place") + ROUNDING >= 2 * part * F.col("size"))
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = smaller.withColumn("inside", F.explode(meets)).alias("x")
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    least = part * (x("size") + y("size")) - ROUNDING
    possible = (
        (x("shingle") == y("shingle"))
        & (x("inside") == y("inside"))
        & (x("label") != y("label"))
        & ((x("size") < y("size")) | (x("size") == y("size")) & (x("id") < y("id")))
        & (x("size") - x("place") >= least)
        & (y("size") - y("place") >= least)
    )
    pairs = smaller.join(rare.alias("y"), possible)
    return pairs.select(x("id").alias("a"), y("id").alias("b"), x("label").alias("to"), y("label").alias("from")).dropDuplicates(["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILAR) -> DataFrame:
    """(key, class_id, in_class) for every row: the smallest key of its class
    of near duplicates, and whether the row is another one of that class.

    Texts with the same words in the same order are always in one class, as
    are all texts without words (null ones too).  Other columns are ignored.
    """
    signed = saved(sign(docs, key, text).select(F.col(key).alias("id"), "sign.digest", "sign.bands"), "near-dedup-signatures")
    # Texts with equal words have equal bands and take part once.
    distinct = saved(signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "near-dedup-texts")
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-dedup-bands")
    reach = banded.join(shared, "band").groupBy("id").agg(F.sum("n").alias("reach"))
    members = saved(distinct.select("id", "bands").join(reach, "id"), "near-dedup-members")
    candidates = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(members.select("id"), "id", "left_semi").dropDuplicates(["id"])
    texts = saved(bags(candidates).select("id", "bag.shingles"), "near-dedup-candidates")

    labelled, tested, classes, quiet = members.withColumn("label", F.col("id")), None, None, False
    for apart in (*APART, None):
        if quiet and apart is not None:
            continue
        pairs = remaining_pairs(labelled, texts, similarity) if apart is None else pivot_pairs(labelled, apart)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti").select(*pairs.columns)
        pairs = saved(pairs, "near-dedup-pairs")
        # A pair can come back with its ends exchanged.
        turned = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tested = turned if tested is None else tested.union(turned)
        found = saved(verified(pairs, texts, similarity), "near-dedup-links")
        quiet = found.isEmpty()
        if quiet:
            continue
        # Only classes take part from here on: each new link joins two of them.
        joined = saved(connected_components(found.select(F.col("from").alias("a"), F.col("to").alias("b"))), "near-dedup-joined")
        renamed = joined.select(F.col("id").alias("label"), F.col("class").alias("new"))
        newest = lambda rows: rows.join(renamed, "label", "left").withColumn("label", F.coalesce("new", "label")).drop("new")
        classes = saved(newest(texts.select("id", F.col("id").alias("label")) if classes is None else classes), "near-dedup-classes")
        labelled = members.join(classes, "id")

    named = distinct.select("digest", "id")
    if classes is not None:
        named = named.join(classes, "id", "left").withColumn("id", F.coalesce("label", "id"))
    named = saved(named.select("digest", F.col("id").alias("class_id")), "near-dedup-classes")
    return signed.select("id", "digest").join(named, "digest").select(F.col("id").alias(key), "class_id", (F.col("id") != F.col("class_id")).alias("in_class"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

"""Quality of documents from their text and from the site they come from.

A classifier reads signs of junk from each text.  Its evidence, summed over
all documents of a host and of each path on it, gives the site's own quality.
How far a site is trusted follows from the data: hierarchical empirical Bayes
pulls a path with few documents towards its host, and a host with few
documents towards the whole corpus.  The result joins both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import keyed_uniform
from riskframe.llm.common import LINE_FEED_TO_SPACE, annotate, filled_text, saved, split_words, translated
from riskframe.sources.tables import read_table

# Classes of bytes whose shares describe a text.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"-", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~()"]
FEATURES = [*(f"bytes_{i}" for i in range(len(BYTE_CLASSES))), "repeated", "distinct", "commonest", "word_length"]


def text_signs(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; all are 0 for an empty one."""
    class_of = np.full(256, len(BYTE_CLASSES), np.int64)
    for number, members in enumerate(BYTE_CLASSES):
        class_of[list(members)] = number
    texts = pa.concat_arrays([texts])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1].astype(np.int64)
    sizes, data = np.diff(ends), np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    kinds = len(BYTE_CLASSES) + 1
    owner = np.repeat(np.arange(len(texts)) * kinds, sizes)
    shares = np.bincount(owner + class_of[data], minlength=len(texts) * kinds).reshape(-1, kinds)[:, :-1] / np.maximum(sizes, 1)[:, None]

    rows, codes, words = split_words(translated(texts, LINE_FEED_TO_SPACE))
    count = np.bincount(rows, minlength=len(texts))
    same = (rows[1:] == rows[:-1]) & (codes[1:] == codes[:-1])
    pairs, times = np.unique(rows.astype(np.int64) * (len(words) + 1) + codes, return_counts=True)
    of = pairs // (len(words) + 1)
    commonest = np.zeros(len(texts))
    np.maximum.at(commonest, of, times)
    some = np.maximum(count, 1)
    signs = [np.bincount(rows[1:][same], minlength=len(texts)) / some, np.bincount(of, minlength=len(texts)) / some, commonest / some]
    return np.column_stack([shares, *signs, np.minimum(sizes / some, 50)])


def add_signs(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(x) for x in text_signs(filled_text(batch.column(text))).T]

    return annotate(docs, "_signs", ", ".join(f"{f} double" for f in FEATURES), compute, text, keep)


def fit_evidence(labelled: DataFrame, max_rows: int) -> Column:
    """The chance of good quality as an expression over ``_signs``.

    Fitted by logistic regression on about ``max_rows`` rows, drawn by a hash
    of their key.  With labels of one kind only, or none, every text gets the
    same chance."""
    n, good = labelled.agg(F.count("_label"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    if not 0 < good < n:
        return F.lit((good + 1) / (n + 2))
    drawn = labelled.where(keyed_uniform("quality-sample", "_key") < max_rows / n)
    vector = array_to_vector(F.array(*(F.col(f"_signs.{f}") for f in FEATURES)))
    model = LogisticRegression(regParam=1e-4, maxIter=50, labelCol="_label").fit(drawn.select(vector.alias("features"), "_label"))
    total = sum((F.col(f"_signs.{f}") * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))


def shrunk(own: Column, n: Column, parent: Column, within: float, between: float) -> Column:
    """A group's mean pulled towards its parent's: the less, the more rows it
    has and the more groups really differ."""
    weight = n * between / (n * between + within) if between > 0 else F.lit(0.0)
    return parent + weight * (own - parent)


def site_quality(evidence: DataFrame) -> tuple[DataFrame, float]:
    """((host, path, site_quality), corpus mean) from ``_chance`` of all rows."""
    moments = [F.count(F.lit(1)).alias("n"), F.sum("_chance").alias("s"), F.sum(F.col("_chance") ** 2).alias("q")]
    paths = saved(evidence.groupBy("_host", "_path").agg(*moments), "path-evidence")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))

    def spread(groups: DataFrame, n: str, s: str) -> tuple[int, float]:
        return groups.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col(s) ** 2 / F.col(n)), F.lit(0.0))).first()

    n, s, q = (x or 0 for x in paths.agg(F.sum("n"), F.sum("s"), F.sum("q")).first())
    mean = s / n if n else 0.5
    (n_hosts, by_host), (n_paths, by_path) = spread(hosts, "host_n", "host_s"), spread(paths, "n", "s")
    # Variance of texts on one path, then of paths on a host and of hosts beyond what chance explains.
    within = max((q - by_path) / max(n - n_paths, 1), 1e-9)
    of_paths = max((by_path - by_host) / max(n_paths - n_hosts, 1) - within, 0) * n_paths / max(n, 1)
    of_hosts = max((by_host - n * mean**2) / max(n_hosts - 1, 1) - within, 0) * n_hosts / max(n, 1)
    host = shrunk(F.col("host_s") / F.col("host_n"), F.col("host_n"), F.lit(mean), within, of_hosts)
    path = shrunk(F.col("s") / F.col("n"), F.col("n"), host, within, of_paths)
    return paths.join(hosts, "_host").select("_host", "_path", path.alias("site_quality")), mean


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    path: str = "lang",
    label: str = "quality",
    max_labelled: int = 100_000,
) -> DataFrame:
    """(key, evidence, site_quality, quality, good) for every row.

    ``evidence`` is the chance of good quality from the text alone,
    ``site_quality`` that of the host and path, ``quality`` both together, and
    ``good`` says that it is at least a half.  ``labels`` has ``label`` 1 or 0
    for some keys; rows with other values are left out.  A null text counts as
    empty; a null host or path as the one named "".
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    named = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), blank(host).alias("_host"), blank(path).alias("_path"))
    signs = saved(add_signs(named, "_text", ["_key", "_host", "_path"]), "quality-signs")
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    evidence = signs.withColumn("_chance", fit_evidence(signs.join(known, "_key"), max_labelled))
    sites, mean = site_quality(evidence)
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    both = odds(F.col("_chance")) + odds(F.col("site_quality")) - odds(F.lit(mean))
    quality = 1 / (1 + F.exp(-both))
    return evidence.join(saved(sites, "site-quality"), ["_host", "_path"]).select(
        F.col("_key").alias(key), F.col("_chance").alias("evidence"), "site_quality", quality.alias("quality"), (quality >= 0.5).alias("good")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document.  Documents have no address: their source
    stands for the host, their language for the path."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

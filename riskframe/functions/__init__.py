"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Anything else (empty
# text, "XNA", "n/a", "1,5", "?", "nan") is unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters trimmed from both ends of raw text before it is read.
BLANKS = " \t"

TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.trim(_col(c), F.lit(BLANKS))


def parse_decimal(c: str | Column) -> Column:
    """The trimmed text as a double, or null when it is not a decimal."""
    t = trim_blanks(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def keyed_uniform(salt: str, key: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) for each key.

    The first 32 bits of ``md5("<salt>:<key>")``, divided by 2^32.  It depends
    only on the key, never on partitioning or task order, so a sample or split
    drawn with it is the same on every run, after any repartitioning and
    after a task retry.  Use a different salt for each purpose so that draws
    are independent.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null for a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def any_null(columns: Sequence[str | Column]) -> Column:
    """True when any of the columns is null."""
    out = None
    for c in columns:
        term = _col(c).isNull()
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def null_names(columns: Sequence[str]) -> Column:
    """Array of the names, in the given order, whose column is null."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))

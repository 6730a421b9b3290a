"""Shared fragments for the DuckDB statements that state what jobs return.

Each job module keeps its own statements as top-level constants; this module
only supplies the repeated pieces (reading raw measure text, keyed uniform
draws) so that the statements read the same way as the Spark code.
"""

from __future__ import annotations

from riskframe.functions import DECIMAL_PATTERN

_BLANKS = "' ' || chr(9)"
_PATTERN = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")


def num(column: str) -> str:
    """DuckDB: trimmed decimal text as DOUBLE, else NULL."""
    t = f"trim({column}, {_BLANKS})"
    return f"(CASE WHEN regexp_full_match({t}, '{_PATTERN}') THEN CAST({t} AS DOUBLE) END)"


def trimmed(column: str) -> str:
    return f"trim({column}, {_BLANKS})"


def uniform(salt: str, key: str) -> str:
    """DuckDB: the keyed uniform draw of ``riskframe.functions.keyed_uniform``."""
    return (
        f"(CAST(concat('0x', substr(md5(concat('{salt}:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT)"
        f" / 4294967296.0)"
    )


COMPACT_FEATURES_SQL_TEMPLATE = """
WITH h AS (
  SELECT SK_ID_CURR,
         COUNT(*) AS n,
         CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS late,
         AVG(CAST(DAYS_CREDIT AS DOUBLE)) AS avg_days
  FROM bureau GROUP BY SK_ID_CURR
)
SELECT COALESCE({e1}, 0.5) AS EXT_SOURCE_1,
       COALESCE({e2}, 0.5) AS EXT_SOURCE_2,
       COALESCE({e3}, 0.5) AS EXT_SOURCE_3,
       CAST(h.late AS DOUBLE) / h.n AS late_loan_ratio,
       h.avg_days AS avg_DAYS_CREDIT,
       {credit} / NULLIF({income}, 0) AS credit_over_income,
       CAST(h.n AS BIGINT) AS previous_loans_count,
       {label}
       a.SK_ID_CURR AS SK_ID_CURR
FROM {table} a JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR
"""


def compact_features_sql(table: str = "application_train", labelled: bool = True) -> str:
    """DuckDB statement for the compact features (with the credit count)."""
    return COMPACT_FEATURES_SQL_TEMPLATE.format(
        e1=num("a.EXT_SOURCE_1"),
        e2=num("a.EXT_SOURCE_2"),
        e3=num("a.EXT_SOURCE_3"),
        credit=num("a.AMT_CREDIT"),
        income=num("a.AMT_INCOME_TOTAL"),
        label="a.TARGET AS TARGET," if labelled else "",
        table=table,
    )

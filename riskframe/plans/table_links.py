"""Check of the keys that link the credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.links import Link, key_counts, link_keys, link_report
from riskframe.runtime import output_dir
from riskframe.sources.tables import read_tables

APPLICATIONS = ("application_train", "application_test")
LINKS = (
    *[Link(t, "applications", "SK_ID_CURR", APPLICATIONS)
      for t in ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments")],
    *[Link(t, "previous_application", "SK_ID_PREV")
      for t in ("pos_cash_balance", "credit_card_balance", "installments_payments")],
    Link("bureau_balance", "bureau", "SK_ID_BUREAU"),
)


def check_table_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Orphaned rows, parents without children and multiplicity of each link
    between the credit tables, to know before joining them.  The keys that the
    parent lacks go to ``<out>/orphans``, a new folder."""
    out = out or output_dir(spark, "check_table_links")
    key_counts(read_tables(spark, data_dir), LINKS).write.parquet(f"{out}/key_counts")
    keys = link_keys(spark.read.parquet(f"{out}/key_counts"), LINKS)
    orphans = keys.where("not in_parent").drop("in_parent")
    orphans.write.partitionBy("child_table", "parent_table").parquet(f"{out}/orphans")
    return link_report(keys, LINKS)


def _link_sql(link: Link) -> str:
    parent = " UNION ALL ".join(f"SELECT {link.key} AS k FROM {t}" for t in link.parents)
    return f"""
SELECT '{link.child}' AS child_table, '{link.parent}' AS parent_table, '{link.key}' AS key_column,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS child_rows, COUNT(k) AS child_keys,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS orphan_rows,
       COUNT(k) FILTER (WHERE NOT known) AS orphan_keys,
       (SELECT COUNT(DISTINCT k) FROM ({parent}) WHERE k NOT IN (SELECT {link.key} FROM {link.child} WHERE {link.key} IS NOT NULL))
         AS childless_parents,
       COALESCE(MAX(n) FILTER (WHERE k IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT {link.key} AS k, COUNT(*) AS n, COALESCE({link.key} IN (SELECT k FROM ({parent}) WHERE k IS NOT NULL), FALSE) AS known
      FROM {link.child} GROUP BY {link.key})"""


CHECK_TABLE_LINKS_SQL = "\nUNION ALL\n".join(map(_link_sql, LINKS))

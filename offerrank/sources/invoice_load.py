"""Loading raw invoice line files into the sales table, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.columns import PLACEHOLDER_LAST_DAY, date_literal
from offerrank.schemas import INVOICE_LINES, column_names
from offerrank.sources.tables import read_parquet_table

LINE_COLUMNS = column_names(INVOICE_LINES)


def unusable_rule() -> F.Column:
    """The first rule a line breaks, or null for a usable line.

    Rules, in order: ``null_invoice_account``, ``null_item_id``,
    ``null_line_amount``, ``placeholder_date`` (invoice date on or before
    1900-12-31).
    """
    return (
        F.when(F.col("invoice_account").isNull(), F.lit("null_invoice_account"))
        .when(F.col("item_id").isNull(), F.lit("null_item_id"))
        .when(F.col("line_amount").isNull(), F.lit("null_line_amount"))
        .when(F.col("invoice_date") <= date_literal(PLACEHOLDER_LAST_DAY), F.lit("placeholder_date"))
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, quarantined)``; quarantined rows carry the ``rule`` they broke.

    Together they are the input as a multiset: each line lands on exactly one side.
    """
    tagged = lines.select(*LINE_COLUMNS).withColumn("rule", unusable_rule())
    usable = tagged.where(F.col("rule").isNull()).select(*LINE_COLUMNS)
    quarantined = tagged.where(F.col("rule").isNotNull())
    return usable, quarantined


def load_invoice_lines(spark: SparkSession, source: str, sales_path: str, quarantine_path: str) -> DataFrame:
    """Read ``source`` with the declared schema, write the quarantine and the sales table.

    Returns the sales table as read back. Values are written unchanged (no
    trimming or re-casing) and repeated lines stay.
    """
    usable, quarantined = split_lines(read_parquet_table(spark, source, "invoice_lines"))
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    usable.write.mode("overwrite").parquet(sales_path)
    return spark.read.schema(INVOICE_LINES).parquet(sales_path)

"""Data-quality checks on invoice lines and on the campaign table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.columns import PLACEHOLDER_LAST_DAY, canonical_item, date_literal, is_late_load
from offerrank.schemas import INVOICE_LINES, column_names

LINE_COLUMNS = column_names(INVOICE_LINES)

# Row-level rules: name and the condition a breaking line satisfies.
def _row_rules() -> list[tuple[str, F.Column]]:
    item = F.col("item_id")
    return [
        ("null_invoice_id", F.col("invoice_id").isNull()),
        ("null_item_id", item.isNull()),
        ("null_line_amount", F.col("line_amount").isNull()),
        ("placeholder_date", F.col("invoice_date") <= date_literal(PLACEHOLDER_LAST_DAY)),
        ("noncanonical_item", item.isNotNull() & (item != canonical_item(item))),
        ("return_line", F.col("qty") < 0),
        ("zero_qty", F.col("qty") == 0),
        ("late_load", is_late_load(30)),
    ]


RULE_ORDER = (
    "null_invoice_id",
    "null_item_id",
    "null_line_amount",
    "placeholder_date",
    "repeated_rec_id",
    "unknown_item",
    "noncanonical_item",
    "return_line",
    "zero_qty",
    "late_load",
)


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (rule, lines)")


def invoice_lines_checks(lines: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Ten rows ``(rule, lines)``: how many lines break each rule (repeats included).

    Row rules are summed per ``item_id`` first (a map-side partial aggregate),
    which also gives the per-item counts needed for ``unknown_item`` after one
    join with the catalogue. ``repeated_rec_id`` counts every copy of a
    ``rec_id`` that occurs more than once.
    """
    rules = _row_rules()
    per_item = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules]
    )
    known = inventory_items.select("item_id").withColumn("_known", F.lit(True))
    flagged = per_item.join(known, "item_id", "left")
    totals = flagged.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in rules],
        F.coalesce(
            F.sum(F.when(F.col("item_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0)
        )
        .cast("long")
        .alias("unknown_item"),
    )
    repeats = (
        lines.groupBy("rec_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("repeated_rec_id"))
    )
    stacked = _stack(totals, [n for n, _ in rules] + ["unknown_item"]).unionByName(_stack(repeats, ["repeated_rec_id"]))
    return stacked.select("rule", F.col("lines").cast("long").alias("lines"))


def invoice_line_duplicates(lines: DataFrame) -> DataFrame:
    """``rec_id`` stored more than once, the number of copies and whether all copies are identical.

    Ids are counted first, so whole rows are compared only where an id repeats. Identical
    copies have equal smallest and largest whole rows (nulls equal).
    """
    repeated = lines.groupBy(F.col("rec_id").alias("_id")).agg(F.count("*").alias("copies")).where("copies > 1")
    row = F.struct(*[F.col(c) for c in LINE_COLUMNS])
    per_id = (
        lines.join(repeated, F.col("rec_id").eqNullSafe(F.col("_id")))
        .groupBy("rec_id", "copies")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    return per_id.select("rec_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def invoice_lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line over all nine columns (nulls equal); nothing trimmed."""
    return lines.select(*LINE_COLUMNS).dropDuplicates()


def unknown_items(lines: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Item ids on lines that the catalogue lacks, with volume, date range and a canonical match."""
    per_item = (
        lines.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
    )
    catalogue = inventory_items.select("item_id")
    unknown = per_item.join(catalogue, "item_id", "left_anti")
    canon = catalogue.select(F.col("item_id").alias("_canon")).withColumn("canonical_known", F.lit(True))
    return (
        unknown.withColumn("_canon", canonical_item("item_id"))
        .join(canon, "_canon", "left")
        .select(
            "item_id",
            "lines",
            "first_date",
            "last_date",
            F.coalesce(F.col("canonical_known"), F.lit(False)).alias("canonical_known"),
        )
    )


def campaign_table_checks(campaign: DataFrame, max_list: int = 96) -> DataFrame:
    """Per campaign: rows, doubled pairs, clients, over-long lists, gapped rank lists, mailed clients.

    A list is gapped unless its distinct scores are exactly 1, 2, ..., n:
    whole numbers, the smallest 1 and the largest equal to their count.
    """
    per_pair = campaign.groupBy("campaign_id", "client_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_pair.groupBy("campaign_id").agg(F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_pairs"))
    per_client = campaign.groupBy("campaign_id", "client_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("product_id").alias("_products"),
        F.count_distinct("score").alias("_scores"),
        F.min("score").alias("_min"),
        F.max("score").alias("_max"),
        F.bool_and(F.col("score") == F.floor(F.col("score"))).alias("_whole"),
        F.bool_or(F.col("sent") == 1).alias("_sent"),
    )
    gapped = ~(
        F.coalesce(F.col("_whole"), F.lit(False))
        & (F.col("_min") == 1)
        & (F.col("_max") == F.col("_scores"))
    )
    per_campaign = per_client.groupBy("campaign_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("_products") > max_list, 1)).alias("long_lists"),
        F.count(F.when(gapped, 1)).alias("gapped_lists"),
        F.count(F.when(F.col("_sent"), 1)).alias("sent_clients"),
    )
    return per_campaign.join(repeated, "campaign_id", "left").select(
        "campaign_id",
        "rows",
        F.coalesce(F.col("repeated_pairs"), F.lit(0)).cast("long").alias("repeated_pairs"),
        "clients",
        "long_lists",
        "gapped_lists",
        "sent_clients",
    )

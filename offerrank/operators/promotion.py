"""Promotion membership: which items a company's promotion group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promoted_item_ids(item_group_members: DataFrame, company: str, group_id: str) -> DataFrame:
    """Distinct ``item_id`` of one company's promotion group (membership is a set)."""
    return (
        item_group_members.where((F.col("company") == F.lit(company)) & (F.col("group_id") == F.lit(group_id)))
        .select("item_id")
        .distinct()
    )


def catalogue_categories(inventory_items: DataFrame) -> DataFrame:
    """``(item_id, category)`` of the catalogue; ``item_id`` is unique there."""
    return inventory_items.select("item_id", "category")


def promotion_items(
    item_group_members: DataFrame, inventory_items: DataFrame, company: str, group_id: str
) -> DataFrame:
    """Distinct promoted items with ``in_catalog`` and their catalogue ``category``."""
    promo = promoted_item_ids(item_group_members, company, group_id)
    cat = catalogue_categories(inventory_items).withColumn("in_catalog", F.lit(True))
    return promo.join(cat, "item_id", "left").select(
        "item_id", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"), "category"
    )


def promotion_coverage(item_group_members: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Per ``(company, group_id)``: member rows, distinct items, repeats, missing and uncategorised items."""
    members = item_group_members.groupBy("company", "group_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    cat = inventory_items.select("item_id", F.col("category").isNull().alias("no_category"), F.lit(True).alias("known"))
    flagged = members.join(cat, "item_id", "left")
    out = flagged.groupBy("company", "group_id").agg(
        F.sum("n").alias("member_rows"),
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("missing_items"),
        F.count(F.when(F.col("known") & F.col("no_category"), 1)).alias("uncategorised"),
    )
    return out.select(
        "company",
        "group_id",
        F.col("member_rows").cast("long").alias("member_rows"),
        "items",
        (F.col("member_rows") - F.col("items")).cast("long").alias("repeated_rows"),
        "missing_items",
        "uncategorised",
    )

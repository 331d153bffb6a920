"""Reports over all sales: line margins, buying rhythms and subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerrank.operators.history import TOTAL_TYPE


def line_margins(lines: DataFrame, item_prices: DataFrame) -> DataFrame:
    """Every line with the price row valid on its day, its ``margin`` and ``paid_share``.

    A price row holds until the item's next one. Rows equal in item and first day are copies.
    Each line meets one price row at most, and the lines of a popular item can be split over
    several tasks, since the join keeps lines on its left side.
    """
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    prices = item_prices.dropDuplicates(["item_id", "valid_from"]).withColumn("valid_until", following)
    prices = prices.select(F.col("item_id").alias("priced_item"), "valid_from", "valid_until", F.col("price").alias("list_price"), "unit_cost")
    day = F.col("invoice_date")
    valid = (F.col("item_id") == F.col("priced_item")) & (day >= F.col("valid_from")) & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    full_price = F.col("qty").cast("double") * F.col("list_price").cast("double")
    return lines.join(prices, valid, "left").select(
        "rec_id",
        "invoice_id",
        "invoice_account",
        "item_id",
        "invoice_date",
        "line_amount",
        "qty",
        "valid_from",
        "list_price",
        "unit_cost",
        (F.col("line_amount") - F.col("qty") * F.col("unit_cost")).cast("decimal(38,4)").alias("margin"),
        F.when(full_price != 0, F.col("line_amount").cast("double") / full_price).alias("paid_share"),
    )


def reorder_reminders(window_lines: DataFrame, audience: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Items that a client is due to buy again between two days, by the usual gap between its purchases.

    The usual gap is the median number of days between consecutive purchase days of the
    client and item; lines without an invoice or with nothing bought don't count.
    """
    bought = window_lines.where("invoice_id is not null and item_id is not null and qty > 0")
    days = bought.select(F.col("invoice_account").alias("client_id"), "item_id", "invoice_date").distinct()
    days = days.join(audience.select("client_id"), "client_id", "left_semi")
    before = F.lag("invoice_date").over(Window.partitionBy("client_id", "item_id").orderBy("invoice_date"))
    rhythm = days.withColumn("gap", F.datediff("invoice_date", before)).groupBy("client_id", "item_id")
    rhythm = rhythm.agg(F.count("*").alias("purchase_days"), F.max("invoice_date").alias("last_date"), F.percentile("gap", F.lit(0.5)).alias("usual_gap"))
    due = F.date_add("last_date", F.floor(F.col("usual_gap") + 0.5).cast("int"))
    return rhythm.withColumn("due_date", due).where(F.col("due_date").between(F.lit(first), F.lit(last)))


def sales_subtotals(window_lines: DataFrame, account_regions: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Revenue, invoiced lines and clients by region, category and quarter, with every subtotal.

    ``by_region``, ``by_category`` and ``by_quarter`` tell a subtotal's null from an unknown
    region or category. Lines are reduced to one row per client, item and quarter before the
    lookups, and to one per client and group before they are spread over the eight groupings.
    """
    quarter = F.trunc("invoice_date", "quarter").alias("quarter")
    sums = [F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")]
    sold = window_lines.groupBy("invoice_account", "item_id", quarter).agg(F.sum("line_amount").alias("revenue"), F.count("invoice_id").alias("line_count"))
    sold = sold.join(inventory_items.select("item_id", "category"), "item_id", "left").groupBy("invoice_account", "category", "quarter").agg(*sums)
    regions = account_regions.select(F.col("account_num").alias("invoice_account"), "region_code")
    groups = ["region_code", "category", "quarter"]
    totals = sold.join(regions, "invoice_account", "left").cube(*groups).agg(
        *[(F.grouping(g) == 0).alias(f"by_{g.removesuffix('_code')}") for g in groups], *sums, F.count_distinct("invoice_account").alias("clients")
    )
    flags = ["by_region", "by_category", "by_quarter"]
    return totals.select(*groups, *flags, F.col("revenue").cast(TOTAL_TYPE).alias("revenue"), F.col("line_count").cast("long").alias("line_count"), "clients")

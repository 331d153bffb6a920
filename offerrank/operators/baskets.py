"""Items that clients buy on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items that share an invoice, with how often and the lift over chance.

    ``item_a`` comes before ``item_b``. ``lift`` is the pair's share of all invoices with items,
    divided by the product of both items' shares. The distinct items of each invoice are
    written once; the pairs, the item counts and the number of invoices all read that copy.
    """
    baskets = lines.where("invoice_id is not null and item_id is not null").select("invoice_id", "item_id").distinct()
    baskets = baskets.checkpoint(eager=True)
    first = baskets.withColumnRenamed("item_id", "item_a")
    second = baskets.withColumnRenamed("item_id", "item_b")
    pairs = first.join(second, "invoice_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    sold = baskets.groupBy("item_id").agg(F.count("*").alias("baskets"))
    invoices = baskets.agg(F.count_distinct("invoice_id")).scalar()
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(sold.toDF("item_a", "baskets_a"), "item_a")
        .join(sold.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b", (F.col("together").cast("double") * invoices / by_chance).alias("lift"))
    )

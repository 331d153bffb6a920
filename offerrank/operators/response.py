"""What published campaigns brought in after they were mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.columns import SECONDS_PER_DAY
from offerrank.operators.history import TOTAL_TYPE


def campaign_response(offers: DataFrame, sends: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Clients and offers with purchases up to ``days`` days after the mailing, per campaign.

    A client is mailed on the UTC day of the first message of a campaign; reminders change
    nothing. An offer (a listed item of a mailed client) is answered by the client's invoiced
    lines of the item from that day on. A line may answer several campaigns. Every campaign
    of ``offers`` has a row, mailed or not.

    Lines are read from the first mailing on and summed per client, item and day before they
    meet the offers.
    """
    sent_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("sent_at")) / SECONDS_PER_DAY).cast("int"))
    mailed = sends.groupBy("campaign_id", "client_id").agg(sent_day.alias("sent_day"))
    listed = offers.select("campaign_id", "client_id", F.col("product_id").alias("item_id")).distinct()
    daily = (
        lines.where(F.col("invoice_id").isNotNull() & (F.col("invoice_date") >= mailed.agg(F.min("sent_day")).scalar()))
        .groupBy(F.col("invoice_account").alias("client_id"), "item_id", "invoice_date")
        .agg(F.count("*").alias("n"), F.sum("line_amount").alias("amount"))
    )
    made, bought = listed.join(mailed, ["campaign_id", "client_id"]).alias("o"), daily.alias("d")
    answers = (
        (F.col("o.client_id") == F.col("d.client_id"))
        & (F.col("o.item_id") == F.col("d.item_id"))
        & F.col("d.invoice_date").between(F.col("o.sent_day"), F.date_add("o.sent_day", days))
    )
    per_offer = made.join(bought, answers, "left").groupBy("campaign_id", "o.client_id", "o.item_id")
    per_client = (
        per_offer.agg(F.sum("n").alias("lines"), F.sum("amount").alias("revenue"))
        .groupBy("campaign_id", "client_id")
        .agg(F.count("*").alias("offers"), F.count("lines").alias("bought"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    per_campaign = per_client.groupBy("campaign_id").agg(
        F.count("*").alias("clients"),
        F.sum("offers").alias("offers"),
        F.count_if(F.col("bought") > 0).alias("buyers"),
        F.sum("bought").alias("bought"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("clients", "offers", "buyers", "bought", "lines")]
    return (
        offers.select("campaign_id")
        .distinct()
        .join(per_campaign, "campaign_id", "left")
        .select("campaign_id", *counts, "revenue", (F.col("buyers") / F.col("clients")).alias("response_rate"))
    )

"""Messages for campaign lists that were not mailed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mail_address(email: str) -> Column:
    """An address without surrounding white space and in lower case; null if it has no '@'."""
    address = F.lower(F.regexp_replace(F.col(email), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(address.contains("@"), address)


def client_addresses(mailing_list: DataFrame) -> DataFrame:
    """``client_id, email``: the distinct usable addresses of each client."""
    rows = mailing_list.select(F.col("client_code").alias("client_id"), mail_address("email").alias("email"))
    return rows.where("email is not null").distinct()


def campaign_messages(offers: DataFrame, mailing_list: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """One message per unsent list and address: ``campaign_id, client_id, email, products, names``.

    ``products`` are the distinct items in list order (smallest score first, then by id),
    ``names`` their catalogue names at the same positions, null where unknown. Clients
    without a usable address get no message, nor do lists without a campaign id.
    """
    keys = ["campaign_id", "client_id"]
    addresses = client_addresses(mailing_list)
    unsent = offers.where("sent = 0 and campaign_id is not null").join(addresses.select("client_id").distinct(), "client_id", "left_semi")
    listed = unsent.groupBy(*keys, "product_id").agg(F.min("score").alias("score"))
    named = listed.join(inventory_items.select(F.col("item_id").alias("product_id"), "item_name"), "product_id", "left")
    entries = F.sort_array(F.collect_list(F.struct("score", "product_id", "item_name"))).alias("entries")
    lists = named.groupBy(*keys).agg(entries).select(*keys, F.col("entries.product_id").alias("products"), F.col("entries.item_name").alias("names"))
    return lists.join(addresses, "client_id").select(*keys, "email", "products", "names")

"""Declared schemas of the source tables and of the published outputs.

Sources are always read with these schemas (never inferred), so a file that
lacks a column fails at read time instead of producing silently wrong lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

INVOICE_LINES = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("invoice_account", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("line_amount", MONEY),
        T.StructField("qty", MONEY),
        T.StructField("sales_unit", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INVENTORY_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("blocked", T.BooleanType()),
    ]
)

ITEM_GROUP_MEMBERS = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
    ]
)

CUSTOMER_ACCOUNTS = T.StructType(
    [
        T.StructField("account_num", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cust_class", T.StringType()),
        T.StructField("price_group", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)

ACCOUNT_REGIONS = T.StructType(
    [
        T.StructField("account_num", T.StringType()),
        T.StructField("sales_centre", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

MAILING_LIST = T.StructType(
    [
        T.StructField("client_code", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("sales_centre", T.StringType()),
        T.StructField("point_of_sale", T.StringType()),
    ]
)

# The campaign table: seven columns, matched by position when appending.
CAMPAIGN = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("score", T.DoubleType()),
        T.StructField("sent", T.IntegerType()),
        T.StructField("unit", T.StringType()),
    ]
)

PUBLISHED_OFFERS = CAMPAIGN

CAMPAIGN_SENDS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

ITEM_PRICES = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("price", MONEY),
        T.StructField("unit_cost", MONEY),
    ]
)

TABLES: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES,
    "inventory_items": INVENTORY_ITEMS,
    "item_group_members": ITEM_GROUP_MEMBERS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "account_regions": ACCOUNT_REGIONS,
    "mailing_list": MAILING_LIST,
    "published_offers": PUBLISHED_OFFERS,
    "campaign_sends": CAMPAIGN_SENDS,
    "item_prices": ITEM_PRICES,
}

ITEM_REPORT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("client_count", T.LongType()),
        T.StructField("score_25th", T.DoubleType()),
        T.StructField("score_50th", T.DoubleType()),
        T.StructField("score_75th", T.DoubleType()),
    ]
)

CLIENT_REPORT = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("score_25th", T.DoubleType()),
        T.StructField("score_50th", T.DoubleType()),
        T.StructField("score_75th", T.DoubleType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

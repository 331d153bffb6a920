"""Who receives a campaign: the stored mailing list or a rule over accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.columns import has_edge_whitespace

RULE_COMPANY = "nor"
RULE_CLASSES = ("DST", "KEY", "A", "B")
RULE_PRICE_GROUP = "WHOLESALE"


def distinct_audience(mailing_list: DataFrame) -> DataFrame:
    """Each ``client_code`` of the mailing list once, as ``client_id``; values as stored."""
    return mailing_list.select(F.col("client_code").alias("client_id")).distinct()


def _rule_rows(
    customer_accounts: DataFrame,
    company: str,
    classes: Sequence[str],
    price_group: str,
) -> DataFrame:
    return customer_accounts.where(
        (F.col("company") == F.lit(company))
        & F.col("cust_class").isin(*classes)
        & (F.col("price_group") == F.lit(price_group))
        & F.col("email").contains("@")
    )


def audience_rule(
    customer_accounts: DataFrame,
    company: str = RULE_COMPANY,
    classes: Sequence[str] = RULE_CLASSES,
    price_group: str = RULE_PRICE_GROUP,
) -> DataFrame:
    """Accounts of ``company`` with a listed class, the price group and an email with '@'.

    Comparisons are exact (case and blanks count); a null class, price group
    or email fails. Rows of the same account in other companies are ignored.
    """
    rows = _rule_rows(customer_accounts, company, classes, price_group)
    return rows.select(F.col("account_num").alias("client_id")).distinct()


def audience_regions(
    customer_accounts: DataFrame,
    account_regions: DataFrame,
    company: str = RULE_COMPANY,
    classes: Sequence[str] = RULE_CLASSES,
    price_group: str = RULE_PRICE_GROUP,
) -> DataFrame:
    """The rule audience in the mailing-list layout, with sales centre and region.

    A qualifying client without a region row keeps null region columns.
    ``(account_num, company)`` rows are copies of each other, so one is kept.
    """
    rows = (
        _rule_rows(customer_accounts, company, classes, price_group)
        .select("account_num", "email", "cust_name")
        .dropDuplicates(["account_num"])
    )
    regions = account_regions.select(
        "account_num", "sales_centre", F.col("region_code").alias("point_of_sale")
    )
    return rows.join(regions, "account_num", "left").select(
        "email",
        F.col("cust_name").alias("client_name"),
        F.col("account_num").alias("client_code"),
        "sales_centre",
        "point_of_sale",
    )


def audience_quality(mailing_list: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Per mailing-list code: rows, distinct emails, known account, edge blanks."""
    per_code = mailing_list.groupBy("client_code").agg(
        F.count(F.lit(1)).alias("list_rows"), F.count_distinct("email").alias("emails")
    )
    accounts = customer_accounts.select(F.col("account_num").alias("client_code")).distinct()
    known = accounts.withColumn("known", F.lit(True))
    return per_code.join(known, "client_code", "left").select(
        "client_code",
        "list_rows",
        "emails",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        has_edge_whitespace("client_code").alias("padded"),
    )

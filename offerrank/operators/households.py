"""Client accounts that belong together because they share email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators.mailing import mail_address


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the links ``a``, ``b`` (text): the smallest node it can reach.

    In each round, every node hands its smallest neighbour to its other neighbours. Paths
    halve from round to round, so long chains take few rounds. A node with very many
    neighbours is only ever reduced to a minimum, which is taken before rows move.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        both = edges.toDF("node", "other").union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        pairs = F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))
        edges = edges.join(least, "high").select(F.explode(pairs).alias("e")).select("e.*").where("high <> low").distinct().checkpoint()
    return edges.toDF("node", "root").union(edges.select("low", "low").distinct())


def client_households(customer_accounts: DataFrame, mailing_list: DataFrame) -> DataFrame:
    """``client_id, household_id, accounts`` for every account of either table.

    Accounts that share an address, or are linked by a chain of others that do, are one
    household, named after its smallest account. Case and surrounding white space of an
    address don't matter; values without '@' are no addresses.
    """
    rows = customer_accounts.select(F.col("account_num").alias("client_id"), "email")
    rows = rows.union(mailing_list.select("client_code", "email")).select("client_id", mail_address("email").alias("email"))
    rows = rows.where("client_id is not null").distinct().checkpoint()
    addressed = rows.where("email is not null")
    first = addressed.groupBy("email").agg(F.min("client_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = addressed.join(first, "email").select(F.col("client_id").alias("a"), F.col("first").alias("b"))
    homes = rows.select("client_id").distinct().join(smallest_reachable(links).withColumnRenamed("node", "client_id"), "client_id", "left")
    homes = homes.select("client_id", F.coalesce("root", "client_id").alias("household_id"))
    return homes.join(homes.groupBy("household_id").agg(F.count("*").alias("accounts")), "household_id").select("client_id", "household_id", "accounts")

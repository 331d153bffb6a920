"""Preparing the messages of unsent campaign lists, once for each list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerrank.operators.mailing import campaign_messages
from offerrank.sinks.campaign_table import materialise


def prepare_mailing(campaign_table, mailing_list: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """The messages of all unsent lists, whose rows are marked as sent in one step.

    The messages are stored before any row changes. If marking fails, the error is raised and
    every list is still unsent, so the next run prepares the same messages; after a success a
    second run prepares none. ``campaign_table`` has ``read`` and ``mark_sent``.
    """
    messages = materialise(campaign_messages(campaign_table.read(), mailing_list, inventory_items))
    campaign_table.mark_sent(messages.select("campaign_id", "client_id").distinct())
    return messages

"""Purchase histories: totals of window lines by client and item or category.

Both campaign signals come from one aggregate of the audience's window lines
by ``(client_id, item_id)``. The item signal filters it to promoted items; the
category signal rolls it up through the catalogue. Aggregating first means
every later join works on one row per client and item instead of one row per
invoice line, and the partial (map-side) aggregation absorbs accounts that
hold a large share of all lines.

Filters by audience or promotion are semi joins on the aggregate, so lines are
never shuffled just to be filtered. Where the other side is small enough to be
broadcast (``spark.sql.autoBroadcastJoinThreshold``), the planner moves the join
below the aggregate, and lines are filtered as they are read. Larger sides meet
the aggregate in a sort-merge join, which AQE re-plans with the measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.columns import in_window
from offerrank.functions.ordering import global_positions

TOTAL_TYPE = "decimal(28,2)"


def window_lines(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Invoice lines with ``start <= invoice_date <= end``; the filter reaches the scan."""
    return lines.where(in_window("invoice_date", start, end))


def _totals(grouped) -> DataFrame:
    # ``last_invoice_date`` (latest day of an invoiced line) lets the lapse
    # test reuse this aggregate; Spark prunes it wherever it is not read.
    return grouped.agg(
        F.sum("line_amount").alias("revenue"),
        F.count("invoice_id").alias("line_count"),
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("invoice_id").isNotNull(), F.col("invoice_date"))).alias("last_invoice_date"),
    )


def client_item_totals(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue, invoiced line count, quantity and all lines per ``(invoice_account, item_id)``.

    Covers every client; a null ``item_id`` forms its own group and ids are
    taken as stored. ``line_count`` counts lines with a non-null invoice id.
    """
    wl = window_lines(lines, start, end).select(
        "invoice_account", "item_id", "invoice_id", "line_amount", "qty", "invoice_date"
    )
    return _totals(wl.groupBy("invoice_account", "item_id")).select(
        "invoice_account", "item_id", "revenue", "line_count", "qty", "lines"
    )


def audience_item_totals(
    lines: DataFrame, audience: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """``(client_id, item_id, revenue, line_count, qty, lines)`` over the audience's window lines.

    The audience is a set of ``client_id``.
    """
    wl = window_lines(lines, start, end).select(
        F.col("invoice_account").alias("client_id"), "item_id", "invoice_id", "line_amount", "qty", "invoice_date"
    )
    return _totals(wl.groupBy("client_id", "item_id")).join(audience.select("client_id"), "client_id", "left_semi")


def promoted_sales(base: DataFrame, promoted: DataFrame) -> DataFrame:
    """Totals of each promoted item per buying client.

    ``base`` comes from :func:`audience_item_totals`; ``promoted`` is a set of
    ``item_id``. Items missing from the catalogue still count.
    """
    # ``promoted`` is a set, so an inner join keeps each total once. Unlike a
    # semi join it is not pushed below the aggregate in ``base``, so the item
    # and category signals share one scan and aggregate of the lines.
    return base.join(promoted.select("item_id").distinct(), "item_id").select(
        "item_id", "client_id", "revenue", "line_count", "qty"
    )


def item_history(sales: DataFrame, promoted: DataFrame) -> DataFrame:
    """The rows of :func:`promoted_sales`, plus an empty row per item that nobody bought.

    The empty rows are found apart, so a popular item's buyers stay spread over
    the tasks they come from. ``sales`` is read twice: pass a plan's
    materialised totals where reading it is costly.
    """
    unsold = promoted.select("item_id").join(sales.select("item_id").distinct(), "item_id", "left_anti")
    return sales.unionByName(unsold, allowMissingColumns=True)


def client_category_totals(base: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll client-item totals up to ``(client_id, category)``.

    ``categories`` maps ``item_id`` to ``category``; items absent from it or
    uncategorised fall into the null category, which is one group.
    """
    tagged = base.join(categories.select("item_id", "category"), "item_id", "left")
    out = tagged.groupBy("client_id", "category").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("qty").cast(TOTAL_TYPE).alias("qty"),
    )
    return out.select("client_id", "category", "revenue", "line_count", "qty")


def category_history(category_totals: DataFrame, promoted_categories: DataFrame) -> DataFrame:
    """Spread client-category totals over every promoted item of the category.

    ``promoted_categories`` is ``(item_id, category)`` for the promoted items;
    a null category matches nothing, leaving the item one empty row.

    An inner join can broadcast the promotion or split a large category over several tasks,
    which a left join from the promotion can't; items without buyers are added apart.
    """
    columns = ["item_id", "category", "client_id", "revenue", "line_count", "qty"]
    promo = promoted_categories.select("item_id", "category")
    totals = category_totals.where(F.col("category").isNotNull())
    unsold = promo.join(totals.select("category").distinct(), "category", "left_anti")
    return promo.join(totals, "category").select(columns).unionByName(unsold, allowMissingColumns=True)


def lapsed_category_buyers(
    lines: DataFrame,
    audience: DataFrame,
    catalogue: DataFrame,
    categories: DataFrame,
    start: dt.date,
    end: dt.date,
    recent_start: dt.date,
) -> DataFrame:
    """Audience clients who bought in a category before ``recent_start`` and not since.

    Returns ``(client_id, category, line_count, last_invoice_date)`` for every
    audience client and category of ``categories`` (a set of ``category``)
    with invoiced window lines before ``recent_start`` and none from
    ``recent_start`` to ``end``: a win-back list. ``line_count`` counts those
    earlier lines and ``last_invoice_date`` is the latest of them. Lines
    without an invoice id do not count either way; ``catalogue`` maps
    ``item_id`` to ``category`` and items missing from it are skipped.

    Lines are reduced to one row per client and item before the catalogue
    lookup, so the joins and the final roll-up work on aggregates.
    """
    wl = (
        window_lines(lines, start, end)
        .where(F.col("invoice_id").isNotNull())
        .select(F.col("invoice_account").alias("client_id"), "item_id", "invoice_date")
    )
    per_item = wl.groupBy("client_id", "item_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.max("invoice_date").alias("last_invoice_date")
    )
    per_item = per_item.join(audience.select("client_id"), "client_id", "left_semi")
    return lapsed_from_item_totals(per_item, catalogue, categories, recent_start)


def lapsed_from_item_totals(
    item_totals: DataFrame, catalogue: DataFrame, categories: DataFrame, recent_start: dt.date
) -> DataFrame:
    """The lapse test of :func:`lapsed_category_buyers` on client-item totals.

    ``item_totals`` holds ``client_id, item_id, line_count`` (invoiced window
    lines) and ``last_invoice_date`` (latest day of one, null when none), as
    :func:`audience_item_totals` returns, so a campaign plan can reuse the
    aggregate it already has instead of reading the lines again.
    """
    wanted = categories.where(F.col("category").isNotNull()).select("category").distinct()
    tagged = (
        item_totals.select("client_id", "item_id", "line_count", "last_invoice_date")
        .join(catalogue.select("item_id", "category"), "item_id")
        .join(wanted, "category", "left_semi")
    )
    per_category = tagged.groupBy("client_id", "category").agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.max("last_invoice_date").alias("last_invoice_date"),
    )
    return per_category.where(F.col("last_invoice_date") < F.lit(recent_start)).select(
        "client_id", "category", "line_count", "last_invoice_date"
    )


def client_rfm(lines: DataFrame, audience: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Recency, frequency and monetary value of each audience client over the window.

    Returns ``(client_id, last_invoice_date, recency_days, invoices, lines,
    revenue)`` for audience clients with at least one invoiced window line:
    the latest invoice day, days from it to ``end``, distinct invoices, lines
    and their summed amount (returns included). Lines without an invoice id
    do not count.

    The distinct invoice count is planned as a two-step aggregate keyed by
    client and invoice first, so one account with a large share of all lines
    is spread over many tasks before its per-client row is merged.
    """
    wl = (
        window_lines(lines, start, end)
        .where(F.col("invoice_id").isNotNull())
        .select(F.col("invoice_account").alias("client_id"), "invoice_id", "invoice_date", "line_amount")
    )
    out = wl.groupBy("client_id").agg(
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").cast(TOTAL_TYPE).alias("revenue"),
    )
    return out.join(audience.select("client_id"), "client_id", "left_semi").select(
        "client_id",
        "last_invoice_date",
        F.datediff(F.lit(end), F.col("last_invoice_date")).alias("recency_days"),
        "invoices",
        "lines",
        "revenue",
    )


def item_repeat_buyers(
    lines: DataFrame, audience: DataFrame, promoted: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Buyers and repeat buyers of each promoted item among the audience.

    Returns ``(item_id, buyers, repeat_buyers, repeat_rate)`` for every item of
    ``promoted`` (a set of ``item_id``): audience clients with an invoiced
    window line of the item, those with two or more distinct invoices of it,
    and their ratio (null for an unsold item, which keeps a row with zero
    buyers). Lines without an invoice id do not count.
    """
    items = promoted.select("item_id").distinct()
    wl = (
        window_lines(lines, start, end)
        .where(F.col("invoice_id").isNotNull())
        .select(F.col("invoice_account").alias("client_id"), "item_id", "invoice_id")
    )
    per_client = wl.groupBy("item_id", "client_id").agg(F.count_distinct("invoice_id").alias("invoices"))
    per_client = per_client.join(items, "item_id", "left_semi").join(audience.select("client_id"), "client_id", "left_semi")
    per_item = per_client.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("invoices") >= 2, True)).alias("repeat_buyers"),
    )
    out = items.join(per_item, "item_id", "left").select(
        "item_id",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("repeat_buyers", F.lit(0)).alias("repeat_buyers"),
    )
    return out.withColumn(
        "repeat_rate", F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers"))
    )


def numbered_by_item(history: DataFrame) -> DataFrame:
    """A history sorted by item, then client, with each row's ``position`` from 1.

    Sorting is a global range shuffle; use it only where the order is the
    point (a report or an export), never between pipeline steps.
    """
    return global_positions(history, [F.col("item_id").asc(), F.col("client_id").asc()])

"""Ready-to-run jobs over a warehouse folder, one function per result.

Each function takes a session and the folder holding the source tables as
``<name>.parquet`` and returns a lazy DataFrame with the default campaign
parameters (``offerrank.settings.DEFAULT_PARAMS``). They are thin: the work is
in ``offerrank.operators`` and :class:`offerrank.plans.campaign.CampaignPlan`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.columns import quarters_back_start
from offerrank.operators import audience as aud
from offerrank.operators import (
    baskets,
    compare,
    discoveries,
    history,
    households,
    margin,
    promotion,
    quality,
    ranking,
    response,
    sales,
    tuning,
)
from offerrank.plans.campaign import CampaignPlan
from offerrank.settings import DEFAULT_PARAMS
from offerrank.sources.tables import SourceTables

#: Last day of the history that backtested results learn from; the year after it tests them.
LEARN_UNTIL = dt.date(2024, 12, 31)


def _plan(spark: SparkSession, tables_dir: str, **changes) -> CampaignPlan:
    params = DEFAULT_PARAMS.with_(**changes) if changes else DEFAULT_PARAMS
    return CampaignPlan.from_tables(SourceTables(spark, tables_dir), params)


# -- promotion and audience ---------------------------------------------------


def promotion_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    return promotion.promotion_items(t.item_group_members, t.inventory_items, p.company, p.group_id)


def promotion_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return promotion.promotion_coverage(t.item_group_members, t.inventory_items)


def distinct_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.distinct_audience(SourceTables(spark, tables_dir).mailing_list)


def audience_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.audience_rule(SourceTables(spark, tables_dir).customer_accounts)


def audience_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return aud.audience_regions(t.customer_accounts, t.account_regions)


def audience_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return aud.audience_quality(t.mailing_list, t.customer_accounts)


# -- histories and totals --------------------------------------------------------


def client_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = DEFAULT_PARAMS
    return history.client_item_totals(SourceTables(spark, tables_dir).invoice_lines, p.start, p.end)


def client_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).category_totals


def item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each promoted item per client, read twice from one copy of the item totals."""
    return _plan(spark, tables_dir).with_materialised_totals().item_history


def category_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals of each client per promoted item, read twice from one copy of the item totals."""
    return _plan(spark, tables_dir).with_materialised_totals().category_history


# -- affinities and ranking ------------------------------------------------------


def item_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).item_affinity


def client_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).client_category_affinity.select("client_id", "category", "line_count", "affinity")


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).category_affinity


def blended_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).blended_ranking.select(
        "client_id", "item_id", "affinity_item", "affinity_category", "blended_score", "rank"
    )


def top_k_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).top_ranking(3).select("client_id", "item_id", "blended_score", "rank")


def campaign_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).recommendations


def campaign_rule_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    plan = CampaignPlan.from_tables(t, DEFAULT_PARAMS, audience=aud.audience_rule(t.customer_accounts))
    return plan.recommendations


def campaign_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30T00:00:00+00:00") -> DataFrame:
    from offerrank.functions.columns import utc_instant

    t = SourceTables(spark, tables_dir)
    lines = t.invoice_lines.where(F.col("loaded_at") <= utc_instant(as_of))
    return CampaignPlan.from_tables(t, DEFAULT_PARAMS, lines=lines).recommendations


def presentation_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerrank.functions.ordering import global_positions
    from offerrank.operators.ranking import presentation_keys

    # Unused columns are left out before the rows are sorted and stored.
    columns = ["client_id", "item_id", "blended_score", "revenue_item", "revenue_category", "rank"]
    ranked = _plan(spark, tables_dir).blended_ranking.select(columns)
    return global_positions(ranked, presentation_keys()).select("position", *columns)


# -- reports ---------------------------------------------------------------------


def campaign_diff(spark: SparkSession, tables_dir: str, previous_campaign_id: str = "2025AUTUMNLIST") -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return compare.campaign_diff(t.published_offers, previous_campaign_id, _plan(spark, tables_dir).recommendations)


# -- data quality ----------------------------------------------------------------


def invoice_lines_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return quality.invoice_lines_checks(t.invoice_lines, t.inventory_items)


def invoice_line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_line_duplicates(SourceTables(spark, tables_dir).invoice_lines)


def invoice_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_lines_dedup(SourceTables(spark, tables_dir).invoice_lines)


def unknown_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return quality.unknown_items(t.invoice_lines, t.inventory_items)


def campaign_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.campaign_table_checks(SourceTables(spark, tables_dir).published_offers)


def invoice_lines_categorised(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    promoted = promotion.promoted_item_ids(t.item_group_members, p.company, p.group_id)
    return compare.invoice_lines_categorised(t.invoice_lines, t.inventory_items, promoted)


def revenue_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.revenue_scaling(client_item_totals(spark, tables_dir))


# -- approximate -------------------------------------------------------------------


# -- sources and sinks -------------------------------------------------------------


def parameterized_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    import datetime as dt

    from offerrank.sources.parameterized import parameterized_item_history as run

    t = SourceTables(spark, tables_dir)
    return run(
        spark,
        t.invoice_lines,
        t.item_group_members,
        t.mailing_list,
        company="vst",
        group_id="2025CLEARANCE",
        start=dt.date(2020, 1, 1),
        end=dt.date(2024, 12, 31),
    )


def invoice_lines_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from offerrank.settings import shared_dir
    from offerrank.sources.invoice_load import load_invoice_lines

    base = out_dir or shared_dir(spark, "sales-load")
    return load_invoice_lines(
        spark, SourceTables(spark, tables_dir).path("invoice_lines"), f"{base}/sales", f"{base}/quarantine"
    )


def campaign_all_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerrank.plans.all_promotions import all_promotions_recommendations

    t = SourceTables(spark, tables_dir)
    return all_promotions_recommendations(
        t.invoice_lines, t.inventory_items, t.item_group_members, aud.distinct_audience(t.mailing_list)
    )


def campaign_all_promotions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerrank.plans.all_promotions import all_promotions_summary

    t = SourceTables(spark, tables_dir)
    return all_promotions_summary(campaign_all_promotions(spark, tables_dir), t.item_group_members)


def campaign_rank_stability(
    spark: SparkSession,
    tables_dir: str,
    previous_campaign_id: str = "2025SUMMERLIST",
    current_campaign_id: str = "2025AUTUMNLIST",
) -> DataFrame:
    """List churn per client between two consecutive published campaigns."""
    t = SourceTables(spark, tables_dir)
    return compare.campaign_rank_stability(t.published_offers, previous_campaign_id, current_campaign_id)


def category_affinity_drift(
    spark: SparkSession,
    tables_dir: str,
    before: tuple[str, str] = ("2024-01-01", "2024-12-31"),
    after: tuple[str, str] = ("2025-01-01", "2025-12-31"),
) -> DataFrame:
    """Change of each client's promoted-category affinity between two date windows."""
    import datetime as dt

    def affinity(window: tuple[str, str], name: str) -> DataFrame:
        start, end = (dt.date.fromisoformat(d) for d in window)
        plan = _plan(spark, tables_dir, start=start, end=end)
        return plan.client_category_affinity.select("client_id", "category", F.col("affinity").alias(name))

    both = affinity(before, "affinity_before").join(
        affinity(after, "affinity_after"), ["client_id", "category"], "full"
    )
    change = F.coalesce(F.col("affinity_after"), F.lit(0.0)) - F.coalesce(F.col("affinity_before"), F.lit(0.0))
    return both.select("client_id", "category", "affinity_before", "affinity_after", change.alias("change"))


def client_list_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published pair, which signal placed it and the client's counts behind it.

    ``signal`` is ``item`` (bought, no category count), ``category`` (only the
    category was bought) or ``both``; ``item_lines`` and ``category_lines`` are
    the invoiced line counts behind the two affinities.
    """
    plan = _plan(spark, tables_dir)
    top = plan.top_ranking()
    item_counts = plan.item_affinity.select("client_id", "item_id", F.col("line_count").alias("item_lines"))
    category_counts = plan.client_category_affinity.select(
        "client_id", "category", F.col("line_count").alias("category_lines")
    )
    signal = (
        F.when(F.col("affinity_item").isNotNull() & F.col("affinity_category").isNotNull(), F.lit("both"))
        .when(F.col("affinity_item").isNotNull(), F.lit("item"))
        .otherwise(F.lit("category"))
    )
    return (
        top.join(item_counts, ["client_id", "item_id"], "left")
        .join(plan.promoted_categories, "item_id", "left")
        .join(category_counts, ["client_id", "category"], "left")
        .select(
            "client_id",
            F.col("item_id").alias("product_id"),
            F.col("rank").cast("double").alias("score"),
            signal.alias("signal"),
            "item_lines",
            "category",
            "category_lines",
        )
    )


def region_category_reach(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per sales region and promoted category: audience clients with category affinity >= ``threshold``.

    A client without a region row, or with a null region code, counts under a
    null region.
    """
    t = SourceTables(spark, tables_dir)
    affinities = _plan(spark, tables_dir).client_category_affinity.where(F.col("affinity") >= F.lit(threshold))
    regions = t.account_regions.select(F.col("account_num").alias("client_id"), "region_code")
    return (
        affinities.join(regions, "client_id", "left")
        .groupBy("region_code", "category")
        .agg(F.count_distinct("client_id").alias("clients"))
    )


def client_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced line counts per audience client, promoted category and calendar quarter of the window.

    ``quarter_start`` is the first day of the quarter; only quarters with at
    least one invoiced line appear.
    """
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    plan = _plan(spark, tables_dir)
    cats = plan.promoted_categories.where(F.col("category").isNotNull()).select("category").distinct()
    lines = history.window_lines(t.invoice_lines, p.start, p.end).where(F.col("invoice_id").isNotNull())
    quarter = F.trunc("invoice_date", "quarter").alias("quarter_start")
    # Counted before the lookups, which then see one row per client, item and quarter.
    counts = lines.groupBy(F.col("invoice_account").alias("client_id"), "item_id", quarter).agg(F.count("*").alias("n"))
    tagged = counts.join(plan.audience, "client_id", "left_semi").join(t.inventory_items.select("item_id", "category"), "item_id").join(
        cats, "category", "left_semi"
    )
    return tagged.groupBy("client_id", "category", "quarter_start").agg(F.sum("n").alias("line_count"))


def lapsed_buyers(spark: SparkSession, tables_dir: str, recent_quarters: int = 2) -> DataFrame:
    """Win-back list: audience clients who stopped buying in a promoted category.

    Per audience client and category of the promotion: invoiced lines in the
    window before its last ``recent_quarters`` calendar quarters, and none in
    those quarters. ``line_count`` and ``last_invoice_date`` describe the
    earlier lines.
    """
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    plan = _plan(spark, tables_dir)
    return history.lapsed_category_buyers(
        t.invoice_lines,
        plan.audience,
        promotion.catalogue_categories(t.inventory_items),
        plan.promoted_categories,
        p.start,
        p.end,
        quarters_back_start(p.end, recent_quarters),
    )


def client_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency (days to the window end), frequency (invoices, lines) and revenue per audience client."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    return history.client_rfm(t.invoice_lines, _plan(spark, tables_dir).audience, p.start, p.end)


def item_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promoted item: audience buyers, repeat buyers (two or more invoices) and their ratio."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    plan = _plan(spark, tables_dir)
    return history.item_repeat_buyers(t.invoice_lines, plan.audience, plan.promoted, p.start, p.end)


def campaign_win_back(spark: SparkSession, tables_dir: str, recent_quarters: int = 2) -> DataFrame:
    """Campaign lists limited to each client's lapsed promoted categories (see :func:`lapsed_buyers`).

    The client-item totals are materialised first (one pass over the lines),
    so the lapse test and both signals read that copy instead of the lines.
    """
    plan = _plan(spark, tables_dir).with_materialised_totals()
    return plan.win_back(quarters_back_start(DEFAULT_PARAMS.end, recent_quarters))


def histories_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item and the category history, each sorted by item and client and numbered from 1."""
    plan = _plan(spark, tables_dir).with_materialised_totals()
    columns = ["history", "position", "item_id", "category", "client_id", "revenue", "line_count", "qty"]
    by_item = history.numbered_by_item(plan.item_history).withColumns({"history": F.lit("item"), "category": F.lit(None).cast("string")})
    by_category = history.numbered_by_item(plan.category_history).withColumn("history", F.lit("category"))
    return by_item.select(columns).union(by_category.select(columns))


def campaign_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published campaign: mailed clients, their offers, and purchases within 30 days of the mailing."""
    t = SourceTables(spark, tables_dir)
    return response.campaign_response(t.published_offers, t.campaign_sends, t.invoice_lines)


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items on the same invoice in the window, with their lift, to place companion items."""
    p = DEFAULT_PARAMS
    return baskets.items_bought_together(history.window_lines(SourceTables(spark, tables_dir).invoice_lines, p.start, p.end))


def campaign_margin_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign lists ranked by blended score times margin, with the list price of the window's last day."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    return margin.margin_lists(_plan(spark, tables_dir).blended_ranking, margin.prices_on(t.item_prices, p.end), p.k, p.campaign_id)


def client_discoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoted items each mailing-list client never bought, by what similar clients bought up to 2024."""
    plan = _plan(spark, tables_dir)
    lines = history.window_lines(plan.lines, DEFAULT_PARAMS.start, LEARN_UNTIL)
    return discoveries.discoveries(discoveries.purchase_counts(lines), plan.promoted, plan.audience, DEFAULT_PARAMS.k)


def campaign_weight_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How lists from lines up to 2024 would have met the purchases of 2025, for eleven weightings."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    audience = aud.distinct_audience(t.mailing_list)
    totals = tuning.split_totals(t.invoice_lines, audience, p.start, LEARN_UNTIL, p.end).checkpoint()
    plan = CampaignPlan(None, t.inventory_items, t.item_group_members, audience, p, totals)
    weights = [(w / 10, (10 - w) / 10) for w in range(11)]
    candidates = ranking.top_candidates(
        plan.item_affinity, plan.client_category_affinity, plan.promoted_categories, p.k, category_weights=[w for _, w in weights]
    )
    bought = totals.where("bought_later").join(plan.promoted, "item_id").select("client_id", "item_id")
    found = tuning.weighting_backtest(candidates, bought, weights, p.k)
    return found.withColumn("item_weight", (F.col("weighting") / 10).cast("decimal(2,1)")).select("item_weight", *found.columns[1:])


def invoice_line_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with the price and cost valid on its day, its margin and the share of the list price paid."""
    t = SourceTables(spark, tables_dir)
    return sales.line_margins(t.invoice_lines, t.item_prices)


def reorder_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items each mailing-list client is due to buy again in January 2026, by its own buying rhythm."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    lines = history.window_lines(t.invoice_lines, p.start, p.end)
    return sales.reorder_reminders(lines, aud.distinct_audience(t.mailing_list), dt.date(2026, 1, 1), dt.date(2026, 1, 31))


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the window by region, category and quarter, with every subtotal and the grand total."""
    t, p = SourceTables(spark, tables_dir), DEFAULT_PARAMS
    return sales.sales_subtotals(history.window_lines(t.invoice_lines, p.start, p.end), t.account_regions, t.inventory_items)


def client_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into households by the email addresses they share."""
    t = SourceTables(spark, tables_dir)
    return households.client_households(t.customer_accounts, t.mailing_list)

"""The campaign pipeline as one lazy plan.

``CampaignPlan`` wires the operators together for one set of inputs and
parameters. Every stage is a DataFrame built on demand; nothing runs until a
caller acts on one. Stages share their inputs, so e.g. the recommendations
and the reports built from one plan read the invoice lines once per action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators import affinity, history, promotion, ranking
from offerrank.operators.audience import distinct_audience
from offerrank.settings import DEFAULT_PARAMS, CampaignParams
from offerrank.sources.tables import SourceTables


@dataclass
class CampaignPlan:
    """Inputs: invoice lines, catalogue, promotion groups and an audience of ``client_id``.

    ``totals`` may replace ``lines``: client-item totals of the audience's
    window lines (``client_id, item_id, revenue, line_count, qty``), as kept by
    the incremental and streaming refreshes. Everything downstream is the same.
    """

    lines: DataFrame | None
    inventory_items: DataFrame
    item_group_members: DataFrame
    audience: DataFrame
    params: CampaignParams = field(default_factory=lambda: DEFAULT_PARAMS)
    totals: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        tables: SourceTables,
        params: CampaignParams = DEFAULT_PARAMS,
        audience: DataFrame | None = None,
        lines: DataFrame | None = None,
    ) -> "CampaignPlan":
        """Plan over a warehouse folder; the audience defaults to the mailing list."""
        return cls(
            lines=lines if lines is not None else tables.invoice_lines,
            inventory_items=tables.inventory_items,
            item_group_members=tables.item_group_members,
            audience=audience if audience is not None else distinct_audience(tables.mailing_list),
            params=params,
        )

    def with_materialised_totals(self) -> "CampaignPlan":
        """The same plan reading a checkpointed copy of the client-item totals.

        Within one action both signals already share one scan and aggregate of
        the lines. Use this when several separate actions (e.g. the lists and
        the full ranking and histories) run on the same totals: the copy is
        far smaller than the lines and survives the loss of executors.
        """
        return CampaignPlan(
            lines=None,
            inventory_items=self.inventory_items,
            item_group_members=self.item_group_members,
            audience=self.audience,
            params=self.params,
            totals=self.base.checkpoint(eager=True),
        )

    # -- promotion -------------------------------------------------------
    @cached_property
    def promoted(self) -> DataFrame:
        p = self.params
        return promotion.promoted_item_ids(self.item_group_members, p.company, p.group_id)

    @cached_property
    def promoted_categories(self) -> DataFrame:
        """``(item_id, category)`` of the promoted items; null when unknown."""
        return self.promoted.join(promotion.catalogue_categories(self.inventory_items), "item_id", "left")

    # -- histories ---------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        if self.totals is not None:
            return self.totals
        p = self.params
        return history.audience_item_totals(self.lines, self.audience, p.start, p.end)

    @cached_property
    def scoring_base(self) -> DataFrame:
        """``base`` without the null-item group.

        Lines without an item can join no promoted item or category, so the
        signals never need them. Giving both signals this same input (with the
        same ``item_id IS NOT NULL`` filter pushed into the scan) lets Spark
        reuse one scan and aggregate of the lines for both.
        """
        return self.base.where(F.col("item_id").isNotNull())

    @cached_property
    def promoted_sales(self) -> DataFrame:
        return history.promoted_sales(self.scoring_base, self.promoted)

    @cached_property
    def item_history(self) -> DataFrame:
        return history.item_history(self.promoted_sales, self.promoted)

    @cached_property
    def category_totals(self) -> DataFrame:
        """All client-category totals, the null category (unknown or missing items) included."""
        return history.client_category_totals(self.base, promotion.catalogue_categories(self.inventory_items))

    @cached_property
    def scoring_category_totals(self) -> DataFrame:
        return history.client_category_totals(self.scoring_base, promotion.catalogue_categories(self.inventory_items))

    @cached_property
    def category_history(self) -> DataFrame:
        return history.category_history(self.scoring_category_totals, self.promoted_categories)

    # -- affinities ----------------------------------------------------------
    @cached_property
    def item_affinity(self) -> DataFrame:
        return affinity.item_affinity(self.promoted_sales)

    @cached_property
    def client_category_affinity(self) -> DataFrame:
        return affinity.client_category_affinity(self.scoring_category_totals, self.promoted_categories)

    @cached_property
    def category_affinity(self) -> DataFrame:
        return affinity.category_affinity(self.client_category_affinity, self.promoted_categories)

    # -- ranking ---------------------------------------------------------------
    @cached_property
    def blended_ranking(self) -> DataFrame:
        p = self.params
        return ranking.blended_ranking(self.item_affinity, self.category_affinity, p.item_weight, p.category_weight)

    def top_ranking(self, k: int | None = None) -> DataFrame:
        """Rows of the blended ranking with ``rank <= k`` (default: the run's ``k``)."""
        p = self.params
        return ranking.top_k_ranking(
            self.item_affinity,
            self.client_category_affinity,
            self.promoted_categories,
            k or p.k,
            p.item_weight,
            p.category_weight,
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        """Each client's best ``k`` items in the seven-column campaign layout."""
        return ranking.campaign_layout(self.top_ranking(), self.params.campaign_id)

    def win_back(self, recent_start: dt.date) -> DataFrame:
        """Win-back lists in the campaign layout for clients who lapsed in a promoted category.

        For each audience client, only the promoted items of categories the
        client bought in before ``recent_start`` and not since (see
        :func:`offerrank.operators.history.lapsed_category_buyers`) are
        candidates. They keep their blended scores from the full ranking and
        are ranked again, the best ``k`` per client. Restricting whole
        categories keeps the top-k pruning exact.
        """
        p = self.params
        catalogue = promotion.catalogue_categories(self.inventory_items)
        if "last_invoice_date" in self.base.columns:
            # The client-item aggregate carries each pair's last invoice day.
            # On a plan with materialised totals the lapse test and both
            # signals read that copy and no lines; on a lazy plan Spark prunes
            # the aggregate per branch, so the lines are aggregated twice.
            lapsed = history.lapsed_from_item_totals(self.base, catalogue, self.promoted_categories, recent_start)
        else:
            lapsed = history.lapsed_category_buyers(
                self.lines, self.audience, catalogue, self.promoted_categories, p.start, p.end, recent_start
            )
        lapsed = lapsed.select("client_id", "category")
        item_aff = self.item_affinity.join(
            self.promoted_categories.where(F.col("category").isNotNull()), "item_id"
        ).join(lapsed, ["client_id", "category"], "left_semi")
        category_aff = self.client_category_affinity.join(lapsed, ["client_id", "category"], "left_semi")
        ranked = ranking.top_k_ranking(
            item_aff, category_aff, self.promoted_categories, p.k, p.item_weight, p.category_weight
        )
        return ranking.campaign_layout(ranked, p.campaign_id)


"""Keeping campaign lists current as invoice lines arrive.

State is the audience's client-item totals over the window next to the lists
computed from them, bucketed by client, one version per micro-batch (or per
incremental run):

1. the new lines are aggregated to client-item totals (the delta);
2. in every bucket holding a client of the delta, the new totals are the
   previous ones plus the delta, summed per key;
3. only clients in the delta can change (maxima and ranks are per client), so
   their lists are recomputed from their totals and replace their old lists;
4. the manifest of version ``n`` is written (the commit) and the lists are
   published to the campaign table.

Every version is written with a partition overwrite keyed by ``n``, so a
replayed batch rewrites the same version from the same inputs: nothing is
lost or counted twice after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerrank.operators.history import audience_item_totals
from offerrank.plans.campaign import CampaignPlan
from offerrank.schemas import CAMPAIGN
from offerrank.settings import DEFAULT_PARAMS, CampaignParams
from offerrank.streaming.versioned import BucketedVersions

TOTALS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("line_count", T.LongType()),
        T.StructField("qty", T.DecimalType(28, 2)),
    ]
)


def _typed_totals(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOTALS.fields])


def merge_totals(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` to ``previous`` per ``(client_id, item_id)``; null sums stay null when all inputs are null."""
    both = _typed_totals(previous).unionByName(_typed_totals(delta))
    return _typed_totals(
        both.groupBy("client_id", "item_id").agg(
            F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"), F.sum("qty").alias("qty")
        )
    )


class CampaignRefresher:
    """Audience totals and lists under ``state_root``, bucketed by client and versioned.

    A version rewrites only the buckets holding clients with new lines, so its
    cost follows the new lines and the state of their clients' buckets. Size
    ``buckets`` so that a typical batch touches a small share of them (about
    ten times the clients of a batch); each touched bucket costs one file per
    table and version, so more buckets than that only adds files.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        inventory_items: DataFrame,
        item_group_members: DataFrame,
        audience: DataFrame,
        params: CampaignParams = DEFAULT_PARAMS,
        campaign_table=None,
        buckets: int = 8,
    ):
        self.spark = spark
        self.inventory_items = inventory_items
        self.item_group_members = item_group_members
        self.audience = audience
        self.params = params
        self.campaign_table = campaign_table
        self.state = BucketedVersions(spark, state_root, {"totals": TOTALS, "lists": CAMPAIGN}, buckets)

    def _plan(self, totals: DataFrame) -> CampaignPlan:
        return CampaignPlan(
            lines=None,
            inventory_items=self.inventory_items,
            item_group_members=self.item_group_members,
            audience=self.audience,
            params=self.params,
            totals=totals,
        )

    def latest(self, below: int | None = None) -> int | None:
        return self.state.latest(below)

    def apply(self, lines: DataFrame, version: int, previous: int | None, before_commit=None) -> None:
        """Fold ``lines`` into version ``previous`` and commit the result as ``version``.

        ``before_commit`` runs after the data is written and before the
        manifest (the commit), e.g. to record a load mark with the version.
        """
        p = self.params
        delta = _typed_totals(audience_item_totals(lines, self.audience, p.start, p.end)).checkpoint(eager=True)
        current = self.state.current(previous)
        touched = self.state.touched_buckets(delta)

        totals = merge_totals(self.state.read("totals", current, touched), delta)
        self.state.write("totals", totals, version, touched)
        new_totals = self.state.read("totals", {"totals": {b: version for b in touched}}, touched)

        affected = delta.select("client_id").distinct()
        fresh = self._plan(new_totals.join(affected, "client_id", "left_semi")).recommendations
        kept = self.state.read("lists", current, touched).join(affected, "client_id", "left_anti")
        self.state.write("lists", kept.unionByName(fresh), version, touched)

        if before_commit is not None:
            before_commit()
        committed = self.state.commit(current, touched, version)
        if self.campaign_table is not None:
            self.campaign_table.replace(self.state.read("lists", committed))

    def current_lists(self, version: int | None = None) -> DataFrame:
        v = version if version is not None else self.state.latest()
        return self.state.read("lists", self.state.current(v))


def start_campaign_refresh(
    lines: DataFrame, refresher: CampaignRefresher, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run ``refresher`` on each micro-batch of the invoice-line stream ``lines``.

    Progress (which files were read in which batch) is in ``checkpoint``; the
    batch id is the state version, so a batch replayed after a stop rebuilds
    the same version from the previous one.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refresher.apply(batch, batch_id, refresher.latest(below=batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

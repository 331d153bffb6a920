"""Run parameters, session setup and the shared working folder."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class CampaignParams:
    """Everything a campaign run is parameterised by.

    ``start`` and ``end`` bound ``invoice_date`` inclusively. ``item_weight`` and
    ``category_weight`` blend the two affinities; a missing affinity counts as 0
    and the blend is not renormalised. ``k`` is the list length per client.
    """

    company: str = "nor"
    group_id: str = "2025CLEARANCE"
    start: dt.date = dt.date(2018, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)
    item_weight: float = 0.7
    category_weight: float = 0.3
    k: int = 96
    campaign_id: str = "2026CLEARANCELIST"

    def __post_init__(self):
        # Pruning to the first k items of a category is exact only if buying an item can't lower its score.
        if not self.item_weight >= 0:
            raise ValueError(f"item_weight must not be negative: {self.item_weight}")

    def with_(self, **changes) -> "CampaignParams":
        return replace(self, **changes)


DEFAULT_PARAMS = CampaignParams()


def build_session(app_name: str = "offerrank", master: str | None = None, **conf) -> SparkSession:
    """A session configured for this library.

    * UTC session time (load instants and invoice days are compared in UTC);
    * AQE on: partitions are coalesced to ``advisoryPartitionSizeInBytes``
      rather than to the core count, broadcasts are re-decided from measured
      sizes, and skewed join partitions (a large distributor's rows) are split;
    * RocksDB for streaming state, so per-client list state can exceed memory.

    Settings passed in ``conf`` win. On a cluster, set
    ``spark.sql.shuffle.partitions`` to about the largest shuffle divided by
    128 MB (AQE coalesces smaller stages) and ``spark.checkpoint.dir`` to a
    shared folder; the library reads the latter for staging and checkpoints.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that must write intermediate tables (staging, state, quarantine) put
    them here when the caller gives no location. The checkpoint directory is
    read from the session (``spark.checkpoint.dir``); it must be set, since a
    machine-local temporary folder is not visible to other executors.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass explicit output locations")
    return f"{base.rstrip('/')}/offerrank/{name}-{uuid.uuid4().hex[:12]}"

"""Incremental campaign refresh driven by the invoice lines' load instant.

A saved state holds the audience totals and lists as of a load mark: every
line with ``loaded_at <= mark`` is counted, none after it. A refresh reads
only lines loaded after the mark (the filter reaches the Parquet scan), folds
them into the next state version and moves the mark. The mark is written with
the version's data, before its manifest commits it: after a stop, the next
refresh starts again from the last committed version and rewrites the
unfinished one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerrank.functions.columns import utc_instant
from offerrank.settings import DEFAULT_PARAMS, CampaignParams
from offerrank.streaming.refresh import CampaignRefresher
from offerrank.streaming.versioned import VersionedTable

#: Microseconds since 1970 in UTC, which no local clock change can shift.
MARKS = T.StructType([T.StructField("loaded_through", T.LongType())])


class IncrementalCampaign:
    """Saved campaign state (totals, lists and load mark) under ``state_root``."""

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
        self.refresher = CampaignRefresher(
            spark, state_root, inventory_items, item_group_members, audience, params, campaign_table, buckets
        )
        self.marks = VersionedTable(spark, f"{state_root}/marks", MARKS)

    def committed_version(self) -> int | None:
        return self.refresher.latest()

    def mark(self) -> int | None:
        """Load instant, in microseconds since 1970, up to which lines are counted."""
        v = self.committed_version()
        if v is None:
            return None
        return self.marks.read(v).first()["loaded_through"]

    def refresh(self, lines: DataFrame, upto: str | dt.datetime | None = None) -> int:
        """Count lines loaded after the mark and up to ``upto`` (everything when None).

        The upper bound is fixed before any line is counted, so lines that arrive meanwhile are
        left to the next refresh. A bound before the mark changes nothing. Returns the new committed version.
        """
        previous = self.committed_version()
        mark = self.mark()
        new = lines
        if mark is not None:
            new = new.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
        if upto is not None:
            through = self.spark.range(1).select(F.unix_micros(utc_instant(upto))).first()[0]
        else:
            through = new.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
            through = mark if through is None else through
        if mark is not None:
            through = max(through, mark)  # an earlier bound leaves nothing to count, and must not free counted lines
        if through is not None:
            known = F.col("loaded_at") <= F.timestamp_micros(F.lit(through))
            # Lines without a load instant can only be told apart as part of a first, unbounded refresh.
            new = new.where(known | F.col("loaded_at").isNull() if mark is None and upto is None else known)
        version = 0 if previous is None else previous + 1
        row = self.spark.createDataFrame([(through,)], MARKS)
        self.refresher.apply(new, version, previous, before_commit=lambda: self.marks.write(row, version))
        return version

    def lists(self) -> DataFrame:
        """The lists of the last committed version."""
        return self.refresher.current_lists(self.committed_version())

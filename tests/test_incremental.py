"""Incremental refresh on the hand-made warehouse: marks, interruption and resume."""

import tempfile

import pytest

from offerrank.operators.audience import distinct_audience
from offerrank.plans.incremental import IncrementalCampaign

from . import fixture


def _job(spark, lines_items_groups_mailing, buckets=8):
    lines, items, grp, mailing = lines_items_groups_mailing
    return IncrementalCampaign(
        spark, tempfile.mkdtemp(prefix="incr-"), items, grp, distinct_audience(mailing), fixture.PARAMS,
        buckets=buckets,
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_in_steps_equals_full_run(spark):
    data = fixture.tables(spark)
    lines = data[0]
    full = _rows(fixture.plan(spark).recommendations)
    job = _job(spark, data)
    job.refresh(lines, "2024-03-01T00:00:00+00:00")
    job.refresh(lines, "2024-07-01T00:00:00+00:00")
    job.refresh(lines, None)
    assert _rows(job.lists()) == full
    assert job.committed_version() == 2


def test_interrupted_refresh_neither_loses_nor_recounts(spark):
    data = fixture.tables(spark)
    lines = data[0]
    full = _rows(fixture.plan(spark).recommendations)
    job = _job(spark, data)
    job.refresh(lines, "2024-05-01T00:00:00+00:00")

    def stop():
        raise RuntimeError("stopped before commit")

    late = lines.where("loaded_at > timestamp'2024-05-01 00:00:00'")
    with pytest.raises(RuntimeError):
        job.refresher.apply(late, 1, 0, before_commit=stop)
    assert job.committed_version() == 0
    job.refresh(lines, None)
    job.refresh(lines, None)  # nothing new: same lists
    assert _rows(job.lists()) == full


def test_state_refuses_another_bucket_count_and_keeps_whole_marks(spark):
    data = fixture.tables(spark)
    job = _job(spark, data, buckets=4)
    job.refresh(data[0], "2024-10-27T00:30:00+00:00")  # an hour that a local clock may repeat
    assert job.mark() == 1_729_989_000_000_000
    job.refresher.state.buckets = 3
    with pytest.raises(ValueError, match="4 buckets"):
        job.refresh(data[0])


def test_an_earlier_bound_recounts_nothing(spark):
    data = fixture.tables(spark)
    job = _job(spark, data)
    job.refresh(data[0], None)
    mark, lists = job.mark(), _rows(job.lists())
    job.refresh(data[0], "2024-03-01T00:00:00+00:00")
    assert job.mark() == mark
    job.refresh(data[0], None)
    assert _rows(job.lists()) == lists

"""Physical plan checks on the flagship: pushdown, pruning, group limit, no Python, no product."""

import pytest

from offerrank.plans import queries

from .conftest import scale_dir


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_flagship_plan(spark):
    df = queries.campaign_recommendations(spark, scale_dir())
    text = _plan_text(df)
    assert "GreaterThanOrEqual(invoice_date" in text  # window filter reaches the scan
    assert "WindowGroupLimit" in text  # top-k is cut before the shuffle
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_lines_scan_reads_only_needed_columns(spark):
    df = queries.campaign_recommendations(spark, scale_dir())
    text = df._jdf.queryExecution().executedPlan().toString()
    for unused in ("sales_unit", "loaded_at", "rec_id"):
        assert unused not in text


def test_as_of_filter_reaches_scan(spark):
    text = _plan_text(queries.campaign_as_of(spark, scale_dir()))
    assert "LessThanOrEqual(loaded_at" in text


def test_flagship_reads_the_lines_once(spark):
    df = queries.campaign_recommendations(spark, scale_dir())
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan
    assert final.count("invoice_lines.parquet") == 1  # both signals share one scan and aggregate


def test_win_back_reads_the_lines_once(spark):
    df = queries.campaign_win_back(spark, scale_dir())
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan
    assert final.count("invoice_lines.parquet") == 0  # signals and the lapse test read the materialised totals


def test_small_audience_filters_lines_before_they_are_aggregated(spark):
    text = queries.client_rfm(spark, scale_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate [client_id") < text.index("Join LeftSemi") < text.index("invoice_lines" if "invoice_lines" in text else "Relation")


@pytest.mark.parametrize("name", ["campaign_recommendations", "client_rfm", "item_repeat_buyers", "invoice_lines_categorised"])
def test_building_a_query_starts_no_job(spark, name):
    context = spark.sparkContext
    group = f"building {name}"
    context.setJobGroup(group, group)
    try:
        for table in ("invoice_lines", "mailing_list"):  # Parquet footers are read by jobs of their own
            spark.read.parquet(f"{scale_dir()}/{table}.parquet")
        before = len(context.statusTracker().getJobIdsForGroup(group))
        reads = 0
        original = type(spark.read).parquet

        def counted(self, *paths, **options):
            nonlocal reads
            started = len(context.statusTracker().getJobIdsForGroup(group))
            out = original(self, *paths, **options)
            reads += len(context.statusTracker().getJobIdsForGroup(group)) - started
            return out

        type(spark.read).parquet = counted
        try:
            getattr(queries, name)(spark, scale_dir())
        finally:
            type(spark.read).parquet = original
        assert len(context.statusTracker().getJobIdsForGroup(group)) == before + reads
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

"""Invoice-line loading law and the presentation order's positions (shared tables)."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from offerrank.plans import queries
from offerrank.schemas import INVOICE_LINES, column_names
from offerrank.sources.tables import SourceTables

from .conftest import scale_dir

COLS = column_names(INVOICE_LINES)


def test_usable_plus_quarantined_equals_input(spark):
    out = tempfile.mkdtemp(prefix="load-")
    tables_dir = scale_dir("odd")
    usable = queries.invoice_lines_load(spark, tables_dir, out_dir=out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    source = SourceTables(spark, tables_dir).invoice_lines
    assert quarantined.where("rule is null").count() == 0
    both = Counter(tuple(r) for r in usable.select(*COLS).collect()) + Counter(
        tuple(r) for r in quarantined.select(*COLS).collect()
    )
    assert both == Counter(tuple(r) for r in source.collect())
    assert usable.where("invoice_account is null or item_id is null or line_amount is null").count() == 0


def test_presentation_positions_follow_the_order(spark):
    rows = sorted(queries.presentation_sort(spark, scale_dir("sf0.01")).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        neg = lambda v: (v is None, -(v or 0))  # nulls last, descending
        return (neg(r.blended_score), neg(r.revenue_item), neg(r.revenue_category), r.item_id, r.client_id)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_late_flags_use_utc_days(spark):
    from offerrank.functions.columns import delay_days, is_late_load

    df = spark.createDataFrame(
        [
            ("2024-01-01", "2024-01-31 00:00:00"),  # exactly 30 days: not late
            ("2024-01-01", "2024-01-31 00:00:01"),  # one second more: late
            ("2024-01-01", "2024-02-01 23:59:59"),
            ("1900-01-01", "2024-01-01 00:00:00"),  # placeholder date: never late
        ],
        "d string, t string",
    ).select(F.to_date("d").alias("invoice_date"), F.to_timestamp("t").alias("loaded_at"))
    got = [(r.late, r.days) for r in df.select(is_late_load().alias("late"), delay_days().alias("days")).collect()]
    assert got == [(False, 30), (True, 30), (True, 31), (False, 45290)]

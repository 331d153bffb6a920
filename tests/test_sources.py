"""Source reads enforce declared schemas; bound parameters are data, not query text."""

import datetime as dt
import tempfile
import uuid

import pytest

from offerrank import schemas
from offerrank.sources.parameterized import parameterized_item_history
from offerrank.sources.tables import MissingColumnError, SourceTables

from . import fixture


def test_missing_column_raises(spark):
    base = tempfile.mkdtemp(prefix="tables-")
    lines, *_ = fixture.tables(spark)
    lines.drop("invoice_id").write.parquet(f"{base}/invoice_lines.parquet")
    with pytest.raises(MissingColumnError, match="invoice_id"):
        SourceTables(spark, base).invoice_lines


def _history(spark, company, group_id):
    lines, _, groups, mailing = fixture.tables(spark)
    return parameterized_item_history(
        spark, lines, groups, mailing, company, group_id, dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    )


def test_parameterized_history_matches_the_plan(spark):
    got = sorted(tuple(r) for r in _history(spark, "co1", "PROMO").collect())
    want = sorted(tuple(r) for r in fixture.plan(spark).item_history.collect())
    assert got == want


@pytest.mark.parametrize("company", ["co1' OR '1'='1", "co1; DROP TABLE x", 'co1" --'])
def test_parameter_values_never_become_query_text(spark, company):
    # Made-up hostile values: they must match nothing, not widen the query.
    assert _history(spark, company, "PROMO").count() == 0

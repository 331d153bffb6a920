"""Queries whose parameters are bound as typed values, never spliced into the text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Item history in Spark SQL. ``:company``, ``:group_id``, ``:start`` and ``:end``
# are named parameter markers bound by Spark as typed literals, so a value that
# holds quotes or keywords is only ever compared as text.
ITEM_HISTORY_QUERY = """
WITH promoted AS (
    SELECT DISTINCT item_id FROM {item_group_members}
    WHERE company = :company AND group_id = :group_id
),
audience AS (SELECT DISTINCT client_code AS client_id FROM {mailing_list}),
totals AS (
    SELECT l.invoice_account AS client_id, l.item_id,
           SUM(l.line_amount) AS revenue, COUNT(l.invoice_id) AS line_count, SUM(l.qty) AS qty
    FROM {invoice_lines} l
    LEFT SEMI JOIN promoted p ON l.item_id = p.item_id
    LEFT SEMI JOIN audience a ON l.invoice_account = a.client_id
    WHERE l.invoice_date BETWEEN :start AND :end
    GROUP BY l.invoice_account, l.item_id
)
SELECT p.item_id, t.client_id, t.revenue, t.line_count, t.qty
FROM promoted p LEFT JOIN totals t ON t.item_id = p.item_id
"""


def parameterized_item_history(
    spark: SparkSession,
    invoice_lines: DataFrame,
    item_group_members: DataFrame,
    mailing_list: DataFrame,
    company: str,
    group_id: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Item history for caller-bound company, promotion group and inclusive date window."""
    return spark.sql(
        ITEM_HISTORY_QUERY,
        args={"company": company, "group_id": group_id, "start": start, "end": end},
        invoice_lines=invoice_lines,
        item_group_members=item_group_members,
        mailing_list=mailing_list,
    )

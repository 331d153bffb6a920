"""Plain-SQL statements of what the jobs in :mod:`offerrank.plans.queries` return.

Each ``sql/<name>.sql`` file states one result over views named after the
source tables, in portable SQL (run with DuckDB in the tests). They are a
second, independent statement of the semantics used to check the Spark jobs,
not part of the execution path. ``{campaign_base}`` expands to the shared
definitions in ``campaign_base.sql``; the variants swap the audience for the
rule audience or limit the lines to an as-of instant.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_RULE_AUDIENCE = """audience AS (
    SELECT DISTINCT account_num AS client_id FROM customer_accounts
    WHERE company = 'nor' AND cust_class IN ('DST', 'KEY', 'A', 'B') AND price_group = 'WHOLESALE'
      AND email LIKE '%@%'),"""

_AS_OF_LINES = (
    "FROM (SELECT * FROM invoice_lines WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00') AS invoice_lines"
)


def _base_variants() -> dict[str, str]:
    base = (SQL_DIR / "campaign_base.sql").read_text()
    mailing = "audience AS (SELECT DISTINCT client_code AS client_id FROM mailing_list),"
    return {
        "campaign_base": base,
        "campaign_base_rule": base.replace(mailing, _RULE_AUDIENCE),
        "campaign_base_learning": base.replace("DATE '2025-12-31'", "DATE '2024-12-31'"),
        "campaign_base_as_of": base.replace("FROM invoice_lines", _AS_OF_LINES),
    }


def expand(text: str) -> str:
    """Replace ``{campaign_base}`` (and its variants) with the shared definitions."""
    for key, value in _base_variants().items():
        text = text.replace("{" + key + "}", value)
    return text


def reference_sql(name: str) -> str:
    return expand((SQL_DIR / f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "campaign_base")
    return {n: reference_sql(n) for n in names}

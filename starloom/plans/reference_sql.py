"""Reference SQL: each query restated in plain SQL over the raw tables.

Every ``sql/<query>.sql`` file states what its query returns.  Files that
read the star are bodies over the common table expressions in ``star.sql``;
files starting with ``-- standalone`` are complete queries.  The SQL runs in
DuckDB over the same Parquet tables, which gives an independent engine to
compare each Spark plan with.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
STANDALONE = "-- standalone"

# Queries whose target side uses the fact that keeps lines with NULL attributes.
NULL_SAFE_QUERIES = frozenset({"fact_sales_null_safe", "reconciliation_report_null_safe"})

TODAY_UTC = "CAST(now() AT TIME ZONE 'UTC' AS DATE)"

# The ten source-to-target checks that a reconciliation report summarises.
TEN_CHECKS = (
    "check_count_year",
    "check_count_by_year",
    "check_count_state",
    "check_count_by_state",
    "check_count_by_gender",
    "check_control_totals",
    "check_top_records",
    "check_duplicate_keys",
    "check_column_values",
    "check_key_domain",
)
REPORTS = frozenset({"reconciliation_report", "reconciliation_report_null_safe"})


def available() -> list[str]:
    files = {p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star"}
    return sorted(files | REPORTS)


def _report_body() -> str:
    parts = [
        f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE NOT ok) AS failing\n"
        f"FROM (\n{(SQL_DIR / f'{name}.sql').read_text()})"
        for name in TEN_CHECKS
    ]
    return "SELECT *, failing = 0 AS ok FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"


def reference_sql(name: str, run_date: dt.date | None = None) -> str:
    """Complete SQL text for ``name``; run_date defaults to today in UTC."""
    body = _report_body() if name in REPORTS else (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith(STANDALONE):
        return body
    star = (SQL_DIR / "star.sql").read_text()
    eq = "IS NOT DISTINCT FROM" if name in NULL_SAFE_QUERIES else "="
    day = f"DATE '{run_date.isoformat()}'" if run_date else TODAY_UTC
    text = f"WITH\n{star}\n{body}"
    return text.replace("{{run_date}}", day).replace("{{eq}}", eq)

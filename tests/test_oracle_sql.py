"""Queries with a plain-SQL statement of their result agree with it under DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from stopweave.plans import messages, pages, roster

TABLES = ("vehicle_roster", "stop_pages", "landing_files", "stop_messages")

CASES = {
    "roster_scan": (roster.roster_scan, roster.ROSTER_SCAN_SQL),
    "response_filter_strict": (pages.response_filter_strict, pages.RESPONSE_FILTER_STRICT_SQL),
    "response_filter_lenient": (pages.response_filter_lenient, pages.RESPONSE_FILTER_LENIENT_SQL),
    "service_date": (pages.service_date, pages.SERVICE_DATE_SQL),
    "fetch_status_daily": (pages.fetch_status_daily, pages.FETCH_STATUS_DAILY_SQL),
    "hot_vehicle_share": (messages.hot_vehicle_share, messages.HOT_VEHICLE_SHARE_SQL),
    "redelivered_messages": (messages.redelivered_messages, messages.REDELIVERED_MESSAGES_SQL),
    "late_messages": (messages.late_messages, messages.LATE_MESSAGES_SQL),
    "message_rate_per_minute": (messages.message_rate_per_minute, messages.MESSAGE_RATE_PER_MINUTE_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_dir, name):
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert _rows(query(spark, tables_dir).collect()) == _rows(con.execute(sql).fetchall())

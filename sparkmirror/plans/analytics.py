"""Analytics jobs over the events (``telemetry``) and profile (``profile_versions``) tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.operators import analytics
from sparkmirror.plans import duckdb_sql as dq
from sparkmirror.sources.catalog import read_events, read_source
from sparkmirror.sources.schemas import EVENT_COLUMNS, PROFILE_COLUMNS, PROFILE_KEY

UTC = dt.timezone.utc
# Reporting instant of the analytics jobs: the end of the ingestion span.
AS_OF = dt.datetime(2024, 3, 1, tzinfo=UTC)
TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _trim_lower(c: str) -> str:
    return "lower(" + TRIM.format(c) + ")"


# All rows and exact 'purchase' rows.
COUNT_ROWS_SQL = "SELECT count(*) AS rows, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_rows FROM telemetry"

# US rows of the last 7 days before 2024-03-01 (later rows included): counts, mean and total revenue.
REVENUE_SUMMARY_SQL = """
SELECT count(*) AS rows, count(revenue_usd) AS revenue_rows,
       CAST(sum(revenue_usd) / count(revenue_usd) AS DECIMAL(14,6)) AS avg_revenue,
       CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS total_revenue
FROM telemetry WHERE country = 'US' AND event_time > TIMESTAMPTZ '2024-02-23 00:00:00+00'
"""

# Projection of US rows of the last 7 days whose user id is a multiple of 3.
SELECT_WHERE_SQL = """
SELECT user_id, event_type, event_time, revenue_usd FROM telemetry
WHERE country = 'US' AND event_time > TIMESTAMPTZ '2024-02-23 00:00:00+00' AND user_id % 3 = 0
"""

# Exact distinct users and rows per stored app and country.
EXACT_DISTINCT_USERS_SQL = "SELECT app_id, country, count(DISTINCT user_id) AS users, count(*) AS rows FROM telemetry GROUP BY 1, 2"

# The ten users with most rows and their share of all rows.
HOT_KEY_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM telemetry)::DOUBLE AS share
FROM (SELECT user_id, count(*) AS rows FROM telemetry GROUP BY 1) ORDER BY rows DESC, user_id LIMIT 10
"""

# Distinct users and paying users per normalised app and UTC day.
DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_trim_lower('app_id')} AS app, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN {_trim_lower('event_type')} = 'purchase' AND revenue_usd > 0 THEN user_id END) AS paying_users
FROM telemetry WHERE {_trim_lower('app_id')} <> '' GROUP BY 1, 2
"""

# Purchase revenue per normalised app and UTC day, one row per sent (batch_id, row_no).
REVENUE_BY_APP_DAY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry
              WHERE {_trim_lower('event_type')} = 'purchase' AND revenue_usd IS NOT NULL)
SELECT {_trim_lower('app_id')} AS app, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) AS purchases, CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE revenue_usd < 0) AS refunds
FROM once WHERE {_trim_lower('app_id')} <> '' GROUP BY 1, 2
"""

# Per normalised session of the sent rows: user, events, span and revenue.
SESSION_SUMMARY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry)
SELECT {_trim_lower('session_id')} AS session, min(user_id) AS user_id, count(*) AS events,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_s,
       CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue
FROM once WHERE {_trim_lower('session_id')} <> '' GROUP BY 1
"""

# Rows and largest lag per UTC ingestion day and lateness band.
LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day,
                  CAST(epoch(ingested_at) - epoch(event_time) AS BIGINT) AS lag_s FROM telemetry)
SELECT ingest_day,
       CASE WHEN lag_s < 0 THEN 'future' WHEN lag_s <= 60 THEN 'seconds' WHEN lag_s <= 86400 THEN 'hours'
            WHEN lag_s <= 2592000 THEN 'days' ELSE 'stale' END AS band,
       count(*) AS rows, max(lag_s) AS max_lag_s
FROM l GROUP BY 1, 2
"""

# Exact purchase count per stored app (the quantiles themselves are approximate).
PURCHASE_COUNTS_SQL = "SELECT app_id, count(*) AS n FROM telemetry WHERE event_type = 'purchase' AND revenue_usd IS NOT NULL GROUP BY 1"

# Exact distinct users per stored app and day, which the estimates approximate.
DISTINCT_USERS_BY_APP_DAY_SQL = f"SELECT app_id, {dq.day('event_time')} AS p, count(DISTINCT user_id) AS users FROM telemetry GROUP BY 1, 2"


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All event rows and those whose type is exactly 'purchase'."""
    df = read_source(spark, base_dir, "telemetry")
    return analytics.count_rows(df, {"purchase_rows": F.col("event_type") == "purchase"})


def revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """US rows of the last 7 days: count, revenue count, mean and total revenue."""
    return analytics.revenue_summary(read_source(spark, base_dir, "telemetry"), "US", AS_OF, 7)


def select_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """User, type, time and revenue of recent US rows whose user id is a multiple of 3."""
    since = AS_OF - dt.timedelta(days=7)
    pred = (F.col("country") == "US") & (F.col("event_time") > F.lit(since)) & (F.col("user_id") % 3 == 0)
    return analytics.select_where(
        read_source(spark, base_dir, "telemetry"), ["user_id", "event_type", "event_time", "revenue_usd"], pred
    )


def exact_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and rows per stored app and country."""
    return analytics.exact_distinct(read_source(spark, base_dir, "telemetry"), ["app_id", "country"], "user_id")


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per stored app and day partition (HyperLogLog++, 1 % error)."""
    return analytics.approx_distinct(read_events(spark, base_dir), ["app_id", "p"], "user_id")


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase count and approximate median, 90th and 99th percentile revenue per app."""
    df = read_source(spark, base_dir, "telemetry").filter(
        (F.col("event_type") == "purchase") & F.col("revenue_usd").isNotNull()
    )
    return analytics.approx_quantiles(df, ["app_id"], "revenue_usd", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])


def latest_profile_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of each profile; equal versions resolve to the row stored last."""
    df = analytics.with_row_order(read_source(spark, base_dir, "profile_versions"))
    latest = analytics.latest_version(df, PROFILE_KEY, "version", [analytics.ROW_FILE, analytics.ROW_INDEX])
    return latest.select(*PROFILE_COLUMNS)


def hot_key_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users with most event rows and their share, for skew planning."""
    return analytics.top_share(read_source(spark, base_dir, "telemetry"), "user_id", 10)


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily active and paying users per normalised app."""
    return analytics.daily_active_users(read_source(spark, base_dir, "telemetry"))


def revenue_by_app_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchase revenue and refunds per normalised app, retried copies removed."""
    return analytics.revenue_by_app_day(read_source(spark, base_dir, "telemetry"))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game session: user, event count, span and revenue."""
    return analytics.session_summary(read_source(spark, base_dir, "telemetry"))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events arrive, per ingestion day and lateness band."""
    return analytics.late_arrival_profile(read_source(spark, base_dir, "telemetry"))


def hash_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event row in order of a 64-bit hash of its session id, with its position."""
    df = read_source(spark, base_dir, "telemetry").select(*EVENT_COLUMNS)
    return analytics.hash_sort(df, "session_id")


def profile_country_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods during which each user's profile country stayed the same."""
    df = analytics.with_row_order(read_source(spark, base_dir, "profile_versions"))
    # Exact replays count once, at the position of their first copy.
    once = df.groupBy(*PROFILE_COLUMNS).agg(
        F.min(F.struct(analytics.ROW_FILE, analytics.ROW_INDEX)).alias("_first")
    )
    once = once.select(*PROFILE_COLUMNS, F.col("_first")[analytics.ROW_FILE].alias("_f"), F.col("_first")[analytics.ROW_INDEX].alias("_i"))
    periods = analytics.value_periods(once, list(PROFILE_KEY), ["version", "_f", "_i"], "country", "version")
    return periods.select("app_id", "user_id", "from_version", "to_version", "country", "versions", "is_current")


# Periods of one country per key; equal rows count once.
PROFILE_COUNTRY_HISTORY_HOT_KEY_SQL = """
WITH r AS (SELECT DISTINCT * FROM profile_replica),
c AS (SELECT *, row_number() OVER w AS n, lag(country) OVER w IS DISTINCT FROM country AS changed FROM r
      WINDOW w AS (PARTITION BY app_id, user_id ORDER BY version, last_seen, country)),
g AS (SELECT *, sum(changed::INT) OVER (PARTITION BY app_id, user_id ORDER BY n) AS period_no FROM c)
SELECT app_id, user_id, period_no, any_value(country) AS country, min(version) AS from_version, max(version) AS to_version,
       count(*) AS versions, period_no = max(period_no) OVER (PARTITION BY app_id, user_id) AS is_current
FROM g GROUP BY app_id, user_id, period_no
"""


def profile_country_history_hot_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered country periods of ext's profiles, which were never merged: one key holds a third of the rows."""
    once = read_source(spark, base_dir, "profile_replica").distinct()
    periods = analytics.value_periods(once, PROFILE_KEY, ["version", "last_seen", "country"], "country", "version")
    return periods.select("app_id", "user_id", "period_no", "country", "from_version", "to_version", "versions", "is_current")


# Each event with the best of its player's profile rows seen by then.
EVENTS_WITH_PLAYER_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (batch_id, row_no) * FROM telemetry),
s AS (SELECT batch_id, row_no, max({'version': version, 'last_seen': last_seen, 'level': level, 'country': v.country}) AS best
      FROM e JOIN profile_versions v ON v.app_id = e.app_id AND v.user_id = e.user_id AND v.last_seen <= e.event_time GROUP BY 1, 2)
SELECT e.batch_id, e.row_no, e.app_id, e.user_id, e.event_time, e.revenue_usd, best.level, best.country AS profile_country, best.version
FROM e LEFT JOIN s USING (batch_id, row_no)
"""


def events_with_player_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sent event once, with the level and country its player's profile had at that moment."""
    events = read_source(spark, base_dir, "telemetry").dropDuplicates(["batch_id", "row_no"])
    events = events.select("batch_id", "row_no", "app_id", "user_id", "event_time", "revenue_usd")
    return analytics.with_player_state(events, read_source(spark, base_dir, "profile_versions"))

"""User journeys: upgrades, cancellations, cohorts, guest visits, session lengths and monthly charts.

Per-user and per-session figures are grouped aggregates (partially aggregated on
the map side). Where a figure needs a per-user threshold found in a first
aggregate (such as the cancellation time), the small per-user table is joined
back; Spark broadcasts it when its measured size allows and otherwise lets AQE
split the partitions of very active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.functions.calendar import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from encore.functions.text import known_user
from encore.operators.dimensions import PLAY_PAGE


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _year_month(t) -> F.Column:
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Users at each step from free towards paying: free, saw Upgrade, submitted, became paid."""
    valid = events.where(known_user("userId") & F.col("ts").isNotNull() & F.col("page").isNotNull())
    free = F.col("level") == "free"
    per_user = valid.groupBy("userId").agg(
        F.max(free.cast("int")).alias("is_free"),
        F.max((free & (F.col("page") == "Upgrade")).cast("int")).alias("visited"),
        F.max((F.col("page") == "Submit Upgrade").cast("int")).alias("submitted"),
        F.min(F.when(free, F.col("ts"))).alias("first_free_ts"),
        F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid_ts"),
    )
    is_free = F.col("is_free") == 1
    counts = per_user.agg(
        _count_if(is_free).alias("s1"),
        _count_if(is_free & (F.col("visited") == 1)).alias("s2"),
        _count_if(is_free & (F.col("submitted") == 1)).alias("s3"),
        _count_if(is_free & (F.col("last_paid_ts") > F.col("first_free_ts"))).alias("s4"),
    )
    return counts.selectExpr(
        "stack(4, 1, 'free_users', s1, 2, 'visited_upgrade', s2, 3, 'submitted_upgrade', s3, 4, 'became_paid', s4)"
        " AS (step_order, step, users)"
    ).select(F.col("step_order").cast("int"), "step", F.col("users").cast("long"))


CANCEL_PAGE = "Cancellation Confirmation"


def churned_users(events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, at which level, plays before and events after."""
    known = events.where(known_user("userId"))
    # The earliest confirmation; among confirmations at that ts, 'paid' wins.
    first_cancel = (
        known.where((F.col("page") == CANCEL_PAGE) & F.col("ts").isNotNull())
        .groupBy("userId")
        .agg(F.min(F.struct(F.col("ts"), (F.col("level") != "paid").alias("not_paid"), F.col("level"))).alias("c"))
        .select("userId", F.col("c.ts").alias("churn_ts"), F.col("c.level").alias("level_at_churn"))
    )
    joined = known.select("userId", "ts", "page").join(first_cancel, "userId")
    return joined.groupBy(F.col("userId").alias("user_id"), "churn_ts", "level_at_churn").agg(
        _count_if((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
        _count_if(F.col("ts") > F.col("churn_ts")).alias("events_after"),
    )


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Per registration-month cohort and later month, how many of its users played songs."""
    known = events.where(known_user("userId"))
    registered = (
        known.groupBy("userId")
        .agg(F.min("registration").alias("registration"))
        .where(F.col("registration").isNotNull())
        .select("userId", _year_month(epoch_ms_to_timestamp(F.col("registration").cast("long"))).alias("cohort_month"))
    )
    active_months = (
        known.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())
        .select("userId", _year_month(epoch_ms_to_timestamp("ts")).alias("activity_month"))
        .distinct()
    )
    cohort_activity = active_months.join(registered, "userId")
    per_month = cohort_activity.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = cohort_activity.groupBy("cohort_month").agg(F.count_distinct("userId").alias("cohort_size"))
    return per_month.join(sizes, "cohort_month").select("cohort_month", "activity_month", "active_users", "cohort_size")


def guest_conversion(events: DataFrame) -> DataFrame:
    """Per UTC day of a guest session's start: guest sessions and those ending in a registration."""
    sessions = events.groupBy("sessionId").agg(
        F.bool_and(F.coalesce(F.col("userId") == "", F.lit(False))).alias("guest"),
        F.min("ts").alias("first_ts"),
        F.max((F.col("page") == "Submit Registration").cast("int")).alias("registered"),
    )
    guests = sessions.where(F.col("guest") & F.col("first_ts").isNotNull())
    return (
        guests.groupBy(epoch_ms_to_utc_date("first_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("guest_sessions"), _count_if(F.col("registered") == 1).alias("registering_sessions"))
        .withColumn("conversion", F.col("registering_sessions") / F.col("guest_sessions"))
    )


def session_length_stats(events: DataFrame) -> DataFrame:
    """Exact mean and nearest-rank percentiles of plays per user session.

    Sessions are first reduced to their play counts, then to the histogram of play
    counts (one row per distinct count, a table bounded by the longest session);
    percentiles come from a running total over that small histogram. Without user
    sessions the one row has 0 sessions and NULL figures.
    """
    per_session = (
        events.groupBy("sessionId")
        .agg(F.max("userId").alias("user_id"), _count_if(F.col("page") == PLAY_PAGE).alias("plays"))
        .where(known_user("user_id"))
    )
    histogram = per_session.groupBy("plays").agg(F.count(F.lit(1)).alias("sessions"))
    whole = Window.partitionBy()
    running = (
        histogram.withColumn("cum", F.sum("sessions").over(Window.orderBy("plays").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("sessions").over(whole))
        .withColumn("total_plays", F.sum(F.col("plays") * F.col("sessions")).over(whole))
        .withColumn("max_plays", F.max("plays").over(whole))
    )
    # Nearest rank: the smallest v with at least q of the sessions at or below it (integer test).
    pct = {
        q: F.min(F.when(F.col("cum") * 100 >= F.col("n") * q, F.col("plays"))).alias(f"p{q}") for q in (50, 90, 99)
    }
    return running.agg(
        F.coalesce(F.first("n"), F.lit(0)).alias("sessions"),
        (F.first("total_plays") / F.first("n")).alias("mean_plays"),
        pct[50],
        pct[90],
        pct[99],
        F.first("max_plays").alias("max_plays"),
    )


def top_k_with_ties(df: DataFrame, group_cols: list[str], key: str, value: str, k: int, buckets: int = 64) -> DataFrame:
    """Rows whose rank (1 + rows of the same group with a strictly greater value) is at most ``k``.

    Ranking a whole group in one task would put a group of any size into a single
    window. Instead each group is split into ``buckets`` by a hash of ``key``; a row
    whose group rank is at most k also has rank at most k in its bucket, so only
    those bucket winners (at most about k per bucket) are ranked again per group.
    """
    salt = (F.abs(F.xxhash64(key)) % buckets).alias("_bucket")
    salted = df.select("*", salt)
    local = salted.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value).desc()))
    ).where(F.col("_local_rank") <= k)
    ranked = local.withColumn("rank", F.rank().over(Window.partitionBy(*group_cols).orderBy(F.col(value).desc())))
    return ranked.where(F.col("rank") <= k).drop("_bucket", "_local_rank").withColumn("rank", F.col("rank").cast("int"))


def top_songs_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each month, the songs ranked at most ``k`` by fact rows, ties kept."""
    plays = (
        fact.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("year", "month", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_k_with_ties(plays, ["year", "month"], "song_id", "plays", k).select(
        "year", "month", "song_id", "plays", "rank"
    )


# --- DuckDB statements of the same results ---------------------------------------

_KNOWN = "userId IS NOT NULL AND userId <> ''"

UPGRADE_FUNNEL_DUCKDB_SQL = f"""
WITH e AS (SELECT * FROM event_log WHERE {_KNOWN} AND ts IS NOT NULL AND page IS NOT NULL),
u AS (
  SELECT userId, bool_or(level = 'free') AS is_free,
    bool_or(level = 'free' AND page = 'Upgrade') AS visited,
    bool_or(page = 'Submit Upgrade') AS submitted,
    min(ts) FILTER (WHERE level = 'free') AS first_free, max(ts) FILTER (WHERE level = 'paid') AS last_paid
  FROM e GROUP BY userId
)
SELECT 1::INTEGER AS step_order, 'free_users' AS step, count(*) FILTER (WHERE is_free) AS users FROM u
UNION ALL SELECT 2, 'visited_upgrade', count(*) FILTER (WHERE is_free AND visited) FROM u
UNION ALL SELECT 3, 'submitted_upgrade', count(*) FILTER (WHERE is_free AND submitted) FROM u
UNION ALL SELECT 4, 'became_paid', count(*) FILTER (WHERE is_free AND last_paid > first_free) FROM u
"""

CHURNED_USERS_DUCKDB_SQL = f"""
WITH e AS (SELECT * FROM event_log WHERE {_KNOWN}),
c AS (
  SELECT userId, min(ts) AS churn_ts FROM e
  WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY userId
),
l AS (
  SELECT c.userId, max(e.level) AS level_at_churn FROM c JOIN e
    ON e.userId = c.userId AND e.ts = c.churn_ts AND e.page = 'Cancellation Confirmation'
  GROUP BY c.userId
)
SELECT c.userId AS user_id, c.churn_ts, l.level_at_churn,
  count(*) FILTER (WHERE e.page = 'NextSong' AND e.ts < c.churn_ts) AS plays_before,
  count(*) FILTER (WHERE e.ts > c.churn_ts) AS events_after
FROM c JOIN l ON c.userId = l.userId JOIN e ON e.userId = c.userId
GROUP BY c.userId, c.churn_ts, l.level_at_churn
"""

REGISTRATION_COHORT_RETENTION_DUCKDB_SQL = f"""
WITH reg AS (
  SELECT userId, strftime(make_timestamp((CAST(min(registration) AS BIGINT) // 1000) * 1000000), '%Y-%m') AS cohort_month
  FROM event_log WHERE {_KNOWN} GROUP BY userId HAVING min(registration) IS NOT NULL
),
act AS (
  SELECT DISTINCT userId, strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m') AS activity_month
  FROM event_log WHERE {_KNOWN} AND page = 'NextSong' AND ts IS NOT NULL
),
ca AS (SELECT * FROM act JOIN reg USING (userId))
SELECT cohort_month, activity_month, count(*) AS active_users,
  (SELECT count(DISTINCT userId) FROM ca c2 WHERE c2.cohort_month = ca.cohort_month) AS cohort_size
FROM ca GROUP BY cohort_month, activity_month
"""

GUEST_CONVERSION_DUCKDB_SQL = """
WITH s AS (
  SELECT sessionId, bool_and(coalesce(userId = '', false)) AS guest, min(ts) AS first_ts,
    bool_or(coalesce(page = 'Submit Registration', false)) AS registered
  FROM event_log GROUP BY sessionId
)
SELECT CAST(make_timestamp((first_ts // 1000) * 1000000) AS DATE) AS day, count(*) AS guest_sessions,
  count(*) FILTER (WHERE registered) AS registering_sessions,
  count(*) FILTER (WHERE registered) / count(*) AS conversion
FROM s WHERE guest AND first_ts IS NOT NULL GROUP BY 1
"""

SESSION_LENGTH_STATS_DUCKDB_SQL = """
WITH s AS (
  SELECT sessionId, max(userId) AS user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM event_log GROUP BY sessionId
),
k AS (SELECT plays FROM s WHERE user_id IS NOT NULL AND user_id <> ''),
r AS (SELECT plays, row_number() OVER (ORDER BY plays) AS rn, count(*) OVER () AS n FROM k)
SELECT n AS sessions, (SELECT avg(plays) FROM k) AS mean_plays,
  min(plays) FILTER (WHERE rn * 100 >= n * 50) AS p50,
  min(plays) FILTER (WHERE rn * 100 >= n * 90) AS p90,
  min(plays) FILTER (WHERE rn * 100 >= n * 99) AS p99,
  max(plays) AS max_plays
FROM r GROUP BY n
"""

TOP_SONGS_PER_MONTH_DUCKDB_SQL = """
WITH plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM event_log WHERE page = 'NextSong'
),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
c AS (
  SELECT year(p.start_time)::INTEGER AS year, month(p.start_time)::INTEGER AS month, s.song_id, count(*) AS plays
  FROM plays p JOIN songs s ON p.song = s.title
  WHERE p.start_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, song_id, plays, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank FROM c
) t WHERE rank <= 5
"""

"""Listening and usage reports over the event log and the song-play fact.

All of these are grouped aggregates: Spark computes partial aggregates on the map
side before shuffling, so a very active user or a very popular song adds no more
than one partial row per task to the shuffle. Distinct counts of users are
expanded by Spark into a two-level aggregate, which keeps the same property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.functions.calendar import calendar_fields, epoch_ms_to_timestamp, epoch_ms_to_utc_date
from encore.functions.text import known_user, normalize_title, platform_of
from encore.operators.dimensions import HOUR, PLAY_PAGE, PLAYS_DUCKDB_CTE, by_session_hour


def _is_play() -> F.Column:
    return F.col("page") == PLAY_PAGE


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _distinct_known_users(cond=None) -> F.Column:
    keep = known_user("userId") if cond is None else (known_user("userId") & cond)
    return F.count_distinct(F.when(keep, F.col("userId")))


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    The limit is planned as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task sees more than its own input; the rank is
    then numbered over the k surviving rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def top_by_plays(fact: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` values of ``key`` with the most fact rows, with distinct listeners; ties by key."""
    per_key = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(known_user("user_id"), F.col("user_id"))).alias("listeners"),
        )
    )
    return ranked_top(per_key, [F.col("plays").desc(), F.col(key).asc()], k)


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Plays and paid plays per UTC hour of day; always 24 rows."""
    counted = (
        plays.where(F.col("ts").isNotNull())
        .groupBy(F.hour("start_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), _count_if(F.col("level") == "paid").alias("paid_plays"))
    )
    hours = plays.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counted), "hour", "left").select(
        "hour", F.coalesce("plays", F.lit(0)).alias("plays"), F.coalesce("paid_plays", F.lit(0)).alias("paid_plays")
    )


def weekday_hour_plays(plays: DataFrame) -> DataFrame:
    """Plays per (weekday 1 = Sunday .. 7, hour); always 168 rows."""
    counted = (
        plays.where(F.col("ts").isNotNull())
        .groupBy(
            F.dayofweek("start_time").cast("int").alias("weekday"),
            F.hour("start_time").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    cells = plays.sparkSession.range(168).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return cells.join(F.broadcast(counted), ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("plays", F.lit(0)).alias("plays")
    )


def daily_active_users(plays: DataFrame) -> DataFrame:
    """Per UTC day: plays, distinct active users and distinct paying users."""
    return (
        plays.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _distinct_known_users().alias("active_users"),
            _distinct_known_users(F.col("level") == "paid").alias("paid_users"),
        )
    )


def plays_by_level_month(plays: DataFrame) -> DataFrame:
    """Plays, listeners and listening hours per (year, month, level)."""
    return (
        plays.where(F.col("ts").isNotNull())
        .groupBy(
            F.year("start_time").cast("int").alias("year"),
            F.month("start_time").cast("int").alias("month"),
            "level",
        )
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _distinct_known_users().alias("users"),
            (F.sum("length") / 3600.0).alias("listen_hours"),
        )
    )


def listening_time_per_user(plays: DataFrame) -> DataFrame:
    """Per known user: plays, seconds listened, distinct songs and the first and last play time."""
    return (
        plays.where(known_user("userId"))
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
            F.count_distinct("song", "artist").alias("distinct_songs"),
            F.min("ts").alias("first_play_ts"),
            F.max("ts").alias("last_play_ts"),
        )
    )


def plays_by_user_location(plays: DataFrame) -> DataFrame:
    """Plays, listeners and the share of paid plays per reported location."""
    return plays.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        _distinct_known_users().alias("users"),
        (_count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"),
    )


def user_agent_platforms(events: DataFrame) -> DataFrame:
    """Events, plays and users per client platform read from the browser string."""
    return events.groupBy(platform_of("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(_is_play()).alias("plays"),
        _distinct_known_users().alias("users"),
    )


def page_counts_by_day(events: DataFrame) -> DataFrame:
    """Events and users per (UTC day, page)."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(epoch_ms_to_utc_date("ts").alias("day"), "page")
        .agg(F.count(F.lit(1)).alias("events"), _distinct_known_users().alias("users"))
    )


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day: events, failed (404) and redirected (307) requests, and the error rate."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(epoch_ms_to_utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("status") == 404).alias("errors"),
            _count_if(F.col("status") == 307).alias("redirects"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per known user: sessions, plays, thumbs, playlist adds, friends, errors, days."""
    page = F.col("page")
    return (
        events.where(known_user("userId"))
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("sessionId").alias("sessions"),
            _count_if(page == PLAY_PAGE).alias("plays"),
            _count_if(page == "Thumbs Up").alias("thumbs_up"),
            _count_if(page == "Thumbs Down").alias("thumbs_down"),
            _count_if(page == "Add to Playlist").alias("playlist_adds"),
            _count_if(page == "Add Friend").alias("friend_adds"),
            _count_if(F.col("status") == 404).alias("errors"),
            F.count_distinct(epoch_ms_to_utc_date("ts")).alias("active_days"),
        )
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """One summary row per sessionId: its user, span, events, plays and listening time."""
    return (
        events.groupBy(F.col("sessionId").alias("session_id"))
        .agg(
            F.max("userId").alias("user_id"),
            F.count(F.lit(1)).alias("events"),
            _count_if(_is_play()).alias("plays"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        )
        .select(
            "session_id",
            "user_id",
            "events",
            "plays",
            "first_ts",
            "last_ts",
            ((F.col("last_ts") - F.col("first_ts")) / 1000.0).alias("span_seconds"),
            "listen_seconds",
        )
    )


def user_latest_level(events: DataFrame) -> DataFrame:
    """One row per known user with the level and profile of their latest event.

    The latest event is the greatest (ts, itemInSession, level, location, firstName,
    lastName, gender) with NULL lowest, found with a max over a struct, which Spark
    aggregates partially on the map side.
    """
    latest = F.max(F.struct("ts", "itemInSession", "level", "location", "firstName", "lastName", "gender"))
    return (
        events.where(known_user("userId") & F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(latest.alias("e"), F.min("ts").alias("first_seen_ts"))
        .select(
            "user_id",
            F.col("e.level").alias("level"),
            F.col("e.firstName").alias("first_name"),
            F.col("e.lastName").alias("last_name"),
            F.col("e.gender").alias("gender"),
            F.col("e.location").alias("location"),
            "first_seen_ts",
            F.col("e.ts").alias("last_seen_ts"),
        )
    )


def event_time_parts(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL ts with its whole-second UTC timestamp and calendar fields."""
    stamps = events.select("ts").where(F.col("ts").isNotNull()).distinct()
    with_time = stamps.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))
    fields = calendar_fields("start_time")
    return with_time.select("ts", "start_time", *[fields[k].alias(k) for k in ("hour", "day", "week", "month", "year", "weekday")])


def timestamp_text_roundtrip(plays: DataFrame) -> DataFrame:
    """Each distinct play second written as 'YYYY-MM-DD HH:MM:SS' and parsed back.

    The text is assembled from calendar fields of the zone-less value, so no session
    time zone (and no daylight-saving gap) takes part in either direction.
    """
    from encore.functions.calendar import timestamp_from_text

    seconds = plays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    t = F.col("start_time")
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )
    return seconds.select("start_time", text.alias("start_text")).withColumn(
        "parsed", timestamp_from_text("start_text")
    )


def preview_time(time_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest rows of the time dimension with their 1-based rank."""
    return ranked_top(time_rows, [F.col("start_time").asc()], n)


def late_arrivals_report(events: DataFrame) -> DataFrame:
    """Per daily file: rows, rows that arrived after their own UTC day, the largest delay, NULL-ts rows."""
    event_day = epoch_ms_to_utc_date("ts")
    late = F.col("ts").isNotNull() & (event_day < F.col("log_date"))
    return events.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("log_date", event_day))), F.lit(0)).cast("int").alias("max_days_late"),
        _count_if(F.col("ts").isNull()).alias("null_ts_rows"),
    )


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct event (all columns but log_date), at its earliest log_date, with its copies."""
    keys = [c for c in events.columns if c != "log_date"]
    dealt = by_session_hour(events, "sessionId", F.floor(F.col("ts") / 3_600_000))
    copies = dealt.groupBy(*keys, HOUR).agg(F.min("log_date").alias("log_date"), F.count(F.lit(1)).alias("copies"))
    return copies.drop(HOUR)


def title_match_rate(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day, the share of plays whose title finds a song exactly and after normalisation."""
    exact_titles = songs.select(F.col("title").alias("_exact")).where(F.col("_exact").isNotNull()).distinct()
    norm_titles = songs.select(normalize_title("title").alias("_norm")).where(F.col("_norm").isNotNull()).distinct()
    flagged = (
        plays.where(F.col("ts").isNotNull())
        .select(F.to_date("start_time").alias("day"), "song", normalize_title("song").alias("_song_norm"))
        .join(exact_titles, F.col("song") == F.col("_exact"), "left")
        .join(norm_titles, F.col("_song_norm") == F.col("_norm"), "left")
    )
    return (
        flagged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count("_exact").alias("exact_matched"),
            F.count("_norm").alias("normalized_matched"),
        )
        .withColumn("exact_rate", F.col("exact_matched") / F.col("plays"))
        .withColumn("normalized_rate", F.col("normalized_matched") / F.col("plays"))
    )


def unmatched_play_titles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (song, artist) pairs whose title matches no song exactly, with a normalised-match flag."""
    exact_titles = songs.select(F.col("title").alias("_exact")).where(F.col("_exact").isNotNull()).distinct()
    norm_titles = songs.select(normalize_title("title").alias("_norm")).where(F.col("_norm").isNotNull()).distinct()
    unmatched = plays.where(F.col("song").isNotNull()).join(
        exact_titles, F.col("song") == F.col("_exact"), "left_anti"
    )
    # Almost every row is a group of its own when users are told apart, so grouping before the
    # shuffle would only hold a whole input split in memory.
    unmatched = unmatched.select("song", "artist", "userId").repartition("song", "artist", "userId")
    counted = unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), _distinct_known_users().alias("users")
    )
    return counted.join(norm_titles, normalize_title("song") == F.col("_norm"), "left").select(
        "song", "artist", "plays", "users", F.col("_norm").isNotNull().alias("normalized_match")
    )


# --- DuckDB statements of the same results ---------------------------------------

_KNOWN = "userId IS NOT NULL AND userId <> ''"
_SONGS_CTE = """
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
)"""
_FACT_CTE = """
fact AS (
  SELECT p.start_time, p.userId AS user_id, s.song_id, s.artist_id, p.sessionId AS session_id
  FROM plays p LEFT JOIN songs s ON p.song = s.title
)"""
_NORM = "lower(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"


def _top_sql(key: str) -> str:
    return "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + "," + _FACT_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, {key}) AS INTEGER) AS rank, {key}, plays, listeners
FROM (
  SELECT {key}, count(*) AS plays,
    count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id END) AS listeners
  FROM fact WHERE {key} IS NOT NULL GROUP BY {key}
) t
ORDER BY plays DESC, {key} LIMIT 20
"""


TOP_SONGS_DUCKDB_SQL = _top_sql("song_id")
TOP_ARTISTS_DUCKDB_SQL = _top_sql("artist_id")

PLAYS_BY_HOUR_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT h.hour::INTEGER AS hour, coalesce(c.plays, 0) AS plays, coalesce(c.paid_plays, 0) AS paid_plays
FROM range(24) h(hour) LEFT JOIN (
  SELECT hour(start_time) AS hour, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays
  FROM plays WHERE ts IS NOT NULL GROUP BY 1
) c ON h.hour = c.hour
"""

WEEKDAY_HOUR_PLAYS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT w.weekday::INTEGER AS weekday, h.hour::INTEGER AS hour, coalesce(c.plays, 0) AS plays
FROM range(1, 8) w(weekday) CROSS JOIN range(24) h(hour) LEFT JOIN (
  SELECT dayofweek(start_time) + 1 AS weekday, hour(start_time) AS hour, count(*) AS plays
  FROM plays WHERE ts IS NOT NULL GROUP BY 1, 2
) c ON w.weekday = c.weekday AND h.hour = c.hour
"""

DAILY_ACTIVE_USERS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + f"""
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays,
  count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS active_users,
  count(DISTINCT CASE WHEN {_KNOWN} AND level = 'paid' THEN userId END) AS paid_users
FROM plays WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_LEVEL_MONTH_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + f"""
SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, level, count(*) AS plays,
  count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users,
  sum(length) / 3600.0 AS listen_hours
FROM plays WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

LISTENING_TIME_PER_USER_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + f"""
SELECT userId AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS listen_seconds,
  count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
  min(ts) AS first_play_ts, max(ts) AS last_play_ts
FROM plays WHERE {_KNOWN} GROUP BY 1
"""

PLAYS_BY_USER_LOCATION_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + f"""
SELECT location, count(*) AS plays, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users,
  count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM plays GROUP BY 1
"""

USER_AGENT_PLATFORMS_DUCKDB_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown'
            WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'iOS'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users
FROM event_log GROUP BY 1
"""

PAGE_COUNTS_BY_DAY_DUCKDB_SQL = f"""
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, page, count(*) AS events,
  count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users
FROM event_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_BY_DAY_DUCKDB_SQL = """
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE status = 404) AS errors, count(*) FILTER (WHERE status = 307) AS redirects,
  count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM event_log WHERE ts IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_DUCKDB_SQL = f"""
SELECT userId AS user_id, count(*) AS events, count(DISTINCT sessionId) AS sessions,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
  count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds,
  count(*) FILTER (WHERE page = 'Add Friend') AS friend_adds,
  count(*) FILTER (WHERE status = 404) AS errors,
  count(DISTINCT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE)) AS active_days
FROM event_log WHERE {_KNOWN} GROUP BY 1
"""

USER_SESSIONS_DUCKDB_SQL = """
SELECT sessionId AS session_id, max(userId) AS user_id, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
  (max(ts) - min(ts)) / 1000.0 AS span_seconds,
  coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds
FROM event_log GROUP BY 1
"""

USER_LATEST_LEVEL_DUCKDB_SQL = f"""
SELECT user_id, level, first_name, last_name, gender, location, first_seen_ts, last_seen_ts FROM (
  SELECT userId AS user_id, level, firstName AS first_name, lastName AS last_name, gender, location,
    ts AS last_seen_ts, min(ts) OVER (PARTITION BY userId) AS first_seen_ts,
    row_number() OVER (PARTITION BY userId ORDER BY ts DESC, itemInSession DESC, level DESC NULLS LAST,
      location DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM event_log WHERE {_KNOWN} AND ts IS NOT NULL
) t WHERE rn = 1
"""

EVENT_TIME_PARTS_DUCKDB_SQL = """
SELECT ts, start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
  weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
  year(start_time)::INTEGER AS year, (dayofweek(start_time) + 1)::INTEGER AS weekday
FROM (SELECT DISTINCT ts, make_timestamp((ts // 1000) * 1000000) AS start_time FROM event_log WHERE ts IS NOT NULL) t
"""

TIMESTAMP_TEXT_ROUNDTRIP_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT start_time, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_text,
  strptime(strftime(start_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS parsed
FROM (SELECT DISTINCT start_time FROM plays WHERE start_time IS NOT NULL) t
"""

PREVIEW_TIME_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT CAST(row_number() OVER (ORDER BY start_time) AS INTEGER) AS rank, start_time,
  hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day, weekofyear(start_time)::INTEGER AS week,
  month(start_time)::INTEGER AS month, year(start_time)::INTEGER AS year,
  (dayofweek(start_time) + 1)::INTEGER AS weekday
FROM (SELECT DISTINCT start_time FROM plays WHERE start_time IS NOT NULL) t
ORDER BY start_time LIMIT 5
"""

LATE_ARRIVALS_REPORT_DUCKDB_SQL = """
SELECT log_date, count(*) AS total_rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND event_day < log_date) AS late_rows,
  coalesce(max(log_date - event_day) FILTER (WHERE ts IS NOT NULL AND event_day < log_date), 0)::INTEGER AS max_days_late,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows
FROM (SELECT *, CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS event_day FROM event_log) e
GROUP BY log_date
"""

EVENT_DEDUP_DUCKDB_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
  registration, sessionId, song, status, ts, userAgent, userId, min(log_date) AS log_date, count(*) AS copies
FROM event_log
GROUP BY ALL
"""

TITLE_MATCH_RATE_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + f""",
exact AS (SELECT DISTINCT title FROM songs WHERE title IS NOT NULL),
norm AS (SELECT DISTINCT {_NORM.format(x='title')} AS t FROM songs WHERE title IS NOT NULL)
SELECT CAST(p.start_time AS DATE) AS day, count(*) AS plays,
  count(e.title) AS exact_matched, count(n.t) AS normalized_matched,
  count(e.title) / count(*) AS exact_rate, count(n.t) / count(*) AS normalized_rate
FROM plays p LEFT JOIN exact e ON p.song = e.title LEFT JOIN norm n ON {_NORM.format(x='p.song')} = n.t
WHERE p.ts IS NOT NULL
GROUP BY 1
"""

UNMATCHED_PLAY_TITLES_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users,
  {_NORM.format(x='song')} IN (SELECT {_NORM.format(x='title')} FROM songs WHERE title IS NOT NULL) AS normalized_match
FROM plays
WHERE song IS NOT NULL AND song NOT IN (SELECT title FROM songs WHERE title IS NOT NULL)
GROUP BY song, artist
"""


def artist_listeners_by_month(fact: DataFrame) -> DataFrame:
    """Per (year, month, artist_id): fact rows and distinct known listeners, to follow artists' reach."""
    return (
        fact.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("year", "month", "artist_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(known_user("user_id"), F.col("user_id"))).alias("listeners"),
        )
    )


ARTIST_LISTENERS_BY_MONTH_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + "," + _FACT_CTE + """
SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, artist_id, count(*) AS plays,
  count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id END) AS listeners
FROM fact WHERE artist_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3
"""

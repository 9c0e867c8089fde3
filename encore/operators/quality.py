"""Data-quality checks and column profiles of the catalogue and the log.

Checks that are plain counts are computed in a single aggregate pass per table and
unpivoted with ``stack``; checks that need a distinct or grouped step run as their
own aggregate and are unioned in. No result is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_utc_date
from encore.operators.dimensions import PLAY_PAGE


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _named_counts(df: DataFrame, label: str, value: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate pass computing every named count, unpivoted to (label, value) rows."""
    aggregated = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return aggregated.selectExpr(f"stack({len(checks)}, {pairs}) AS ({label}, {value})")


def _single(df: DataFrame, label: str, value: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), F.col(value).cast("long"))


def catalogue_quality_report(records: DataFrame) -> DataFrame:
    """Ten counts of missing keys, placeholders, repeats and conflicts in the song catalogue."""
    simple = _named_counts(
        records,
        "check_name",
        "n",
        [
            ("rows", F.count(F.lit(1))),
            ("song_id_null", _count_if(F.col("song_id").isNull())),
            ("artist_id_null", _count_if(F.col("artist_id").isNull())),
            ("title_null", _count_if(F.col("title").isNull())),
            ("duration_null", _count_if(F.col("duration").isNull())),
            ("year_unknown", _count_if(F.col("year") == 0)),
            ("location_empty", _count_if(F.col("artist_location") == "")),
        ],
    )
    distinct_rows = records.distinct()
    repeats = (
        records.groupBy(*records.columns)
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .agg(F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("n"))
        .select(F.lit("exact_repeats").alias("check_name"), "n")
    )
    conflicting = _single(
        distinct_rows.where(F.col("song_id").isNotNull()).groupBy("song_id").count().where(F.col("count") >= 2),
        "check_name",
        "n",
        "song_id_conflicting",
    )
    shared = _single(
        records.where(F.col("title").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("song_id").alias("ids"))
        .where(F.col("ids") >= 2),
        "check_name",
        "n",
        "title_shared",
    )
    return reduce(DataFrame.unionByName, [simple, repeats, conflicting, shared])


def event_log_validation(events: DataFrame) -> DataFrame:
    """Rows breaking each of the six rules the star schema relies on; always six rows."""
    play = F.col("page") == PLAY_PAGE
    return _named_counts(
        events,
        "rule",
        "violations",
        [
            ("ts_null", _count_if(F.col("ts").isNull())),
            ("page_null", _count_if(F.col("page").isNull())),
            ("play_user_null", _count_if(play & F.col("userId").isNull())),
            ("play_song_null", _count_if(play & F.col("song").isNull())),
            ("play_length_null", _count_if(play & F.col("length").isNull())),
            (
                "late_arrival",
                _count_if(F.col("ts").isNotNull() & (F.col("log_date") > epoch_ms_to_utc_date("ts"))),
            ),
        ],
    )


def artists_with_conflicting_attributes(artists: DataFrame) -> DataFrame:
    """Artists with two or more rows in the artists dimension, with their sorted names and locations."""
    return (
        artists.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_set("name")).alias("names"),
            F.sort_array(F.collect_set("location")).alias("locations"),
        )
        .where(F.col("variants") >= 2)
    )


def users_with_conflicting_attributes(users: DataFrame) -> DataFrame:
    """Users with two or more rows in the users dimension, with their sorted levels and names."""
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return (
        users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_set("level")).alias("levels"),
            F.sort_array(F.collect_set(full_name)).alias("names"),
        )
        .where(F.col("variants") >= 2)
    )


def profile_columns(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of numeric columns, one pass.

    All statistics of all columns come from one aggregate (partial aggregation per
    task), then are unpivoted into one row per column.
    """
    stats = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        stats += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    aggregated = table.agg(*stats)
    rows = ", ".join(f"'{c}', n{i}, mean{i}, sd{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    return aggregated.selectExpr(
        f"stack({len(columns)}, {rows}) AS (column_name, n, mean, stddev, min_value, max_value)"
    ).select(F.lit(table_name).alias("table_name"), "*")


SONG_RECORD_NUMERIC_COLUMNS = ["num_songs", "artist_latitude", "artist_longitude", "duration", "year"]
EVENT_LOG_NUMERIC_COLUMNS = ["itemInSession", "length", "registration", "sessionId", "status", "ts"]


def record_differences(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct records that two tables of the same columns hold differently often, with ``in_files`` and ``in_table``.

    A record that changed on its way gives two rows, one for each version. NULLs are equal, and so are NaNs.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = delivered.select("*", one.alias("in_files"), none.alias("in_table")).unionByName(stored.select("*", none.alias("in_files"), one.alias("in_table")))
    counted = both.groupBy(*delivered.columns).agg(F.sum("in_files").alias("in_files"), F.sum("in_table").alias("in_table"))
    return counted.where("in_files <> in_table")


# --- DuckDB statements of the same results ---------------------------------------

CATALOGUE_QUALITY_REPORT_DUCKDB_SQL = """
SELECT 'rows' AS check_name, count(*) AS n FROM song_records
UNION ALL SELECT 'exact_repeats', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_records)) FROM song_records
UNION ALL SELECT 'song_id_null', count(*) FILTER (WHERE song_id IS NULL) FROM song_records
UNION ALL SELECT 'artist_id_null', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL SELECT 'title_null', count(*) FILTER (WHERE title IS NULL) FROM song_records
UNION ALL SELECT 'duration_null', count(*) FILTER (WHERE duration IS NULL) FROM song_records
UNION ALL SELECT 'year_unknown', count(*) FILTER (WHERE year = 0) FROM song_records
UNION ALL SELECT 'location_empty', count(*) FILTER (WHERE artist_location = '') FROM song_records
UNION ALL SELECT 'song_id_conflicting', count(*) FROM (
  SELECT song_id FROM (SELECT DISTINCT * FROM song_records) d WHERE song_id IS NOT NULL
  GROUP BY song_id HAVING count(*) >= 2)
UNION ALL SELECT 'title_shared', count(*) FROM (
  SELECT title FROM song_records WHERE title IS NOT NULL AND song_id IS NOT NULL
  GROUP BY title HAVING count(DISTINCT song_id) >= 2)
"""

EVENT_LOG_VALIDATION_DUCKDB_SQL = """
SELECT 'ts_null' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM event_log
UNION ALL SELECT 'page_null', count(*) FILTER (WHERE page IS NULL) FROM event_log
UNION ALL SELECT 'play_user_null', count(*) FILTER (WHERE page = 'NextSong' AND userId IS NULL) FROM event_log
UNION ALL SELECT 'play_song_null', count(*) FILTER (WHERE page = 'NextSong' AND song IS NULL) FROM event_log
UNION ALL SELECT 'play_length_null', count(*) FILTER (WHERE page = 'NextSong' AND length IS NULL) FROM event_log
UNION ALL SELECT 'late_arrival', count(*) FILTER (
  WHERE ts IS NOT NULL AND log_date > CAST(make_timestamp((ts // 1000) * 1000000) AS DATE)) FROM event_log
"""

ARTISTS_WITH_CONFLICTING_ATTRIBUTES_DUCKDB_SQL = """
WITH artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_records WHERE artist_id IS NOT NULL
)
SELECT artist_id, count(*) AS variants,
  coalesce(list_sort(list_distinct(list(name))), []) AS names,
  coalesce(list_sort(list_distinct(list(location))), []) AS locations
FROM artists GROUP BY artist_id HAVING count(*) >= 2
"""

USERS_WITH_CONFLICTING_ATTRIBUTES_DUCKDB_SQL = """
WITH users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL
)
SELECT user_id, count(*) AS variants,
  coalesce(list_sort(list_distinct(list(level))), []) AS levels,
  coalesce(list_sort(list_distinct(list(first_name || ' ' || last_name))), []) AS names
FROM users GROUP BY user_id HAVING count(*) >= 2
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


PROFILE_COLUMNS_DUCKDB_SQL = (
    _profile_sql("song_records", SONG_RECORD_NUMERIC_COLUMNS)
    + "\nUNION ALL "
    + _profile_sql("event_log", EVENT_LOG_NUMERIC_COLUMNS)
)

"""The building blocks the star-schema jobs are made of, usable on their own.

Projection, renaming, derived columns, NULL-key filters, the two title joins,
whole-row DISTINCT, row counts, sorting and previews, surrogate keys and the SQL
spelling of calendar fields. Each is a thin DataFrame transformation that keeps
Catalyst free to prune columns, push filters to the scan and plan joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.dimensions import PLAY_PAGE, PLAYS_DUCKDB_CTE


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename columns: ``{source: target}`` in the mapping's order."""
    return df.select(*[F.col(source).alias(target) for source, target in mapping.items()])


def derive_columns(df: DataFrame, expressions: dict) -> DataFrame:
    """Add computed columns; a name already present is replaced in place."""
    return df.withColumns(expressions)


def filter_song_plays(events: DataFrame) -> DataFrame:
    """Rows whose page is exactly 'NextSong'; a NULL page is dropped."""
    return events.where(F.col("page") == PLAY_PAGE)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not NULL ('' is kept)."""
    return df.where(F.col(column).isNotNull())


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows where none of ``keys`` is NULL ('' is kept)."""
    return df.na.drop("any", subset=keys)


def join_left_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play with song_id and artist_id of each song of the same exact title; misses keep NULLs."""
    catalogue = songs.select(F.col("title").alias("_title"), "song_id", "artist_id")
    return plays.join(catalogue, plays["song"] == catalogue["_title"], "left").drop("_title")


def join_inner_title_artist(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Plays matching raw catalogue records on both title and artist name (NULL never matches)."""
    catalogue = records.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"), "song_id", "artist_id"
    )
    condition = (plays["song"] == catalogue["_title"]) & (plays["artist"] == catalogue["_artist_name"])
    return plays.join(catalogue, condition, "inner").drop("_title", "_artist_name")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT, NULLs equal; planned as a partial and a final hash aggregate."""
    return df.distinct()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, one aggregate each, unioned."""
    counts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def sort_by(df: DataFrame, column: str) -> DataFrame:
    """Global ascending sort (range-partitioned, so every task sorts one slice)."""
    return df.orderBy(F.col(column).asc())


def preview_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order``: a per-task top-n followed by a merge of at most n rows per task."""
    return df.orderBy(*order).limit(n)


def with_surrogate_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Prefix a unique 64-bit id (partition index in the high bits, row position in the low bits)."""
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def surrogate_key_report(keyed: DataFrame, name: str = "id") -> DataFrame:
    """(rows, distinct_ids, null_ids) of a keyed table: a unique key has rows = distinct_ids, no NULLs."""
    return keyed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(name).alias("distinct_ids"),
        F.count(F.when(F.col(name).isNull(), F.lit(1))).alias("null_ids"),
    )


EXTRACT_DATE_PARTS_SPARK_SQL = """
SELECT start_time,
       EXTRACT(HOUR FROM start_time) AS hour,
       EXTRACT(DAY FROM start_time) AS day,
       EXTRACT(WEEK FROM start_time) AS week,
       EXTRACT(MONTH FROM start_time) AS month,
       EXTRACT(YEAR FROM start_time) AS year,
       EXTRACT(DOW FROM start_time) AS weekday
FROM (SELECT DISTINCT start_time FROM {view} WHERE start_time IS NOT NULL) seconds
"""


def extract_date_parts_sql(plays: DataFrame, view: str = "staging_plays") -> DataFrame:
    """Calendar fields spelled with SQL EXTRACT over a view of the plays (DOW: 1 = Sunday)."""
    plays.createOrReplaceTempView(view)
    return plays.sparkSession.sql(EXTRACT_DATE_PARTS_SPARK_SQL.format(view=view))


# --- DuckDB statements of the same results ---------------------------------------

PROJECT_COLUMNS_DUCKDB_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"
PROJECT_RENAME_DUCKDB_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM song_records
"""
FILTER_SONG_PLAYS_DUCKDB_SQL = "SELECT * FROM event_log WHERE page = 'NextSong'"
FILTER_NOT_NULL_DUCKDB_SQL = "SELECT * FROM song_records WHERE song_id IS NOT NULL"
DROP_NULL_KEYS_DUCKDB_SQL = "SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"
DISTINCT_ROWS_DUCKDB_SQL = "SELECT DISTINCT * FROM song_records"

_SONGS_CTE = """
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
)"""

JOIN_LEFT_TITLE_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT p.*, s.song_id, s.artist_id FROM plays p LEFT JOIN songs s ON p.song = s.title
"""

JOIN_INNER_TITLE_ARTIST_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT p.*, s.song_id, s.artist_id FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
"""

ROW_COUNTS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT 'songs' AS table_name, count(*) AS row_count FROM songs
UNION ALL SELECT 'artists', count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'users', count(*) FROM (
  SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL)
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM plays
UNION ALL SELECT 'songplays', count(*) FROM plays p LEFT JOIN songs s ON p.song = s.title
"""

EPOCH_MS_TO_TIMESTAMP_DUCKDB_SQL = """
SELECT DISTINCT ts, make_timestamp((ts // 1000) * 1000000) AS start_time FROM event_log WHERE ts IS NOT NULL
"""


def date_field_duckdb_sql(field: str, expression: str) -> str:
    return "WITH" + PLAYS_DUCKDB_CTE + f"""
SELECT start_time, ({expression})::INTEGER AS {field}
FROM (SELECT DISTINCT start_time FROM plays WHERE start_time IS NOT NULL) t
"""


DATE_FIELD_DUCKDB_EXPRESSIONS = {
    "hour": "hour(start_time)",
    "day": "day(start_time)",
    "week": "weekofyear(start_time)",
    "month": "month(start_time)",
    "year": "year(start_time)",
    "weekday": "dayofweek(start_time) + 1",
}

SURROGATE_KEY_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT count(*) AS rows, count(*) AS distinct_ids, 0::BIGINT AS null_ids
FROM plays p LEFT JOIN songs s ON p.song = s.title
"""

PLAYS_WITH_MONTH_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT *, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month FROM plays
"""

INSERTED_STRICT_SONGPLAYS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT NULL::BIGINT AS songplay_id, start_time, NULL::INTEGER AS year, NULL::INTEGER AS month,
  user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (
  SELECT DISTINCT p.start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
    p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
) t
"""

STORED_SONGS_READ_BACK_DUCKDB_SQL = """
SELECT song_id, title, NULLIF(artist_id, '') AS artist_id, year, duration FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
) t
"""

SONG_TABLE_COUNTS_DUCKDB_SQL = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
UNION ALL SELECT 'artists', count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_records WHERE artist_id IS NOT NULL)
"""

LOG_TABLE_COUNTS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT 'users' AS table_name, count(*) AS row_count FROM (
  SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL)
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM plays
UNION ALL SELECT 'songplays', count(*) FROM plays p LEFT JOIN songs s ON p.song = s.title
"""

PLAYS_PER_MINUTE_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT date_trunc('minute', start_time) AS window_start, count(*) AS plays
FROM plays WHERE ts IS NOT NULL GROUP BY 1
"""

MONTH_REBUILD_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT * FROM (
  SELECT p.start_time, year(p.start_time)::INTEGER AS year, month(p.start_time)::INTEGER AS month,
    p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
    p.location, p.userAgent AS user_agent
  FROM plays p LEFT JOIN songs s ON p.song = s.title
) t WHERE year = 2026 AND month = 12
"""

ARTIST_COPLAY_PAIRS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """,
sa AS (
  SELECT DISTINCT p.sessionId AS session_id, s.artist_id
  FROM plays p JOIN songs s ON p.song = s.title WHERE p.sessionId IS NOT NULL AND s.artist_id IS NOT NULL
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
FROM sa a JOIN sa b ON a.session_id = b.session_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

"""Song plays and the four dimension tables of the star schema.

Each dimension is a projection, a NULL-key filter and a whole-tuple DISTINCT, which
Spark plans as a partial (map-side) hash aggregate followed by a final one, so hot
keys such as a very active user are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import calendar_fields, epoch_ms_to_timestamp

PLAY_PAGE = "NextSong"


HOUR = "_hour"


def by_session_hour(rows: DataFrame, session: str, hour: Column) -> DataFrame:
    """The rows with their hour as ``_hour``, dealt out to tasks by session and hour.

    For finding repeated rows: whoever groups by ``_hour`` and the session, among other columns,
    needs no further shuffle. Rows of a session share most of their texts, so they take far less
    room together than dealt out by all columns, and a very long session still has many tasks.
    """
    return rows.withColumn(HOUR, hour).repartition(session, HOUR)


def song_plays(events: DataFrame) -> DataFrame:
    """Song-play events (page exactly 'NextSong') with start_time, the play's whole second in UTC.

    Repeated rows stay repeated; a NULL ts gives a NULL start_time and the row is kept.
    """
    return events.where(F.col("page") == PLAY_PAGE).select(
        *events.columns, epoch_ms_to_timestamp("ts").alias("start_time")
    )


def songs_dimension(song_records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with both song_id and artist_id present."""
    return (
        song_records.select("song_id", "title", "artist_id", "year", "duration")
        .where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .distinct()
    )


def artists_dimension(song_records: DataFrame) -> DataFrame:
    """Distinct artist attribute tuples with artist_id present; an artist may have several rows."""
    return (
        song_records.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def users_dimension(plays: DataFrame, *more: str) -> DataFrame:
    """Distinct user attribute tuples seen on plays with a non-NULL userId ('' included).

    A user seen at two levels has two rows, so user_id is not unique. Columns named in
    ``more`` are kept and told apart, too.
    """
    return (
        plays.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
            *more,
        )
        .distinct()
    )


def time_dimension(plays: DataFrame, *more: str) -> DataFrame:
    """Each distinct second in which a play began, with its calendar fields.

    start_time is deduplicated first, so the calendar fields are computed once per
    second rather than once per play. Columns named in ``more`` are kept and told apart, too.
    """
    seconds = plays.select("start_time", *more).where(F.col("start_time").isNotNull()).distinct()
    fields = calendar_fields("start_time")
    return seconds.select("start_time", *[fields[k].alias(k) for k in ("hour", "day", "week", "month", "year", "weekday")], *more)


# --- SQL forms over named views -------------------------------------------------

SONGS_DIMENSION_SPARK_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM {view}
WHERE song_id IS NOT NULL
"""

ARTISTS_DIMENSION_SPARK_SQL = """
SELECT DISTINCT artist_id,
       artist_name AS name,
       artist_location AS location,
       artist_latitude AS latitude,
       artist_longitude AS longitude
FROM {view}
WHERE artist_id IS NOT NULL
"""

USERS_DIMENSION_SPARK_SQL = """
SELECT DISTINCT userId AS user_id,
       firstName AS first_name,
       lastName AS last_name,
       gender,
       level
FROM {view}
WHERE userId IS NOT NULL
"""

TIME_DIMENSION_SPARK_SQL = """
SELECT start_time,
       CAST(hour(start_time) AS INT) AS hour,
       CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week,
       CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year,
       CAST(dayofweek(start_time) AS INT) AS weekday
FROM (SELECT DISTINCT start_time FROM {view} WHERE start_time IS NOT NULL) seconds
ORDER BY start_time
"""


def sql_over_view(df: DataFrame, view: str, sql_template: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``view`` and run one SQL query over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql_template.format(view=view))


def songs_dimension_sql(song_records: DataFrame, view: str = "staging_songs") -> DataFrame:
    """SQL form of the songs dimension; requires only song_id, so NULL artist ids survive."""
    return sql_over_view(song_records, view, SONGS_DIMENSION_SPARK_SQL)


def artists_dimension_sql(song_records: DataFrame, view: str = "staging_songs") -> DataFrame:
    """SQL form of the artists dimension; same rows as :func:`artists_dimension`."""
    return sql_over_view(song_records, view, ARTISTS_DIMENSION_SPARK_SQL)


def users_dimension_sql(plays: DataFrame, view: str = "staging_plays") -> DataFrame:
    """SQL form of the users dimension over a view holding only plays."""
    return sql_over_view(plays, view, USERS_DIMENSION_SPARK_SQL)


def time_dimension_sql(plays: DataFrame, view: str = "staging_plays") -> DataFrame:
    """SQL form of the time dimension: distinct seconds first, then fields, ordered by start_time."""
    return sql_over_view(plays, view, TIME_DIMENSION_SPARK_SQL)


# --- DuckDB statements of the same results, used to check the Spark jobs ----------

PLAYS_DUCKDB_CTE = """
plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM event_log WHERE page = 'NextSong'
)"""

SONG_PLAYS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "\nSELECT * FROM plays"

SONGS_DIMENSION_DUCKDB_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
"""

SONGS_DIMENSION_WITH_NULL_ARTIST_DUCKDB_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS_DIMENSION_DUCKDB_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

USERS_DIMENSION_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM plays WHERE userId IS NOT NULL
"""

TIME_DIMENSION_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT DISTINCT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
  weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
  year(start_time)::INTEGER AS year, (dayofweek(start_time) + 1)::INTEGER AS weekday
FROM plays WHERE start_time IS NOT NULL
ORDER BY start_time
"""

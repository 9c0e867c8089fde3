"""The song-play fact table and its strict and normalised-title variants.

Plays are resolved to catalogue songs by title with a left outer equi-join. Spark
broadcasts the songs side only when its measured size is under the broadcast
threshold (and AQE re-checks this at run time); otherwise it sort-merge joins,
and AQE's skew-join splits the partitions of very popular titles. The songs side
is projected to the three columns the join needs before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import normalize_title
from encore.operators.dimensions import HOUR, PLAYS_DUCKDB_CTE, artists_dimension, by_session_hour, songs_dimension

FACT_COLUMNS = [
    "start_time",
    "year",
    "month",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


def _fact_projection(joined: DataFrame) -> list:
    return [
        F.col("start_time"),
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def unresolved_plays(plays: DataFrame) -> DataFrame:
    """Every play as a fact row without a song."""
    nothing = F.lit(None).cast("string")
    return plays.withColumns({"song_id": nothing, "artist_id": nothing}).select(*_fact_projection(plays))


def resolved_plays(plays: DataFrame, songs: DataFrame, *more: str) -> DataFrame:
    """Every play joined to each songs row of the same exact title; misses keep NULL ids.

    Rows = sum over plays of max(1, matching titles). No surrogate key is attached. Columns of
    the plays named in ``more`` are kept, too.
    """
    catalogue = songs.select(F.col("title").alias("_title"), "song_id", "artist_id")
    joined = plays.join(catalogue, plays["song"] == catalogue["_title"], "left")
    return joined.select(*_fact_projection(joined), *more)


def songplays_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """The song-play fact with a unique 64-bit songplay_id.

    The id is assigned after the join, so each fan-out row gets its own. It encodes
    the partition index and the row's position, so it is unique without a global
    sort or a single-task row number, but not stable between runs.
    """
    resolved = resolved_plays(plays, songs)
    return resolved.select(F.monotonically_increasing_id().alias("songplay_id"), *FACT_COLUMNS)


def normalized_title_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """As :func:`resolved_plays`, matching titles after case and white-space normalisation."""
    catalogue = songs.select(normalize_title("title").alias("_norm_title"), "song_id", "artist_id")
    keyed = plays.withColumn("_norm_song", normalize_title("song"))
    joined = keyed.join(catalogue, keyed["_norm_song"] == catalogue["_norm_title"], "left")
    return joined.select(*_fact_projection(joined))


def strict_songplays(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Only plays whose title and artist name both match a raw catalogue record, deduplicated.

    NULL never matches. The raw records are used (not the songs dimension), so a
    matched record may lack song_id or artist_id.
    """
    catalogue = song_records.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"), "song_id", "artist_id"
    ).distinct()
    joined = plays.join(
        catalogue,
        (plays["song"] == catalogue["_title"]) & (plays["artist"] == catalogue["_artist_name"]),
        "inner",
    )
    rows = joined.select(
        "start_time",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return by_session_hour(rows, "session_id", F.date_trunc("hour", "start_time")).distinct().drop(HOUR)


def likeliest_songs(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """The most likely song of every title, artist and length played: (song, artist, length, song_id, artist_id).

    It has the play's title, and best also an artist of the play's artist name; then the length
    closest to the play's decides. Each combination is looked up once, however often it was played.
    """
    asked = plays.where(F.col("song").isNotNull()).select("song", "artist", "length").distinct()
    asked = asked.withColumns({"title": normalize_title("song"), "name": normalize_title("artist")})
    songs = songs_dimension(song_records).select(normalize_title("title").alias("title"), "song_id", "artist_id", "duration")
    names = artists_dimension(song_records).select("artist_id", normalize_title("name").alias("name"), F.lit(0).alias("other_artist")).distinct()
    apart = F.nanvl(F.abs(F.col("length") - F.col("duration")), F.lit(None).cast("double"))
    choice = F.struct(F.coalesce("other_artist", F.lit(1)), apart.isNull(), apart, "song_id", "artist_id")
    found = asked.join(songs, "title").join(names, ["artist_id", "name"], "left")
    best = found.groupBy("song", "artist", "length").agg(F.min(choice).alias("best"))
    return best.select("song", "artist", "length", "best.song_id", "best.artist_id")


def single_song_plays(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Every play as one fact row, with its most likely song or none."""
    best = likeliest_songs(plays, song_records).withColumnsRenamed({"song": "_song", "artist": "_artist", "length": "_length"})
    same = (F.col("song") == F.col("_song")) & F.col("artist").eqNullSafe(F.col("_artist")) & F.col("length").eqNullSafe(F.col("_length"))
    joined = plays.join(best, same, "left")
    return joined.select(*_fact_projection(joined))


# --- DuckDB statements of the same results ---------------------------------------

_SONGS_CTE = """
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
)"""

RESOLVED_PLAYS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT p.start_time, year(p.start_time)::INTEGER AS year, month(p.start_time)::INTEGER AS month,
  p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
  p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN songs s ON p.song = s.title
"""

NORMALIZED_TITLE_FACT_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + "," + _SONGS_CTE + """
SELECT p.start_time, year(p.start_time)::INTEGER AS year, month(p.start_time)::INTEGER AS month,
  p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
  p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN songs s
  ON lower(trim(regexp_replace(p.song, '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(s.title, '\\s+', ' ', 'g')))
"""

STRICT_SONGPLAYS_DUCKDB_SQL = "WITH" + PLAYS_DUCKDB_CTE + """
SELECT DISTINCT p.start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
  p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
"""

SINGLE_SONG_PLAYS_DUCKDB_SQL = """
WITH p AS (
  SELECT *, row_number() OVER () AS play, make_timestamp((ts // 1000) * 1000000) AS start_time,
    lower(trim(regexp_replace(song, '\\s+', ' ', 'g'))) AS title, lower(trim(regexp_replace(artist, '\\s+', ' ', 'g'))) AS name
  FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM event_log WHERE page = 'NextSong')
),
s AS (
  SELECT DISTINCT song_id, artist_id, duration, lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS title
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
a AS (SELECT DISTINCT artist_id, lower(trim(regexp_replace(artist_name, '\\s+', ' ', 'g'))) AS name FROM song_records WHERE artist_id IS NOT NULL),
m AS (
  SELECT p.*, s.song_id, s.artist_id, a.name IS NULL AS other_artist,
    CASE WHEN NOT isnan(length - duration) THEN abs(length - duration) END AS apart
  FROM p LEFT JOIN s ON p.title = s.title LEFT JOIN a ON a.artist_id = s.artist_id AND a.name = p.name
)
SELECT start_time, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, userId AS user_id, level,
  song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM m QUALIFY row_number() OVER (PARTITION BY play ORDER BY other_artist, apart NULLS LAST, song_id, artist_id) = 1
"""

"""Song plays for people who may not learn who listened."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_utc_date
from encore.functions.text import known_user
from encore.operators.dimensions import PLAY_PAGE
from encore.operators.reports import USER_LATEST_LEVEL_DUCKDB_SQL, user_latest_level
from encore.sources.tables import materialize


def anonymous_plays(events: DataFrame, secret: bytes, least: int = 10) -> DataFrame:
    """Plays of known users under pseudonyms: (pseudonym, gender, region, day, song, artist).

    Gender and region are shown only where at least ``least`` users share both, and a song
    only where as many played it. Users without either are left out if they are fewer.
    The same ``secret`` gives the same pseudonyms again, and nobody without it can tell
    whose they are. It is handed to the tasks inside a function, because values in a query
    are printed with its plan, in logs too.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda one: hmac.new(secret, one.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest())

    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & known_user("userId")).select("userId", "ts", "song", "artist")
    region = F.when(F.col("location").contains(","), F.trim(F.substring_index("location", ",", -1)))
    users = user_latest_level(events).select(F.col("user_id").alias("userId"), F.col("gender").alias("_gender"), region.alias("_region"))
    users = materialize(users.join(plays.select("userId").distinct(), "userId", "left_semi"))

    shared = users.groupBy(F.col("_gender").alias("gender"), F.col("_region").alias("region")).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    same = F.col("_gender").eqNullSafe(F.col("gender")) & F.col("_region").eqNullSafe(F.col("region"))
    users = users.join(shared, same, "left").select("userId", "gender", "region")
    shown = F.col("gender").isNotNull() | F.col("region").isNotNull()
    if users.where(~shown).count() < least:
        users = users.where(shown)

    plays = plays.join(users, "userId")
    known = plays.groupBy(F.col("song").alias("_song"), F.col("artist").alias("_artist")).agg(F.count_distinct("userId").alias("n")).where(F.col("n") >= least)
    same = F.col("song").eqNullSafe(F.col("_song")) & F.col("artist").eqNullSafe(F.col("_artist"))
    return plays.join(known, same, "left").select(
        pseudonym("userId").alias("pseudonym"), "gender", "region", epoch_ms_to_utc_date("ts").alias("day"), F.col("_song").alias("song"), F.col("_artist").alias("artist")
    )


#: All columns but the pseudonym, with the user's id in its place.
ANONYMOUS_PLAYS_DUCKDB_SQL = f"""
WITH p AS (SELECT userId, ts, song, artist FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
u AS (
  SELECT user_id, gender, CASE WHEN contains(location, ',') THEN trim(split_part(location, ',', -1), ' ') END AS region
  FROM ({USER_LATEST_LEVEL_DUCKDB_SQL}) WHERE user_id IN (SELECT userId FROM p)
),
g AS (SELECT *, count(*) OVER (PARTITION BY gender, region) AS n FROM u),
m AS (SELECT user_id, CASE WHEN n >= 10 THEN gender END AS gender, CASE WHEN n >= 10 THEN region END AS region FROM g),
h AS (SELECT count(*) AS hidden FROM m WHERE gender IS NULL AND region IS NULL),
r AS (
  SELECT p.*, gender, region FROM p JOIN m ON userId = user_id, h
  WHERE hidden >= 10 OR gender IS NOT NULL OR region IS NOT NULL
),
s AS (SELECT song, artist, count(DISTINCT userId) AS n FROM r GROUP BY 1, 2)
SELECT r.userId AS user_id, gender, region, DATE '1970-01-01' + (ts // 86400000)::INTEGER AS day,
  CASE WHEN n >= 10 THEN r.song END AS song, CASE WHEN n >= 10 THEN r.artist END AS artist
FROM r JOIN s ON r.song IS NOT DISTINCT FROM s.song AND r.artist IS NOT DISTINCT FROM s.artist
"""

"""Plays as the players report them, completed from the catalogue and the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_ms_to_timestamp
from encore.functions.text import known_user
from encore.operators.sequences import PART, POS, arrange, one_stretch_per_task

#: What tells the events of a user apart, in their order.
_EVENT_ORDER = ["ts", "itemInSession", "level", "location", "userAgent"]


def reported_plays_fact(listens: DataFrame, events: DataFrame, song_records: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per reported play, with its artist and what the log knew of its user at that moment.

    Level, location and user agent come from the user's last event up to the play, or from the
    first one if all are later. Plays without a time or known user have none. Plays and events
    are sorted together by user and time and dealt out in stretches alike in size; the events
    nearest to a stretch are handed over from its neighbours, so no task needs all of a user.
    """
    plays = listens.groupBy("event_id").agg(F.min(F.struct("userId", "song_id", "ts")).alias("play")).select("event_id", "play.*", F.lit(1).alias("is_play"))
    known = events.where(known_user("userId") & F.col("ts").isNotNull()).select("userId", *_EVENT_ORDER, F.lit(0).alias("is_play"))
    order = ["ts", "is_play", *_EVENT_ORDER[1:], "event_id"]
    rows = arrange(known.unionByName(plays, allowMissingColumns=True), ["userId"], order, partitions)
    rows = one_stretch_per_task(rows, partitions)

    is_event = F.col("is_play") == 0
    event = F.when(is_event, F.struct("userId", "level", "location", "userAgent"))
    edges = rows.groupBy(PART).agg(F.min_by(event, F.when(is_event, F.col(POS))).alias("first"), F.max_by(event, F.when(is_event, F.col(POS))).alias("last"))

    def handed(end: str, neighbours: Column) -> Column:
        return F.last(end, ignorenulls=True).over(Window.orderBy(neighbours).rowsBetween(Window.unboundedPreceding, -1))

    edges = edges.select(PART, handed("last", F.col(PART)).alias("from_before"), handed("first", -F.col(PART)).alias("from_after"))
    near = lambda place: F.last(event, ignorenulls=True).over(Window.partitionBy(PART).orderBy(place))
    seen = rows.select("*", near(F.col(POS)).alias("before"), near(-F.col(POS)).alias("after")).where(~is_event).join(edges, PART)
    before, after = F.coalesce("before", "from_before"), F.coalesce("after", "from_after")
    mine = lambda found: F.when((found["userId"] == F.col("userId")) & F.col("ts").isNotNull(), found)
    seen = seen.select("event_id", "userId", "song_id", "ts", F.coalesce(mine(before), mine(after)).alias("event"))

    artists = song_records.where("song_id is not null and artist_id is not null").groupBy("song_id").agg(F.min("artist_id").alias("artist_id"))
    start = epoch_ms_to_timestamp("ts")
    return seen.join(artists, "song_id", "left").select(
        "event_id", start.alias("start_time"), F.year(start).cast("int").alias("year"), F.month(start).cast("int").alias("month"),
        F.col("userId").alias("user_id"), "event.level", "song_id", "artist_id", "event.location", F.col("event.userAgent").alias("user_agent"),
    )


REPORTED_PLAYS_FACT_DUCKDB_SQL = """
WITH e AS (
  SELECT userId, level, location, userAgent, ts, row_number() OVER (PARTITION BY userId ORDER BY ts, itemInSession NULLS FIRST,
    level NULLS FIRST, location NULLS FIRST, userAgent NULLS FIRST) AS place
  FROM event_log WHERE userId <> '' AND ts IS NOT NULL
),
l AS (SELECT DISTINCT event_id, userId, song_id, ts, make_timestamp((ts // 1000) * 1000000) AS start_time FROM listens),
a AS (SELECT song_id, min(artist_id) AS artist_id FROM song_records GROUP BY 1),
c AS (SELECT event_id, greatest(count(e.ts), 1) AS place FROM l LEFT JOIN e ON e.userId = l.userId AND e.ts <= l.ts GROUP BY 1)
SELECT event_id, start_time, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, l.userId AS user_id,
  e.level, l.song_id, a.artist_id, e.location, e.userAgent AS user_agent
FROM l JOIN c USING (event_id) LEFT JOIN e ON e.userId = l.userId AND e.place = c.place AND l.ts IS NOT NULL
LEFT JOIN a ON a.song_id = l.song_id
"""

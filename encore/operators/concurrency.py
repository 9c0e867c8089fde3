"""How many songs play at the same moment, in the whole app and for one user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import known_user
from encore.operators.dimensions import PLAY_PAGE
from encore.operators.sequences import PART, POS, arrange
from encore.operators.sessions import distinct_events

DAY_MS = 86_400_000


def timed_plays(events: DataFrame, *keys: str) -> DataFrame:
    """Distinct plays with the millisecond they begin and the one they have ended by: (keys, ts, stop).

    Rows that differ only in the day of their log file are one play. Plays without a time or
    a length from a millisecond to a day are left out.
    """
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("length").between(0.001, 86_400))
    return distinct_events(plays, *keys, "ts", (F.col("ts") + (F.col("length") * 1000).cast("long")).alias("stop"))


def _starts_and_stops(plays: DataFrame, *keys: str) -> DataFrame:
    """The keys of every play with the time it begins, as 1, and the time it has ended by, as -1: (keys, ts, n)."""
    ends = F.array(F.struct("ts", F.lit(1).alias("n")), F.struct(F.col("stop").alias("ts"), F.lit(-1).alias("n")))
    return plays.select(*keys, F.explode(ends).alias("change")).select(*keys, "change.*")


def _running_total(changes: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """Every row with ``total``, the sum of ``n`` over all rows up to it in this order.

    Tasks hold stretches of rows that are alike in size; what comes before a stretch is added
    from a table with one sum per task.
    """
    ordered = arrange(changes, order, [], partitions)
    sums = ordered.groupBy(PART).agg(F.sum("n").alias("sum"))
    before = F.coalesce(F.sum("sum").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy(PART).orderBy(POS)) + F.col("before")
    return ordered.join(sums.select(PART, before.alias("before")), PART).select(*changes.columns, total.alias("total"))


def peak_concurrent_plays(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per UTC day on which a play begins, the most plays at one millisecond and the first such: (day, plays, peak_plays, peak_ts).

    All starts and stops are put in order of time and summed. Tasks hold stretches of time
    that are alike in size, not days; what plays at the start of a stretch comes from the sums
    of those before it. So neither a busy day nor a play across midnight needs special care.
    """
    plays = timed_plays(events)
    by_day = plays.groupBy(F.floor(F.col("ts") / DAY_MS).alias("day")).agg(F.count("*").alias("plays"))
    midnights = by_day.select((F.col("day") * DAY_MS).alias("ts"), F.lit(0).alias("n"))  # plays may run on into a day
    moments = _starts_and_stops(plays).unionByName(midnights).groupBy("ts").agg(F.sum("n").alias("n"))

    running = _running_total(moments, ["ts"], partitions).select(F.floor(F.col("ts") / DAY_MS).alias("day"), "ts", F.col("total").alias("playing"))
    peaks = running.groupBy("day").agg(F.max(F.struct("playing", (-F.col("ts")).alias("earliest"))).alias("peak"))
    return by_day.join(peaks, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "plays", F.col("peak.playing").alias("peak_plays"), (-F.col("peak.earliest")).alias("peak_ts")
    )


def shared_accounts(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Users who play songs in several sessions at once: (user_id, sessions, peak_sessions, shared_ms, listened_ms).

    First the plays of each session are summed over time, which leaves the moments at which
    the session falls silent or starts again; then these are summed for each user. Every
    play that starts also stops, so each session and user adds up to nothing, and one running
    total serves all of them in a row, however many events one user has.
    """
    plays = timed_plays(events.where(known_user("userId")), "userId", "sessionId")
    moments = _starts_and_stops(plays, "userId", "sessionId").groupBy("userId", "sessionId", "ts").agg(F.sum("n").alias("n"))
    in_session = _running_total(moments, ["userId", "sessionId", "ts"], partitions)
    now, before = F.col("total"), F.col("total") - F.col("n")
    turns = in_session.select("userId", "ts", ((now > 0).cast("int") - (before > 0).cast("int")).alias("n"))
    playing = _running_total(turns.groupBy("userId", "ts").agg(F.sum("n").alias("n")), ["userId", "ts"], partitions)

    def time_with(sessions: int) -> Column:
        """Milliseconds with so many sessions or more: all times at which that ends, less those at which it begins."""
        turn = (before >= sessions).cast("int") - (now >= sessions).cast("int")
        return F.sum(F.col("ts").cast("decimal(20,0)") * turn).cast("long")

    shared = playing.groupBy("userId").agg(F.max("total").alias("peak_sessions"), time_with(2).alias("shared_ms"), time_with(1).alias("listened_ms"))
    sessions = in_session.select("userId", "sessionId").distinct().groupBy("userId").agg(F.count("*").alias("sessions"))
    found = shared.where("peak_sessions > 1").join(sessions, "userId")
    return found.select(F.col("userId").alias("user_id"), "sessions", "peak_sessions", "shared_ms", "listened_ms")


PEAK_CONCURRENT_PLAYS_DUCKDB_SQL = """
WITH p AS (
  SELECT ts, ts + trunc(length * 1000)::BIGINT AS stop FROM (
    SELECT DISTINCT * EXCLUDE (log_date) FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 0.001 AND 86400)
),
d AS (SELECT ts // 86400000 AS day, count(*) AS plays FROM p GROUP BY 1),
c AS (SELECT ts, 1 AS n FROM p UNION ALL SELECT stop, -1 FROM p UNION ALL SELECT day * 86400000, 0 FROM d),
m AS (SELECT ts, sum(sum(n)) OVER (ORDER BY ts) AS playing FROM c GROUP BY ts)
SELECT DATE '1970-01-01' + d.day::INTEGER AS day, any_value(d.plays) AS plays, max(m.playing)::BIGINT AS peak_plays,
  arg_max(m.ts, (m.playing, -m.ts)) AS peak_ts
FROM d JOIN m ON m.ts // 86400000 = d.day GROUP BY d.day
"""

SHARED_ACCOUNTS_DUCKDB_SQL = """
WITH p AS (
  SELECT userId, sessionId, ts, ts + trunc(length * 1000)::BIGINT AS stop FROM (
    SELECT DISTINCT * EXCLUDE (log_date) FROM event_log
    WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND length BETWEEN 0.001 AND 86400)
),
m AS (SELECT userId, ts FROM p UNION SELECT userId, stop FROM p),
spans AS (SELECT userId, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts) - ts AS ms FROM m),
c AS (
  SELECT spans.userId, spans.ts, any_value(ms) AS ms, count(DISTINCT sessionId) AS playing
  FROM spans JOIN p ON p.userId = spans.userId AND p.ts <= spans.ts AND p.stop > spans.ts GROUP BY 1, 2
)
SELECT c.userId AS user_id, any_value(s.n) AS sessions, max(playing) AS peak_sessions,
  sum(ms) FILTER (playing > 1)::BIGINT AS shared_ms, sum(ms)::BIGINT AS listened_ms
FROM c JOIN (SELECT userId, count(DISTINCT sessionId) AS n FROM p GROUP BY 1) s ON s.userId = c.userId
GROUP BY 1 HAVING max(playing) > 1
"""

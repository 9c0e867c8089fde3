"""Streaming jobs: the song-play fact, windowed counts, deduplication, upserts and raw-line ingest.

Every job reads its source with a declared schema, keeps its progress (and any
aggregation or deduplication state) in a checkpoint folder, and writes through an
idempotent sink, so it can be stopped and restarted at any point without losing
or repeating a row. ``run`` starts a query; with the default ``availableNow``
trigger it processes everything that has arrived, in as many micro-batches as the
source's batching allows, and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.text import known_user
from encore.operators.dimensions import PLAY_PAGE, song_plays
from encore.operators.facts import resolved_plays
from encore.operators.sequences import number_rows
from encore.plans import history
from encore.schemas import EVENT_LOG_SCHEMA, EVENT_SCHEMA, SONGPLAYS_PARTITIONS
from encore.sources import raw_json
from encore.streaming import sinks

#: Each micro-batch has room for this many bits of songplay_id: about a million million rows.
_ID_BITS = 40
LOG_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or a glob; a single file is matched by a one-file glob."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log arriving as Parquet files under ``path``, read with the declared schema."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines (file_name, line_no, line) arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; with ``availableNow`` wait until the arrived input is done."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def stream_songplays(events: DataFrame, songs: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every arriving play, resolved by title against the static songs table, to songplays.

    Ids carry the micro-batch number in their high bits and count the rows of the batch
    below it, so they are unique across the table; rows of a batch live in that batch's
    own partitions, so a replayed batch replaces its earlier attempt. No watermark is
    used, so late rows are never dropped.
    """
    resolved = resolved_plays(song_plays(events), songs)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(number_rows(batch, "songplay_id", batch_id << _ID_BITS), out_path, batch_id, SONGPLAYS_PARTITIONS)

    return run(resolved.writeStream.foreachBatch(write), checkpoint, trigger)


def stream_plays_per_minute(events: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Plays per one-minute window of start_time, kept in checkpointed window state.

    Every play counts however late it arrives: each batch emits the windows it changed,
    and the stored table keeps the latest count of each.
    """
    plays = song_plays(events).where(F.col("ts").isNotNull())
    counts = plays.groupBy(F.window("start_time", "1 minute")).agg(F.count(F.lit(1)).alias("plays"))
    shaped = counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "plays")
    table = sinks.KeyedTable(out_path, latest_minutes)
    return run(shaped.writeStream.outputMode("update").foreachBatch(table.merge), checkpoint, trigger)


latest_minutes = sinks.replace_by_key(["window_start"], "plays")


def stream_dedup_events(events: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Pass each distinct event (all columns but log_date) on once, at its first arrival.

    The deduplication state in the checkpoint holds a 256-bit digest of every event ever
    seen, so copies are found however late they arrive; the Parquet file sink commits each
    batch exactly once through its own log.
    """
    # Adding 0.0 turns -0.0 into 0.0, which is the same number in another spelling.
    fields = [(F.col(f.name) + 0.0).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in EVENT_SCHEMA.fields]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    first = events.withColumn("_digest", digest).dropDuplicates(["_digest"]).select(*EVENT_SCHEMA.fieldNames())
    return run(first.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint, trigger)


def stream_user_level_history(events: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Merge every micro-batch into the stored level history under ``root``, in whatever order events arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        history.merge_into_history(batch.sparkSession, batch, root, batch=str(batch_id))

    return run(events.writeStream.foreachBatch(write), checkpoint, trigger)


def stream_user_level_upsert(events: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Upsert each user's latest level into a stored table; a late event never overwrites a newer one.

    The latest event is the greatest (ts, itemInSession, level), so 'paid' wins a
    tie with 'free'; taking a maximum is order-insensitive, so late batches and
    replayed batches leave the same table.
    """
    valid = events.where(known_user("userId") & F.col("ts").isNotNull())
    event = F.struct("ts", "itemInSession", "level").alias("event")
    table = sinks.KeyedTable(out_path, latest_event)
    return run(valid.select(F.col("userId").alias("user_id"), event).writeStream.foreachBatch(table.merge), checkpoint, trigger)


def latest_event(df: DataFrame) -> DataFrame:
    """The greatest event of every user."""
    return df.groupBy("user_id").agg(F.max("event").alias("event"))


def user_levels(stored: DataFrame) -> DataFrame:
    """The stored upsert table as (user_id, level, last_seen_ts)."""
    return stored.select("user_id", F.col("event.level").alias("level"), F.col("event.ts").alias("last_seen_ts"))


def stream_session_summary(events: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running per-session figures in checkpointed state, written by update into a stored table."""
    play = F.col("page") == PLAY_PAGE
    summary = events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("userId").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )
    table = sinks.KeyedTable(out_path, latest_sessions)
    return run(summary.writeStream.outputMode("update").foreachBatch(table.merge), checkpoint, trigger)


latest_sessions = sinks.replace_by_key(["session_id"], "events")


def session_rows(stored: DataFrame) -> DataFrame:
    """The stored session table in the shape of the batch session summary."""
    return stored.select(
        "session_id",
        "user_id",
        "events",
        "plays",
        "first_ts",
        "last_ts",
        ((F.col("last_ts") - F.col("first_ts")) / 1000.0).alias("span_seconds"),
        "listen_seconds",
    )


def stream_daily_active_users(events: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per UTC day: plays, distinct active users and distinct paying users, however late rows arrive.

    Distinct users are first occurrences of (day, user) kept by streaming
    deduplication (state spread over the cluster by key, not held per day), then
    counted per day together with the plays in one running aggregate.
    """
    plays = song_plays(events).where(F.col("ts").isNotNull()).withColumn("day", F.to_date("start_time"))
    known = plays.where(known_user("userId"))
    tagged = (
        plays.select("day", F.lit("play").alias("tag"))
        .unionByName(known.dropDuplicates(["day", "userId"]).select("day", F.lit("active").alias("tag")))
        .unionByName(
            known.where(F.col("level") == "paid").dropDuplicates(["day", "userId"]).select("day", F.lit("paid").alias("tag"))
        )
    )
    per_day = tagged.groupBy("day").agg(
        F.count(F.when(F.col("tag") == "play", F.lit(1))).alias("plays"),
        F.count(F.when(F.col("tag") == "active", F.lit(1))).alias("active_users"),
        F.count(F.when(F.col("tag") == "paid", F.lit(1))).alias("paid_users"),
    )
    table = sinks.KeyedTable(out_path, latest_days)
    return run(per_day.writeStream.outputMode("update").foreachBatch(table.merge), checkpoint, trigger)


latest_days = sinks.replace_by_key(["day"], "plays")
LINE_KEYS = ["file_name", "line_no"]


def stream_log_lines_ingest(lines: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parse arriving raw lines strictly into one stored table with ``parse_status=ok`` (the events) and
    ``parse_status=rejected`` (the quarantine) partitions; blank lines are skipped.

    Each micro-batch is parsed once and written once, under its own batch
    partitions, so a replayed batch replaces its earlier attempt.
    """
    parsed = raw_json.parse_strict(lines, "line", EVENT_SCHEMA, LINE_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, out_path, batch_id, [raw_json.STATUS])

    return run(parsed.writeStream.foreachBatch(write), checkpoint, trigger)

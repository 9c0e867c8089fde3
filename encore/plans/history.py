"""The stored slowly changing level history of users (one row per period at one level).

Events may arrive in any order, and a late one can split a period that seemed closed. The
periods alone can't say where, so the distinct (user, time, level) keys of all events are stored
beside them. A merge reads those of the users it touches, and works out their periods anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import known_user
from encore.operators.sessions import HISTORY_COLUMNS, level_periods
from encore.schemas import struct_of
from encore.sources.tables import materialize, path_exists, table_path, write_table
from encore.sources.versions import live_path, read_live, replace_tables

HISTORY = "level_history"
SEEN = "level_events"
HISTORY_SCHEMA = struct_of([
    ("user_id", T.StringType()),
    ("level", T.StringType()),
    ("valid_from", T.LongType()),
    ("valid_to", T.LongType()),
    ("is_current", T.BooleanType()),
])
SEEN_COLUMNS = ["userId", "ts", "itemInSession", "level"]
SEEN_SCHEMA = "userId string, ts bigint, itemInSession bigint, level string, batch string"


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The current level history stored under ``root``."""
    return read_live(spark, root, HISTORY, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def merge_into_history(spark: SparkSession, events: DataFrame, root: str, partitions: int | None = None, batch: str | None = None) -> None:
    """Bring the history under ``root`` up to date with more events, late and repeated ones included.

    The history is replaced as a whole once its new version is written. Events that were
    merged before change nothing. Give each portion of a stream its own ``batch`` name: a
    portion that comes again after a stop then takes the place of its first attempt.
    """
    batch, seen_path = batch or uuid.uuid4().hex, table_path(root, SEEN)
    incoming = events.where(known_user("userId") & F.col("ts").isNotNull()).select(*SEEN_COLUMNS).distinct()
    touched = materialize(incoming.select("userId").distinct())
    seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).where(F.col("batch") != batch) if path_exists(spark, seen_path) else spark.createDataFrame([], SEEN_SCHEMA)
    seen = seen.join(touched, "userId", "left_semi").select(*SEEN_COLUMNS)
    new = materialize(incoming.subtract(seen))
    exists = path_exists(spark, live_path(spark, root, HISTORY))
    if exists and new.isEmpty():
        return
    periods = level_periods(seen.unionByName(new), partitions)
    if exists:
        others = read_history(spark, root).join(touched, F.col("user_id") == F.col("userId"), "left_anti")
        periods = others.unionByName(periods)
    replace_tables(spark, root, {HISTORY: lambda path: write_table(periods.select(*HISTORY_COLUMNS), path)})
    # Last, so that events of a merge that was stopped before still count as new.
    write_table(new.withColumn("batch", F.lit(batch)), seen_path, ["batch"], overwrite_partitions="dynamic")

"""Resumable daily loading of the event log into users, time and songplays.

Each distinct ``log_date`` is one daily file. Days are applied in ascending order;
after a day's rows are committed a marker file named by its date is created, so a
run that stops anywhere resumes at the first day without a progress row.

Idempotence per day makes a half-applied day safe to redo:

* songplays rows of a day live in their own ``log_date=`` sub-partitions under
  ``year=/month=`` and are written with dynamic partition overwrite, so redoing a
  day replaces exactly that day's rows;
* users and time rows are appended with the first day that brings them, and only when
  not already stored (a null-safe anti-join against the stored table), so they stay
  distinct across days and across redone days.

The log is read once for all unfinished days (see :mod:`encore.plans.portions`).

songplay_id is the day number (days since 2000-01-01) in the high bits and counts
the rows of a run in the low 48 bits, so ids stay unique across days.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dimensions import song_plays
from encore.plans.etl import SONGPLAYS, SONGS, TIME, USERS, read_songs_table
from encore.plans.portions import prepare_portions, store_portion
from encore.schemas import EVENT_LOG_SCHEMA, SONGPLAYS_SCHEMA, TIME_PARTITIONS, TIME_SCHEMA, USERS_SCHEMA
from encore.sources.tables import count_rows, file_system, path_exists, read_table, table_path, write_table
from encore.sources.versions import live_path, read_live


PROGRESS = "_progress"
_DAY_ZERO = datetime.date(2000, 1, 1)
_ID_BITS = 48


def _ensure_empty(spark: SparkSession, path: str, schema, partition_by=None) -> None:
    if not path_exists(spark, path):
        write_table(spark.createDataFrame([], schema), path, partition_by)


def finished_names(spark: SparkSession, output_root: str) -> set[str]:
    """What is recorded as finished: the names of the marker files in the progress folder."""
    fs, folder = file_system(spark, table_path(output_root, PROGRESS))
    if not fs.exists(folder):
        return set()
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {n for n in names if not n.startswith(".") and not n.startswith("_")}


def finished_days(spark: SparkSession, output_root: str) -> set:
    """Days recorded as finished."""
    return {datetime.date.fromisoformat(name) for name in finished_names(spark, output_root)}


def mark_finished(spark: SparkSession, output_root: str, name: str) -> None:
    """Durably record a finished day or file: an empty marker file of its name.

    The marker is created under a temporary name and renamed into place, so it either
    exists whole or not at all; creating it costs one file-system call, not a Spark job.
    """
    fs, folder = file_system(spark, table_path(output_root, PROGRESS))
    fs.mkdirs(folder)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    staged = jvm_path(folder, f"_{uuid.uuid4().hex}")
    fs.create(staged, False).close()
    if not fs.rename(staged, jvm_path(folder, name)) and not fs.exists(jvm_path(folder, name)):
        raise OSError(f"could not record {name} as finished")


def load_daily(spark: SparkSession, event_input: str, output_root: str) -> DataFrame:
    """Apply every unfinished day of the log in ascending log_date; return stored row counts.

    The songs table must already be stored under ``output_root`` (by the catalogue
    load). A run that stops at any point is continued by the next one.
    """
    events = spark.read.schema(EVENT_LOG_SCHEMA).parquet(event_input)
    _ensure_empty(spark, live_path(spark, output_root, USERS), USERS_SCHEMA)
    _ensure_empty(spark, live_path(spark, output_root, TIME), TIME_SCHEMA, TIME_PARTITIONS)
    done = finished_days(spark, output_root)
    days = sorted(r.log_date for r in events.select("log_date").distinct().collect() if r.log_date is not None)
    if waiting := [day for day in days if day not in done]:
        songs = read_songs_table(spark, live_path(spark, output_root, SONGS))
        plays = song_plays(events.where(F.col("log_date").isin(waiting)))
        arrived = prepare_portions(spark, plays, songs, output_root, "log_date")
        for day in waiting:
            store_portion(spark, arrived, output_root, "log_date", day, (day - _DAY_ZERO).days << _ID_BITS)
            mark_finished(spark, output_root, day.isoformat())
    return stored_counts(spark, output_root)


def stored_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Row counts of the stored users, time and songplays tables."""
    songplays_path = live_path(spark, output_root, SONGPLAYS)
    songplays = (
        read_table(spark, songplays_path, SONGPLAYS_SCHEMA)
        if path_exists(spark, songplays_path)
        else spark.createDataFrame([], SONGPLAYS_SCHEMA)
    )
    return (
        count_rows(read_live(spark, output_root, USERS, USERS_SCHEMA), USERS)
        .unionByName(count_rows(read_live(spark, output_root, TIME, TIME_SCHEMA), TIME))
        .unionByName(count_rows(songplays, SONGPLAYS))
    )

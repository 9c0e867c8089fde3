"""Song plays that arrive in portions, such as daily files, and are stored one portion at a time.

What all waiting portions bring is worked out together, in a few jobs over the whole log, and
kept apart by portion in scratch tables. To store a portion then only copies its own rows, so
the log and the catalogue are not read again for each of many small portions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dimensions import time_dimension, users_dimension
from encore.operators.facts import resolved_plays
from encore.operators.sequences import number_rows
from encore.plans.etl import SONGPLAYS, TIME, USERS
from encore.schemas import SONGPLAYS_PARTITIONS, TIME_PARTITIONS, TIME_SCHEMA, USERS_SCHEMA
from encore.sources.tables import fresh_location, read_table, write_table
from encore.sources.versions import live_path, read_live

#: Tables that all portions share, so that a row stands in them once. The others keep each portion in folders of its own.
SHARED = {USERS: None, TIME: TIME_PARTITIONS}


def _first_seen(rows: DataFrame, stored: DataFrame, portion: str) -> DataFrame:
    """Every row that is not stored yet, once, with the first portion that brings it."""
    new = rows.groupBy(*stored.columns).agg(F.min(portion).alias(portion))
    same = reduce(lambda a, b: a & b, [new[c].eqNullSafe(stored[c]) for c in stored.columns])
    return new.join(stored, same, "left_anti")


def keep_apart(rows: DataFrame, portion: str) -> DataFrame:
    """The rows, kept in a scratch table with a folder for every value of the column ``portion``."""
    path = fresh_location(rows.sparkSession, "portions")
    write_table(rows, path, [portion])
    return read_table(rows.sparkSession, path, rows.schema)


def prepare_portions(spark: SparkSession, plays: DataFrame, songs: DataFrame, output_root: str, portion: str) -> dict[str, DataFrame]:
    """What the plays of all waiting portions add to songplays, users and time, by the column ``portion``.

    Songplays are numbered from 0 over all portions. The tables of users and time must be stored already.
    """
    return {
        SONGPLAYS: keep_apart(number_rows(resolved_plays(plays, songs, portion), "songplay_id"), portion),
        USERS: keep_apart(_first_seen(users_dimension(plays, portion), read_live(spark, output_root, USERS, USERS_SCHEMA), portion), portion),
        TIME: keep_apart(_first_seen(time_dimension(plays, portion), read_live(spark, output_root, TIME, TIME_SCHEMA), portion), portion),
    }


def store_portion(spark: SparkSession, arrived: dict[str, DataFrame], output_root: str, portion: str, value, first_id: int) -> None:
    """Store what one portion brings, with songplay_ids from ``first_id`` on; safe to repeat in a later run.

    The tables do not depend on each other, so they are written by concurrent jobs. The call
    returns when all have committed.
    """

    def store(name: str) -> None:
        rows, path = arrived[name].where(F.col(portion) == F.lit(value)), live_path(spark, output_root, name)
        if name in SHARED:
            return write_table(rows.drop(portion), path, SHARED[name], mode="append", sort_within=SHARED[name])
        folders = [portion]
        if name == SONGPLAYS:
            rows, folders = rows.withColumn("songplay_id", F.col("songplay_id") + F.lit(first_id)), [*SONGPLAYS_PARTITIONS, portion]
        write_table(rows, path, folders, overwrite_partitions="dynamic", sort_within=folders)

    with ThreadPoolExecutor(len(arrived)) as pool:
        for done in [pool.submit(store, name) for name in arrived]:
            done.result()

"""Maintenance of stored tables: appends, single-month rebuilds, compaction and history merges.

These jobs change a stored table in place without a table format that offers
transactions, so each one writes its new files completely before they become
visible: through Spark's dynamic partition overwrite (which commits whole
partitions) or as a new version beside the table, made live by a small mark.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dimensions import song_plays
from encore.operators.facts import songplays_fact
from encore.plans.etl import SONGS
from encore.schemas import SONGPLAYS_PARTITIONS, SONGPLAYS_SCHEMA, SONGS_PARTITIONS, SONGS_SCHEMA
from encore.sources.folders import has_more_folders, local_folder, measure_folders
from encore.sources.tables import read_table, table_path, write_table
from encore.sources.versions import live_path, read_live, replace_tables

STRICT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]

SONGPLAYS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SONGPLAYS_SCHEMA.fields)


def create_songplays_table(spark: SparkSession, name: str, location: str) -> None:
    """Create an empty, unpartitioned Parquet table with the songplays columns at ``location``."""
    spark.sql(f"CREATE TABLE {name} ({SONGPLAYS_DDL}) USING parquet LOCATION '{location}'")


def insert_strict_songplays(spark: SparkSession, table: str, strict_rows: DataFrame) -> None:
    """Append strict song-play rows through a column-listed INSERT; unlisted columns become NULL."""
    view = f"strict_songplays_{uuid.uuid4().hex}"
    strict_rows.createOrReplaceTempView(view)
    columns = ", ".join(STRICT_COLUMNS)
    spark.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {view}")
    spark.catalog.dropTempView(view)


def _month_bounds_ms(year: int, month: int) -> tuple[int, int]:
    start = datetime.datetime(year, month, 1, tzinfo=datetime.timezone.utc)
    end = datetime.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=datetime.timezone.utc)
    return int(start.timestamp()) * 1000, int(end.timestamp()) * 1000


def rebuild_songplays_month(
    spark: SparkSession, events: DataFrame, songs: DataFrame, songplays_path: str, year: int, month: int
) -> None:
    """Recompute one (year, month) of the stored songplays table and replace only that partition.

    The log is filtered on ts before anything else, so the scan reads only row
    groups that can hold the month. New ids start above the table's current largest
    id, so songplay_id stays unique across the table. If the log holds no plays of the
    month, its partition is left empty.
    """
    lo, hi = _month_bounds_ms(year, month)
    # A whole second may straddle the bound by up to 999 ms; the exact month test follows.
    window = events.where((F.col("ts") > lo - 1000) & (F.col("ts") < hi + 1000))
    fact = songplays_fact(song_plays(window), songs).where((F.col("year") == year) & (F.col("month") == month))
    current = read_table(spark, songplays_path, SONGPLAYS_SCHEMA).agg(F.max("songplay_id")).first()[0]
    offset = (current if current is not None else -1) + 1
    renumbered = fact.withColumn("songplay_id", F.col("songplay_id") + F.lit(offset))
    if fact.isEmpty():  # a dynamic overwrite would leave the old rows
        rows = spark.createDataFrame([], SONGPLAYS_SCHEMA).drop(*SONGPLAYS_PARTITIONS)
        rows.write.mode("overwrite").parquet(table_path(songplays_path, f"year={year}/month={month}"))
    else:
        write_table(renumbered, songplays_path, SONGPLAYS_PARTITIONS, overwrite_partitions="dynamic")


def compact_table(spark: SparkSession, root: str, name: str, schema, partition_by: list[str], target_file_bytes: int = 128 << 20) -> None:
    """Rewrite a partitioned table into one file per partition (more only past ``target_file_bytes``).

    Rows are hash-partitioned by the partition columns so that each directory is
    written by one task; a row cap per file, estimated from the table's bytes per
    row, splits directories that would exceed the target size. Readers find the old
    table until the new one is complete (see :mod:`encore.sources.versions`).
    """
    path = live_path(spark, root, name)
    table = read_table(spark, path, schema, partition_by)
    folder = local_folder(spark, path)
    size, rows = measure_folders(spark, folder, partition_by) if folder else (_table_size(spark, path), table.count())
    per_file = max(1, int(target_file_bytes / max(1.0, size / max(1, rows))))
    replace_tables(spark, root, {name: lambda new: write_table(table, new, partition_by, one_task_per_directory=True, rows_per_file=per_file)})


def _table_size(spark: SparkSession, path: str) -> int:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def compact_songs_table(spark: SparkSession, root: str) -> None:
    """Compact the songs table stored under ``root``, keeping its partitioning by year and artist_id."""
    compact_table(spark, root, SONGS, SONGS_SCHEMA, SONGS_PARTITIONS)


def read_compacted_songs(spark: SparkSession, root: str, most_folders: int = 10_000) -> DataFrame:
    """The songs stored under ``root``. With up to ``most_folders`` folders the result names its files.

    Spark then reads them itself; the driver has to hold every file for that, so tasks list larger tables.
    """
    folder = local_folder(spark, live_path(spark, root, SONGS))
    many = folder and has_more_folders(folder, len(SONGS_PARTITIONS), most_folders)
    return read_live(spark, root, SONGS, SONGS_SCHEMA, SONGS_PARTITIONS if many else None)

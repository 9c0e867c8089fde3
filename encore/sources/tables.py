"""Parquet inputs and stored tables.

Tables are path-based Parquet directories, optionally partitioned with Hive-style
column=value directories. Writers balance output files by the partition columns
with the adaptive ``rebalance`` hint, so a large month is split across tasks while
small directories still get one file each. Readers always apply the declared
schema, so partition columns keep their types and column order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import EVENT_LOG_SCHEMA, SONG_RECORD_SCHEMA
from encore.sources.folders import local_folder, read_folders, write_folders


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet with a declared schema (no footer-merging or type guessing)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_song_records(spark: SparkSession, path: str) -> DataFrame:
    """The parsed song catalogue, one row per delivered song record."""
    return read_parquet(spark, path, SONG_RECORD_SCHEMA)


def load_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The parsed event log, one row per delivered event with its log_date."""
    return read_parquet(spark, path, EVENT_LOG_SCHEMA)


def table_path(root: str, name: str) -> str:
    """Location of a named table under an output root; works with or without a trailing slash."""
    return root.rstrip("/") + "/" + name


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir, used for stored scratch tables.

    A session that names none gets one in its warehouse, which all executors share too.
    """
    context = spark.sparkContext
    directory = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder, for one run's stored tables."""
    return f"{shared_dir(spark)}/encore-{label}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    sort_within: list[str] | None = None,
    overwrite_partitions: str = "static",
    one_task_per_directory: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Store a DataFrame as Parquet at ``path``.

    ``mode='overwrite'`` with ``overwrite_partitions='static'`` replaces the whole
    table whatever the session's setting; ``'dynamic'`` replaces only the partitions
    the DataFrame holds rows for. With partition columns, rows are rebalanced by
    those columns so each directory is written by as few tasks as its size allows
    (AQE splits skewed ones and merges small ones). When ``sort_within`` is given,
    the caller has already arranged the partitions; the sort keys must start with
    the partition columns so the writer adds no sort of its own.

    ``one_task_per_directory`` suits tables with many small directories (such as
    songs by year and artist): rows are hash-partitioned by the partition columns
    into the session's shuffle-partition count, so each directory gets exactly one
    file and the directories are written in parallel. (The adaptive rebalance would
    merge such a small table into one task that creates every directory in turn.)
    A directory gets more files only if it holds more than ``rows_per_file`` rows.
    """
    if partition_by and one_task_per_directory and mode == "overwrite" and overwrite_partitions == "static":
        if folder := local_folder(df.sparkSession, path):
            return write_folders(df, path, folder, partition_by, rows_per_file)
    writer_df = df
    if sort_within:
        writer_df = df.sortWithinPartitions(*sort_within)
    elif partition_by and one_task_per_directory:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer_df = df.repartition(n, *partition_by)
    elif partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", overwrite_partitions)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, many_folders: list[str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema, restoring the declared column order.

    Partition discovery would move partition columns last and re-guess their types
    ('007' as 7); the declared schema keeps them as written. A table with no rows
    has no data files and reads back as an empty DataFrame. ``many_folders`` names the
    partition columns of a table with more folders than the driver should hold.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if many_folders and (folder := local_folder(spark, path)):
        return read_folders(spark, folder, schema, many_folders)
    has_data = _has_data_files(fs, hadoop_path)
    if not has_data:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that name the folders of a stored table, outermost first."""
    fs, folder = file_system(spark, path)
    names = []
    while inner := [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]:
        folder = inner[0]
        names.append(folder.getName().split("=")[0])
    return names


def _has_data_files(fs, path) -> bool:
    iterator = fs.listFiles(path, True)
    while iterator.hasNext():
        name = iterator.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def count_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row (table_name, row_count) for a stored table, computed lazily by Spark."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.col("row_count").cast("long")
    )


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    An eager checkpoint counts the rows and then writes them; persisting in between
    lets the write reuse the counted partitions instead of recomputing the plan.
    The result reads from the checkpoint files, so its lineage is cut and a lost
    executor recomputes nothing before it.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint()
    cached.unpersist()
    return stored

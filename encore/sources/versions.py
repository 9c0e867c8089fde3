"""Changes to several stored tables at once that readers see whole or not at all.

Each table under a root has two places: the folder of its name, and one beside it. A change
writes the new tables whole to the places not in use, and then creates one small mark whose
name says which place of every table is live. Creating it is a single rename, so a stop at
any point leaves all tables as before or all changed. The old places are emptied afterwards;
a stop before that is made good by the next change, or by :func:`empty_unused`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sources.tables import read_table, table_path

MARKS = "_live"
BESIDE = ".beside"


def _marks(spark: SparkSession, root: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, MARKS))
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _live(spark: SparkSession, root: str) -> tuple[int, set[str]]:
    """The number of the last change, and the tables whose live place is the one beside."""
    fs, folder = _marks(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [name.split("+") for name in names if name[0].isdigit()]
    number, *beside = max(done, key=lambda parts: int(parts[0]), default=["0"])
    return int(number), set(beside)


def live_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the current version of a table lies; the folder of its name until a change has moved it."""
    return table_path(root, name + BESIDE * (name in _live(spark, root)[1]))


def read_live(spark: SparkSession, root: str, name: str, schema: T.StructType, many_folders: list[str] | None = None) -> DataFrame:
    """The current version of a table, with its declared schema."""
    return read_table(spark, live_path(spark, root, name), schema, many_folders)


def _empty(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], "nothing int").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def empty_unused(spark: SparkSession, root: str, names: list[str]) -> None:
    """Replace what lies in the unused places of these tables by an empty table."""
    beside = _live(spark, root)[1]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name + BESIDE * (name not in beside)))
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            _empty(spark, path.toString())


def replace_tables(spark: SparkSession, root: str, writers: dict[str, Callable[[str], None]]) -> None:
    """Replace the named tables together. Each writer stores its whole new table at the path it is given.

    Writers may read the current versions. One change at a time: two at once would use the same places.
    """
    number, beside = _live(spark, root)
    for name, write in writers.items():
        write(table_path(root, name + BESIDE * (name not in beside)))
    fs, folder = _marks(spark, root)
    fs.mkdirs(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    staged = path(folder, f"_{uuid.uuid4().hex}")
    fs.create(staged, False).close()
    if not fs.rename(staged, path(folder, "+".join([str(number + 1), *sorted(beside ^ set(writers))]))):
        raise OSError(f"could not record a change of {', '.join(writers)} under {root}")
    empty_unused(spark, root, list(writers))

"""Exactly-once sinks for ``foreachBatch``: batch-keyed appends and keyed upserts.

A micro-batch may be replayed after a failure, so every sink here is idempotent
per batch: appends land in their own ``batch=`` partitions written with dynamic
partition overwrite (a replay replaces its own earlier attempt), and upserts
combine rows with an order-insensitive rule (the later event wins, or the newer
running total replaces the older) so applying a batch twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import file_system, table_path, write_table

BATCH = "batch"


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append a micro-batch under ``batch=<id>`` sub-partitions; a replayed batch replaces itself."""
    tagged = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    write_table(tagged, path, (partition_by or []) + [BATCH], overwrite_partitions="dynamic")


class KeyedTable:
    """A stored table with one row per key, brought up to date by appending changes.

    Every portion of changes is written whole to a folder of its own, and counts once a small
    mark names it. So a stop at any point leaves the table as it was before or after a portion,
    and a portion costs its own size, not the table's. After ``fold_after`` portions all that is
    stored is folded into one. ``combine`` reduces rows to one per key, in whatever order and
    however often they come. Only one writer at a time may change a table.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame], fold_after: int = 20) -> None:
        self.path, self.combine, self.fold_after = path, combine, fold_after
        self._made: set[str] = set()
        self._folded: list[str] = []

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Add a portion of changes, such as a micro-batch; one that comes again changes nothing."""
        spark, parts = updates.sparkSession, _parts(updates.sparkSession, self.path)
        fold = len(parts) >= self.fold_after
        rows = _rows(spark, self.path, parts).unionByName(updates) if fold else updates
        number = _number(parts[-1]) + 1 if parts else 0
        name = f"{number}{'' if parts and not fold else _WHOLE}+{uuid.uuid4().hex}"
        self.combine(rows).write.parquet(table_path(self.path, f"rows/{name}"))
        fs, mark = file_system(spark, table_path(self.path, f"marks/{name}"))
        fs.create(mark, False).close()
        self._made.add(name)
        if fold:
            # Readers may still use what was just folded. What an earlier run wrote stays for good.
            for old in self._folded:
                for kind in ("marks", "rows"):
                    fs.delete(file_system(spark, table_path(self.path, f"{kind}/{old}"))[1], True)
            self._folded = [part for part in parts if part in self._made]


_WHOLE = "w"


def _number(part: str) -> int:
    return int(part.split("+")[0].rstrip(_WHOLE))


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The portions that make up a keyed table, oldest first: the last whole one and all after it."""
    fs, marks = file_system(spark, table_path(path, "marks"))
    names = sorted((status.getPath().getName() for status in fs.listStatus(marks)), key=_number) if fs.exists(marks) else []
    whole = [at for at, name in enumerate(names) if name.split("+")[0].endswith(_WHOLE)]
    return names[whole[-1] :] if whole else []


def _rows(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*(table_path(path, f"rows/{part}") for part in parts))


def read_keyed(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current rows of a :class:`KeyedTable`, one per key."""
    parts = _parts(spark, path)
    if not parts:
        raise FileNotFoundError(path)
    return combine(_rows(spark, path, parts))


def replace_by_key(keys: list[str], version: str) -> Callable[[DataFrame], DataFrame]:
    """Combine rule: per key keep the row with the greatest ``version`` (a monotone column)."""

    def combine(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        best = F.max(F.struct(F.col(version), *[F.col(c) for c in others if c != version])).alias("_best")
        return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [version] + [c for c in others if c != version]])

    return combine

"""Order-dependent steps over per-key sequences (previous row, next row, running counts) without hot tasks.

A window ``PARTITION BY user ORDER BY ts`` runs each user's whole history in one
task, so a user holding a third of the log would hold a third of the job. Here the
rows are instead range-partitioned and sorted on (key, order): Spark samples the
compound sort key, so a hot key's run is split across as many partitions as its
size needs. Rows are numbered (``monotonically_increasing_id`` encodes the
partition index and the row's place in it) and checkpointed, which fixes the
partitions and cuts the lineage in the shared checkpoint folder.

Within a partition, windows over the partition index see one bounded chunk. What
crosses a partition boundary is carried by a table with one row per partition
(its first and last rows), which is small by construction and is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.sources.tables import materialize

POS = "_pos"
PART = "_part"
_ROW_BITS = 33


def arrange(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on keys then order, number the rows and checkpoint them.

    ``partitions`` should grow with the data (see :func:`partitions_for`); adaptive
    execution can merge small range partitions but never splits large ones. The
    default is the larger of the shuffle-partition setting and the cluster's cores.
    """
    n = partitions or _default_partitions(df)
    sorted_rows = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    numbered = sorted_rows.withColumn(POS, F.monotonically_increasing_id())
    return materialize(numbered.withColumn(PART, F.shiftright(F.col(POS), _ROW_BITS)))


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def one_stretch_per_task(arranged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal arranged rows out for windows over their partition index, each former partition to one task.

    Without this, adaptive execution puts as many of them into one task as fit its target size when
    compressed, and windows hold all rows of a task in memory several times. ``partitions`` is the
    number given to :func:`arrange`.
    """
    return arranged.repartitionByRange(partitions or _default_partitions(arranged), PART)


def number_rows(df: DataFrame, column: str, first: int = 0) -> DataFrame:
    """Put ``column`` in front: first, first + 1, ... without gaps, in no particular order.

    The rows are checkpointed before they are counted, so a lost executor cannot change
    which number a row has. The broadcast table has one row of two numbers per partition.
    """
    placed = materialize(df.withColumn(POS, F.monotonically_increasing_id()))
    placed = placed.withColumn(PART, F.shiftright(F.col(POS), _ROW_BITS))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy(PART).agg(F.count("*").alias("_rows")).select(PART, (before + first).alias("_first"))
    number = F.col("_first") + F.col(POS) - F.shiftleft(F.col(PART), _ROW_BITS)
    return placed.join(F.broadcast(starts), PART).select(number.alias(column), *df.columns)


def partitions_for(spark, paths: list[str], bytes_per_partition: int = 16 << 20) -> int:
    """A range-partition count for data read from ``paths``: one per ``bytes_per_partition`` of
    stored input (one file-system summary call per path), never below the shuffle setting.

    A log compresses well in Parquet: 16 MB can hold almost a million events."""
    total = 0
    for path in paths:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        total += int(fs.getContentSummary(hadoop_path).getLength())
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-total // bytes_per_partition))


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def with_neighbour(arranged: DataFrame, keys: list[str], columns: list[str], direction: str = "previous") -> DataFrame:
    """Add ``previous_<c>`` (or ``next_<c>``) for each column: the value on the neighbouring row
    of the same key in sequence order, NULL at the start (or end) of the key's sequence."""
    prefix = "previous_" if direction == "previous" else "next_"
    shift = F.lag if direction == "previous" else F.lead
    carried = keys + columns
    local_w = Window.partitionBy(PART).orderBy(POS)
    local = arranged.select(
        "*",
        shift(F.struct(*[F.col(c) for c in carried]), 1).over(local_w).alias("_local"),
    )
    # The edge row of each partition, handed to the neighbouring non-empty partition.
    edge_row = F.max_by if direction == "previous" else F.min_by
    edges = arranged.groupBy(PART).agg(edge_row(F.struct(*[F.col(c) for c in carried]), F.col(POS)).alias("_edge"))
    edge_w = Window.orderBy(PART)
    handed = edges.select(PART, shift("_edge", 1).over(edge_w).alias("_handed"))
    joined = local.join(F.broadcast(handed), PART, "left")
    neighbour = F.coalesce(F.col("_local"), F.col("_handed"))
    same_key = _same([neighbour[k] for k in keys], [F.col(k) for k in keys])
    return joined.select(
        *arranged.columns,
        *[F.when(neighbour.isNotNull() & same_key, neighbour[c]).alias(prefix + c) for c in columns],
    )


def running_count(arranged: DataFrame, keys: list[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true from the start of the key's sequence to this row.

    Inside a partition this is a running sum over (partition, key). Only the first
    key of a partition can have started in earlier partitions; its carried count
    comes from the per-partition table of (first key, last key, flags of the last
    key), cumulated per last key over the partitions.
    """
    key_struct = F.struct(*[F.col(k) for k in keys])
    ones = F.col(flag).cast("long")
    local_w = Window.partitionBy(PART, *keys).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = arranged.withColumn("_local_count", F.sum(ones).over(local_w))
    per_part = arranged.groupBy(PART).agg(
        F.min_by(key_struct, F.col(POS)).alias("_first_key"),
        F.max_by(key_struct, F.col(POS)).alias("_last_key"),
    )
    last_key_flags = (
        arranged.withColumn("_key", key_struct)
        .join(F.broadcast(per_part.select(PART, "_last_key")), PART)
        .where(F.col("_key").eqNullSafe(F.col("_last_key")))
        .groupBy(PART)
        .agg(F.sum(ones).alias("_last_flags"))
    )
    table = per_part.join(last_key_flags, PART, "left").fillna(0, ["_last_flags"])
    cumulated = table.withColumn(
        "_cum",
        F.sum("_last_flags").over(Window.partitionBy("_last_key").orderBy(PART).rowsBetween(Window.unboundedPreceding, 0)),
    )
    ordered = Window.orderBy(PART)
    carries = cumulated.select(
        PART,
        "_first_key",
        F.when(F.lag("_last_key", 1).over(ordered).eqNullSafe(F.col("_first_key")), F.lag("_cum", 1).over(ordered))
        .otherwise(F.lit(0))
        .alias("_carry"),
    )
    joined = local.join(F.broadcast(carries), PART, "left")
    carry = F.when(key_struct.eqNullSafe(F.col("_first_key")), F.col("_carry")).otherwise(F.lit(0))
    return joined.select(*arranged.columns, (F.col("_local_count") + carry).alias(out))

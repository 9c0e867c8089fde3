"""Tables with very many small partition folders, such as songs by year and artist.

Hadoop starts a process for every file and folder that it makes on a local or mounted disk,
to set its permissions. That takes far longer than writing the few rows of a small folder, so
tasks write the files of such tables through Arrow there. Other file systems have no such
processes, and Spark's own writer serves them.

Spark's reader keeps every file of a table in the driver's memory. :func:`read_folders` leaves
the names of the folders to the tasks.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters that a folder's name holds as %XX, so that readers of partitioned tables restore them.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system takes it, or None if it lies on another file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def has_more_folders(folder: str, levels: int, most: int) -> bool:
    """Whether a table with so many ``levels`` of partition folders has more than ``most`` innermost ones."""

    def innermost(place: str, below: int) -> Iterator[str]:
        for entry in os.scandir(place):
            if "=" in entry.name and entry.is_dir():
                yield from innermost(entry.path, below - 1) if below > 1 else (entry.path,)

    return next(islice(innermost(folder, levels), most, None), None) is not None


def write_folders(df: DataFrame, path: str, folder: str, partition_by: list[str], rows_per_file: int | None = None) -> None:
    """Replace the table at ``path``, whose place on disk is ``folder``, with one file per partition folder.

    A folder has more files only if it holds more than ``rows_per_file`` rows. A file appears under
    its name when it is complete, and a task that runs again replaces the files of the first run.
    """
    spark = df.sparkSession
    texts = [f.name for f in df.schema.fields if f.name in partition_by and isinstance(f.dataType, T.StringType)]
    rows = df.withColumns({name: F.nullif(name, F.lit("")) for name in texts})
    columns = [name for name in df.columns if name not in partition_by]
    spark.createDataFrame([], df.schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, current, writer = fs.LocalFileSystem(), None, None
        place, staged, files, room = "", "", 0, 0

        def folder_name(column: str, value) -> str:
            text = "__HIVE_DEFAULT_PARTITION__" if value is None else _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", str(value))
            return f"{column}={text}"

        def finish() -> None:
            writer.close()
            disk.move(staged, f"{place}/part-{files:05d}.snappy.parquet")

        for batch in batches:
            keys, values = zip(*(batch.column(name).to_pylist() for name in partition_by)), batch.select(columns)
            start = 0
            for key, run in groupby(keys):
                stop = start + sum(1 for _ in run)
                if key != current:
                    if writer is not None:
                        finish()
                    current, writer, files = key, None, 0
                    place = "/".join([folder, *map(folder_name, partition_by, key)])
                    disk.create_dir(place)
                while start < stop:
                    if writer is not None and not room:
                        finish()
                        writer, files = None, files + 1
                    if writer is None:
                        staged, room = f"{place}/_{uuid.uuid4().hex}", rows_per_file or sys.maxsize
                        writer = pq.ParquetWriter(staged, values.schema, filesystem=disk, store_schema=False)
                    part = values.slice(start, min(room, stop - start))
                    writer.write_batch(part)
                    start, room = start + part.num_rows, room - part.num_rows
        if writer is not None:
            finish()
        yield from ()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    arranged = rows.repartition(tasks, *partition_by).sortWithinPartitions(*partition_by)
    arranged.mapInArrow(store, "nothing int").write.format("noop").mode("overwrite").save()


def _places(spark: SparkSession, folder: str, partition_by: list[str], names_per_batch: int = 10_000) -> DataFrame:
    """The innermost partition folders of a table on disk, listed by tasks and dealt out to them: (place)."""

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outer in batch.column(0).to_pylist():
                names = [f"{outer}/{entry.name}" for entry in os.scandir(f"{folder}/{outer}") if "=" in entry.name and entry.is_dir()]
                for start in range(0, len(names), names_per_batch):
                    yield pa.RecordBatch.from_pydict({"place": names[start : start + names_per_batch]})

    outermost = [(entry.name,) for entry in os.scandir(folder) if "=" in entry.name and entry.is_dir()]
    places = spark.createDataFrame(outermost, "place string")
    for _ in partition_by[1:]:
        places = places.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(inner, "place string")
    return places.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def read_folders(spark: SparkSession, folder: str, schema: T.StructType, partition_by: list[str], rows_per_batch: int = 10_000) -> DataFrame:
    """The rows of a table with partition folders on disk, listed and read by tasks."""
    arrow = to_arrow_schema(schema)
    columns = [name for name in schema.fieldNames() if name not in partition_by]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held = [], 0
        for batch in batches:
            for place in batch.column(0).to_pylist():
                texts = [part.split("=", 1)[1] for part in place.split("/")]
                values = dict(zip(partition_by, (None if text == "__HIVE_DEFAULT_PARTITION__" else unquote(text) for text in texts)))
                for name in sorted(os.listdir(f"{folder}/{place}")):
                    if name[0] in "_.":
                        continue
                    with pq.ParquetFile(f"{folder}/{place}/{name}") as file:
                        for part in file.iter_batches(rows_per_batch, columns=columns, use_threads=False):
                            found = {c: part.column(c) for c in columns}
                            found |= {c: pa.array([value] * part.num_rows, pa.string()) for c, value in values.items()}
                            tables.append(pa.table({c: found[c].cast(arrow.field(c).type) for c in arrow.names}))
                            held += part.num_rows
                            if held >= rows_per_batch:
                                yield from pa.concat_tables(tables).combine_chunks().to_batches()
                                tables, held = [], 0
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return _places(spark, folder, partition_by, rows_per_batch).mapInArrow(rows, schema)


def measure_folders(spark: SparkSession, folder: str, partition_by: list[str]) -> tuple[int, int]:
    """The bytes and rows of a table with partition folders on disk, from what its files say of themselves."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = rows = 0
        for batch in batches:
            for place in batch.column(0).to_pylist():
                for entry in os.scandir(f"{folder}/{place}"):
                    if entry.name[0] not in "_.":
                        size, rows = size + entry.stat().st_size, rows + pq.read_metadata(entry.path).num_rows
        yield pa.RecordBatch.from_pydict({"size": [size], "rows": [rows]})

    total = _places(spark, folder, partition_by).mapInArrow(sizes, "size long, rows long").agg(F.sum("size"), F.sum("rows")).first()
    return total[0] or 0, total[1] or 0

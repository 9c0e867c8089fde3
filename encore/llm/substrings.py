"""Passages that repeat earlier documents, found with a count-min sketch and exact grouping.

Counting every run of 50 words exactly would shuffle the whole corpus several times over.
So each run is first represented by the smallest hash among the half as long runs inside
it. Neighbouring runs mostly share it, equal runs always do, so counting these few hashes
can only overestimate how often a run occurs. A count-min sketch counts them: every task
adds up its own cells, the sums merge by cell, and what comes back is one bit per cell,
"more than one document", whatever the size of the corpus. Only runs whose cells all say
so are then grouped exactly. A sketch too small for its corpus lets more runs through to
the grouping; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import stored, unused_name

ROWS = 2  # of the sketch
#: Fewest and most cells in a row of the sketch. One bit of each cell goes to every task, at most 128 MB in all.
CELLS = 1 << 26, 1 << 29
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_U = np.uint64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=_U)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that powers can be undone


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int) -> np.ndarray:
    """Hashes of ranges of values that depend on the values and their order alone."""
    powers = np.full(len(values), base, _U)
    back = np.full(len(values) + 1, pow(base, -1, 1 << 64), _U)
    powers[:1] = back[0] = 1
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * np.cumprod(powers), out=sums[1:])
    return _mix((sums[stops] - sums[starts]) * np.cumprod(back)[starts])


def word_hashes(text: str, lane: int = 0) -> np.ndarray:
    """A hash of every word of a text, words being split at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    return _range_hashes(_BYTE_VALUES[lane][data], edges[::2], edges[1::2], _BASES[lane])


def run_hashes(words: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _range_hashes(words, starts, starts + length, _BASES[lane])


def representatives(words: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` words the smallest hash of the half as long runs inside it."""
    half = run_hashes(words, length // 2)
    width = length - length // 2 + 1
    if len(half) < width:
        return np.zeros(0, _U)
    return np.lib.stride_tricks.sliding_window_view(half, width).min(1) if width < 3 else _sliding_min(half, width)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by windows of doubling size."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each hash in each row of the sketch, numbered through all rows."""
    return np.stack([(_mix(hashes + _U(row + 1)) % _U(cells)).astype(np.int64) + row * cells for row in range(ROWS)])


def sketch_cells(n_bytes: int) -> int:
    """Cells in a row of the sketch for so many bytes of text: eight for each hash to expect, as far as ``CELLS`` allows."""
    hashes = n_bytes // 80  # one for every 13 words or so
    return min(max(CELLS[0], 1 << (8 * hashes).bit_length()), CELLS[1])


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, cells: int | None = None) -> DataFrame:
    """Runs of ``length`` words that also start in a document with a smaller key.

    One row per document that has any: (document, key, starts), where ``document`` is a hash of
    key and text and ``starts`` the word positions from 0. Rows with a NULL key take no
    part. The sketch has ``cells`` cells in each of its rows, by default as many as the
    texts need; one bit of each is sent to all tasks.
    """
    slim = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.xxhash64(key, text).alias("document"), F.col(key).alias("key"), F.col(text).alias("text"))
    cells = cells or sketch_cells(slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def occupy(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for one in batch.column("text"):
                found = np.unique(representatives(word_hashes(one.as_py()), length))
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(_cells(found, cells).ravel())], ["cell"])

    counts = slim.select("text").mapInArrow(occupy, "cell long").groupBy("cell").count().where("count > 1")
    cell = F.col("cell") + 1  # Spark's bitmaps count from 1
    bits = counts.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    sketch = np.zeros((ROWS * cells // 32_768 + 1) * 4096, np.uint8)
    for row in bits.toLocalIterator():  # at most one row for each 32,768 cells
        sketch[(row.block - 1) * 4096 : row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def emit(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for document, key_, one in zip(*batch.columns):
                value = one.as_py()
                words = word_hashes(value)
                at = _cells(representatives(words, length), cells)
                often = np.flatnonzero(((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(0))
                if len(often):
                    first, second = run_hashes(words, length), run_hashes(word_hashes(value, 1), length, 1)
                    columns = [pa.repeat(document, len(often)), pa.repeat(key_, len(often)), pa.array(often.astype(np.int32))]
                    columns += [pa.array(first[often].view(np.int64)), pa.array((second[often] >> _U(32)).astype(np.uint32).view(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([*slim.schema.fields[:2], *(T.StructField(n, t) for n, t in (("start", T.IntegerType()), ("h1", T.LongType()), ("h2", T.IntegerType())))])
    runs = stored(slim.mapInArrow(emit, schema), "runs")
    first = runs.groupBy("h1", "h2").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    later = runs.join(first.hint("merge"), ["h1", "h2"]).where("key > first")
    return later.groupBy("document", "key").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def remove_repeats(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", length: int = 50, **sketch) -> DataFrame:
    """The columns ``keep`` of every row, its ``n_words``, ``n_removed`` and the ``kept`` text.

    Every word inside a repeated run is removed, judged on the documents as they came; the
    words kept are joined by single spaces. A NULL text has no words. A result whose name a
    column in ``keep`` has already gets underscores.
    """
    found = stored(repeated_runs(docs, key, text, length, **sketch), "repeats")
    slim = docs.select(F.struct(*keep).alias("row"), F.xxhash64(key, text).alias("document"), F.col(key).alias("key"), F.col(text).alias("text"))
    joined = slim.join(found, ["document", "key"], "left").select("row", "text", "starts")
    schema = T.StructType([*joined.schema.fields[:-2], *(T.StructField(n, t) for n, t in (("n_words", T.LongType()), ("n_removed", T.LongType()), ("kept", T.StringType())))])

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for one, starts in zip(*batch.columns[-2:]):
                words = (one.as_py() or "").encode("utf-8", "replace").split()
                kept = words
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    begun = starts.values.to_numpy()
                    np.add.at(edges, begun, 1)
                    np.add.at(edges, begun + length, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], schema.names)

    results = [F.col(name).alias(unused_name(docs.select(*keep), name)) for name in schema.names[1:]]
    return joined.mapInArrow(cut, schema).select("row.*", *results)

"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by rounds of assigning every part to its nearest entry and moving
each entry to the mean of its parts, all in whole numbers, so that any cluster gets the same
codes. Vectors are packed once into chunks. In a chunk, the values at each part position are
sorted along a Hilbert curve, so that neighbours lie in the same small block, and every
block keeps its bounding box and its sum. In a round, the distances between box and entries
leave each block a short list of entries that can be nearest. A block with one such entry
joins it by its sum alone; only in the others are values compared, with the listed entries.

Vectors never move between machines: a round shuffles one row per task and codebook number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import stored

SCALE = 4096  # steps between 0 and 1
LARGEST = 1 << 26  # whole numbers beyond this are cut to it, which keeps all sums exact
BLOCK = 32  # values of a block
CHUNK_NUMBERS = 1 << 21  # components of a chunk of vectors


def is_whole(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, fits), F.lit(False))


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points (rows) with coordinates from 0 to 2**bits - 1."""
    axes = points.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:  # turn each smaller cube the way the curve enters it
        for axis in axes:
            upper, swap = (axis & level) > 0, (axes[0] ^ axis) & (level - 1)
            axis ^= np.where(upper, 0, swap)
            axes[0] ^= np.where(upper, level - 1, swap)
    np.bitwise_xor.accumulate(axes, 0, out=axes)
    flips = np.zeros_like(axes[0])
    for level in levels:
        flips ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flips
    places = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Components as whole numbers, short vectors filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    numbers = np.zeros((len(vectors), width), np.int32)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers[np.arange(width) < lengths[:, None]] = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST)
    return numbers


def _pack(numbers: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """Blocks of vectors: for each part position the sorted values, their rows, boxes and sums."""
    values = numbers.reshape(len(numbers), parts, -1).swapaxes(0, 1)
    axes = min(values.shape[2], 60)
    bits = 60 // axes if axes > 6 else 10
    low, high = values.min(1, keepdims=True), values.max(1, keepdims=True)
    cells = ((values - low.astype(np.int64)) * ((1 << bits) - 1) // np.maximum(high - low.astype(np.int64), 1))[:, :, :axes]
    order = np.stack([np.argsort(hilbert_places(part, bits), kind="stable") for part in cells])
    values = np.take_along_axis(values, order[:, :, None], 1)
    starts = np.arange(0, len(numbers), BLOCK)
    return {
        "order": order.astype(np.int32),
        "numbers": values,
        "low": np.minimum.reduceat(values, starts, 1),
        "high": np.maximum.reduceat(values, starts, 1),
        "sums": np.add.reduceat(values.astype(np.int64), starts, 1),
    }


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and each codebook entry, whether the entry can be nearest to a point of the box."""
    below, above = low[:, None].astype(np.int64) - entries, entries - high[:, None].astype(np.int64)
    least = _squares(np.maximum(np.maximum(below, above), 0))
    most = _squares(np.maximum(np.abs(below), np.abs(above)))
    return least <= most.min(1, keepdims=True)


def _nearest(numbers: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of each value, the first of equals, and its squared distance."""
    block = np.arange(len(numbers)) // BLOCK
    nearest, distance = np.zeros(len(numbers), np.int64), np.full(len(numbers), np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(listed[block, number])
        found = _squares(numbers[rows] - entry)
        closer = found < distance[rows]
        nearest[rows[closer]], distance[rows[closer]] = number, found[closer]
    return nearest, distance


def _totals(chunk: dict[str, np.ndarray], codebooks: np.ndarray) -> np.ndarray:
    """Per part position and entry: the number of its values, and their sum."""
    parts, entries, size = codebooks.shape
    totals = np.zeros((parts, entries, 1 + size), np.int64)
    for part, book in enumerate(codebooks):
        numbers = chunk["numbers"][part]
        listed = shortlists(chunk["low"][part], chunk["high"][part], book)
        settled = listed.sum(1) == 1
        counts = np.minimum(BLOCK, len(numbers) - BLOCK * np.arange(len(listed)))
        whole = np.concatenate([counts[:, None], chunk["sums"][part]], 1)[settled]
        np.add.at(totals[part], listed[settled].argmax(1), whole)
        rows = np.flatnonzero(~np.repeat(settled, counts))
        nearest, _ = _nearest(numbers, listed & ~settled[:, None], book)
        np.add.at(totals[part], nearest[rows], np.concatenate([np.ones((len(rows), 1), np.int64), numbers[rows]], 1))
    return totals


def _chunks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    """The packed vectors of stored chunks, with the columns kept for each."""
    kinds = {"order": np.int32, "numbers": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
    for batch in batches:
        for i in range(len(batch)):
            rows = batch.column("rows")[i].values
            yield rows, {
                name: np.frombuffer(batch.column(name)[i].as_py(), kind).reshape(parts, len(rows) if name in ("order", "numbers") else -(-len(rows) // BLOCK), -1)
                for name, kind in kinds.items()
            }


def compress(
    vectors: DataFrame, keep: list[str], vector: str = "embedding", order_by: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors, and the codebooks (part position, entry, component).

    Returns rows of ``row`` (a struct of the columns ``keep``), ``codes`` (one entry number per
    part) and ``error`` (the squared distance to the entries, summed over the parts). Vectors
    that are NULL or hold a NULL, NaN or infinite component are left out.

    The first codebooks are the parts of the vectors with the smallest ``order_by``, NULL
    last; with repeated ids the smaller vector comes first. An entry without parts stays as it
    is; the lower of two equally near entries wins. With fewer vectors than ``entries`` the
    codebooks are shorter, and without any they are empty. Vectors shorter than the longest
    count as filled up with zeros. Components beyond 16,384 count as 16,384.
    """
    whole = vectors.where(is_whole(F.col(vector)))
    longest = whole.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = whole.select(F.col(order_by).alias("id"), F.col(vector).cast("array<double>").alias("v")).orderBy(F.asc_nulls_last("id"), "v").limit(entries)
    seeds = [row.v for row in first.collect()]
    codebooks = _whole_numbers(pa.array(seeds, pa.list_(pa.float64())), width).astype(np.int64)
    codebooks = codebooks.reshape(len(seeds), parts, width // parts).swapaxes(0, 1)

    slim = whole.select(F.struct(*keep).alias("row"), F.col(vector).alias("v"))

    def pack(batches):
        size = max(BLOCK, CHUNK_NUMBERS // width)
        for batch in (whole.slice(start, size) for whole in batches for start in range(0, len(whole), size)):
            packed = _pack(_whole_numbers(batch.column("v"), width), parts)
            rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), pa.concat_arrays([batch.column("row")]))
            yield pa.RecordBatch.from_arrays([rows, *(pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in packed.values())], ["rows", *packed])

    binary = [T.StructField(name, T.BinaryType()) for name in ("order", "numbers", "low", "high", "sums")]
    chunks = stored(slim.mapInArrow(pack, T.StructType([T.StructField("rows", T.ArrayType(slim.schema["row"].dataType)), *binary])), "vectors")

    for _ in range(rounds if seeds else 0):
        def total(batches, books=codebooks):
            totals = sum((_totals(chunk, books) for _, chunk in _chunks(batches, parts)), np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64))
            found = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(totals[found])], ["part", "entry", "place", "total"])

        summed = chunks.mapInArrow(total, "part long, entry long, place long, total long").groupBy("part", "entry", "place").agg(F.sum("total"))
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for part, entry, place, value in summed.collect():  # as many rows as the codebooks have numbers
            totals[part, entry, place] = value
        counts = totals[:, :, :1]
        codebooks = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)

    def encode(batches, books=codebooks):
        for rows, chunk in _chunks(batches, parts):
            codes, errors = np.zeros((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
            for part, book in enumerate(books):
                listed = shortlists(chunk["low"][part], chunk["high"][part], book)
                place = chunk["order"][part, :, 0]
                codes[place, part], distance = _nearest(chunk["numbers"][part], listed, book)
                errors[place] += distance
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(errors)], ["row", "codes", "error"])

    fields = [slim.schema["row"], T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]
    return chunks.mapInArrow(encode, T.StructType(fields)), codebooks

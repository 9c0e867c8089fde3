"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints at most 2r bits apart have a point in the middle that is
at most r bits from both. If every fingerprint emits all its variants within r
bits, near fingerprints meet on such a point, and a shuffle on the variants finds
them all. Members of one meeting point are never more than 2r bits apart, so each
is linked to the smallest member only: a group of n near copies gives n links and
not n * n.

A ball of radius 2 has 2,081 variants. So that only fingerprints with a chance of
a partner pay for them, the same idea first runs on fewer bits: of three thirds of
the bits, the two with the fewest differences differ in at most 2r * 2/3 bits, so
near fingerprints also meet on such a part, within half of that. Fingerprints that
meet nobody on any part have no partner and emit no full ball. Nothing is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import hashable, result_names, spread, stored, unused_name
from encore.llm.components import smallest_reachable

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text over its word shingles, as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space and repeated shingles
    count as often as they occur. A text with fewer words than a shingle is one
    shingle; a text without words, or NULL, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(digests), 8192):
        ones += np.unpackbits(digests[part : part + 8192], axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = 4) -> DataFrame:
    """The columns ``keep`` of every row, and the ``fingerprint`` (long) of its text.

    Where ``keep`` has a column of that name, the result's gets underscores.
    """
    [result] = result_names(docs, keep, "fingerprint")
    slim = docs.select(*keep, F.col(text).alias(result))

    def compute(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.int64())], batch.schema.names)

    return slim.mapInArrow(compute, T.StructType([*slim.schema.fields[:-1], T.StructField(result, T.LongType())]))


def _masks(bits: list[int], flips: int) -> Column:
    """An array of longs: every choice of at most ``flips`` of the given bits, set."""
    values = [sum(1 << b for b in chosen) for k in range(flips + 1) for chosen in combinations(bits, k)]
    return F.split(F.lit(",".join(str(_signed(v)) for v in values)), ",").cast("array<bigint>")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of one another.

    ``prints`` holds distinct values of ``fingerprint``. Not every near pair gets a
    link of its own, but both are linked to the smallest value at their meeting point.
    ``max_bits`` must be even: then all members of a meeting point are near each other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    thirds = [list(range(0, 22)), list(range(22, 43)), list(range(43, 64))]
    parts = []
    for number, (one, two) in enumerate(combinations(thirds, 2)):
        mask = _signed(sum(1 << b for b in one + two))
        flips = _masks(one + two, -(-(2 * max_bits // 3) // 2))
        parts.append(F.struct(F.lit(number).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"), flips.alias("flips")))
    on_parts = (
        spread(prints).select("fingerprint", F.explode(F.array(*parts)).alias("p"))
        .select("fingerprint", "p.part", "p.bits", F.explode("p.flips").alias("flip"))
        .select("fingerprint", "part", F.col("bits").bitwiseXOR(F.col("flip")).alias("point"))
    )
    # Spark sizes both joins by the tables before they grow, so they name their kind.
    shared = on_parts.groupBy("part", "point").count().where("count > 1").drop("count").hint("merge")
    candidates = stored(on_parts.join(shared, ["part", "point"], "left_semi").select("fingerprint").distinct(), "simhash")

    balls = spread(candidates).select("fingerprint", F.explode(_masks(list(range(64)), max_bits // 2)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    # Close fingerprints share many points; of those where the same ones meet, one is enough.
    members = F.struct(F.min("fingerprint").alias("b"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("fingerprint")).alias("all"))
    meetings = balls.groupBy("point").agg(members.alias("members")).where("members.n > 1")
    meetings = meetings.groupBy("members").agg(F.min("point").alias("point")).select("point", "members.b").hint("merge")
    return (
        balls.join(meetings, "point")
        .select(F.col("fingerprint").alias("a"), "b")
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .distinct()
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    Documents belong together if a chain of fingerprints, each within ``max_bits`` of
    the next, connects them; ``component_id`` is the smallest key among them (NULL if
    all keys are NULL). Repeated rows and keys each keep their row. Texts without
    words share fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, [key], text, shingle_words).withColumnRenamed(key, "key"), "simhash")
    links = near_links(prints.select("fingerprint").distinct(), max_bits)
    roots = smallest_reachable(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = stored(
        prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "simhash"
    )
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(smallest, "root").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest key stays.

    Keys that are NULL come last. If several rows share the smallest key, one of them
    stays, chosen by a hash of its columns, so that reruns agree.
    """
    row = unused_name(docs, "row_hash")
    hashed = docs.withColumn(row, F.xxhash64(*hashable(docs)))
    slim = hashed.select(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col(row).alias("row")).alias("order"), F.col(text).alias("text"))
    groups = near_duplicates(slim, "order", "text", shingle_words, max_bits)
    first = groups.select(F.col("component_id.row").alias(row)).distinct()
    return hashed.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)

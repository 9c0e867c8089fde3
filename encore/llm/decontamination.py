"""Benchmark leaks in training texts, found by winnowing.

Of the hashes of all short word runs (grams) in a text, winnowing keeps the smallest in
every sliding window. Two texts that share a passage of at least one window and gram keep
the same hash somewhere in it, so joining the few hashes kept finds every document that
can share a passage with the benchmark. Only these documents are then compared exactly:
a hit extends over every benchmark passage that occurs around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import covered, let, stored

GRAM = 5  # words
_BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # ASCII that is neither a digit nor a lower-case letter
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, lowered: Callable[[Column], Column] = lambda t: F.translate(t, _UPPER, _UPPER.lower())) -> Column:
    """Words of a text: runs of digits, letters and other non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(lowered(F.coalesce(text, F.lit(""))), _BREAKS), "")


def _folded(text: Column) -> Column:
    """All letters in lower case, much faster than A-Z alone, and one form of sigma.

    Which form a capital sigma gets depends on the text around its word.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _runs(items: Column, size: int, each: Callable[[Column], Column]) -> Column:
    """``each`` of all runs of ``size`` neighbours in an array."""
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(1), F.size(items) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: each(F.slice(items, i, size)))


def fingerprints(found: Column, passage: int, short: list[int]) -> Column:
    """Hashes that a text shares with every text that has a passage of it.

    The winnowed grams serve passages of at least ``passage`` words; of each shorter
    length in ``short``, all runs are kept.
    """
    window = passage - GRAM + 1
    kept = lambda hashes: let(_runs(hashes, GRAM, lambda run: F.xxhash64(run)), lambda grams: _runs(grams, window, F.array_min))
    whole = lambda hashes: [_runs(hashes, size, lambda run: F.xxhash64(run, F.lit(size))) for size in short]
    return let(F.transform(found, lambda word: F.xxhash64(word)), lambda hashes: F.array_distinct(F.concat(kept(hashes), *whole(hashes))))


def _items(benchmark: DataFrame, item: str, text: str, passage: int) -> DataFrame:
    """The passages of the benchmark: (item, length, passage), a short item being one."""
    found = benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    run = lambda r: F.array_join(r, " ")
    passages = F.when(F.size("words") >= passage, _runs(F.col("words"), passage, run)).otherwise(F.array(run(F.col("words"))))
    return found.select("item", "words", F.least(F.size("words"), F.lit(passage)).alias("length"), F.explode(passages).alias("passage"))


def text_key(*columns: str | Column) -> Column:
    """What tells documents apart: 96 bits of hashes of their id and text, enough for billions of documents."""
    return F.struct(F.xxhash64(*columns).alias("high"), F.hash(*columns).alias("low"))


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", passage: int = 10) -> DataFrame:
    """One row per document that holds a passage of the benchmark: (document, n_hit, items).

    A passage is ``passage`` consecutive words of an item, or a whole item that has fewer
    (but at least one). ``document`` is the ``text_key`` of key and text, ``n_hit`` counts
    the words inside any occurrence, and ``items`` lists the items found, sorted as
    strings. NULL texts have no words.
    """
    passages = stored(_items(benchmark, item, text, passage), "benchmark")
    short = sorted(row.length for row in passages.where(F.col("length") < passage).select("length").distinct().collect())
    # Both sides are hashed with all letters folded, which can only add candidates to those of the exact comparison.
    sought = F.explode(fingerprints(F.transform("words", _folded), passage, short))
    sought = stored(passages.select(sought.alias("hash")).distinct(), "benchmark")
    seen = F.explode(fingerprints(words(F.col(text), _folded), passage, short))
    hashed = docs.select(text_key(key, text).alias("document"), seen.alias("hash"))
    candidates = stored(hashed.join(sought, "hash", "left_semi").select("document").distinct(), "benchmark")

    found = docs.select(text_key(key, text).alias("document"), F.col(text).alias("text")).join(candidates, "document", "left_semi")
    found = found.select("document", words(F.col("text")).alias("words"))
    runs = [
        F.transform(_runs(F.col("words"), size, lambda r: F.array_join(r, " ")), lambda p, i: F.struct(i.alias("start"), F.lit(size).alias("length"), p.alias("passage")))
        for size in [*short, passage]
    ]
    hits = found.select("document", F.explode(F.concat(*runs)).alias("run")).select("document", "run.*")
    hits = hits.join(passages.select("passage", F.col("item").cast("string").alias("item")).distinct(), "passage")
    return hits.groupBy("document").agg(
        covered(F.collect_set(F.struct("start", "length"))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    found = leaks(docs, benchmark, key, text, **options).select("document")
    return docs.join(found, text_key(docs[key], docs[text]) == found["document"], "left_anti")

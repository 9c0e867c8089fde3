"""Mixing sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled order, again from the start when it has
reached the end. A document's virtual finish time is the size that its source has played
by its end, divided by the source's target. All sources share one clock: sorting all
documents by finish time interleaves the sources in proportion to their targets, and
cutting the sorted mix where the total reaches the budget leaves each source at its target.
Half of a document is taken off its finish time, so one that lies across the cut is in if
most of it is, and a source misses its target by half a document at most.

Running sizes are exact without putting a source into one task: the shuffle order is cut
into many slices, sizes are summed per slice, and only documents of one slice are ordered
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import hashable, stored, word_count


def targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to a table with one row per source: (key, source_size).

    Sources in the order of their keys take the weights in turn and share the size of
    everything in proportion. No target exceeds ``max_repeats`` times its source; what is
    cut off goes to the others by weight, until none is above.
    """
    in_order = Window.orderBy(F.col("key") == "", "key")
    by_room = Window.orderBy("room", "key")
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.array(*map(F.lit, weights))
    # Fill the sources with least room first. Where the rest, shared by weight, fits every
    # source still to come, that share (``level``) is what each unit of weight gets.
    return (
        sizes.withColumn("weight", F.element_at(turn, (F.row_number().over(in_order) - 1) % len(weights) + 1))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.sum("limit").over(by_room) + F.col("limit"))
        .withColumn("level", F.col("rest") / F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select("key", "source_size", F.least("limit", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def allot(docs: DataFrame, size: Column, source: Column, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, slice_rows: int = 2_000) -> DataFrame:
    """What the mix takes of every document: (row, size, source_size, target, finishes).

    ``row`` holds the document's own columns and ``finishes`` the virtual finish times of
    the copies taken, none to ``max_repeats`` of them. The order within a source follows a
    hash of all columns, so reruns agree; rows equal in every column are interchangeable.
    Documents of size zero go with their neighbours in that order. NULL is a source of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), size.alias("size"), F.xxhash64(*hashable(docs)).alias("at"))
    slim = stored(rows.select("key", "size", "at"), "mix")
    plan = stored(targets(slim.groupBy("key").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix")
    slices = max(1, slim.count() // slice_rows)

    part = F.floor((F.col("at") / F.lit(2.0**64) + 0.5) * slices).alias("part")
    sums = slim.groupBy("key", part).agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum").join(plan, "key"), "mix")
    within = Window.partitionBy("key", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def timed(rows: DataFrame) -> DataFrame:
        played = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
        return rows.withColumn("part", part).join(starts, ["key", "part"]).withColumn("played", played).withColumn(
            "finishes", F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.try_divide(k * F.col("source_size") + F.col("played"), "target"))
        )

    last = _last_finish(timed(slim).select("size", F.explode("finishes").alias("finish")).where("finish is not null"), plan, slices)
    return timed(rows).select("row", "size", "source_size", "target", F.filter("finishes", lambda t: t <= last).alias("finishes"))


def _last_finish(copies: DataFrame, plan: DataFrame, slices: int) -> float:
    """The finish time at which the copies, taken in order, have used up the budget."""
    budget = plan.agg(F.sum("source_size")).first()[0] or 0
    copies = copies.withColumn("step", F.floor(F.least("finish", F.lit(2.0)) * slices))
    by_step = copies.groupBy("step").agg(F.sum("size").alias("sum")).withColumn("total", F.sum("sum").over(Window.orderBy("step")))
    full = by_step.where(F.col("total") > budget).select("step", F.col("total") - F.col("sum")).orderBy("step").first()
    if full is None:
        return float("inf")
    total = full[1] + F.sum("size").over(Window.orderBy("finish")) - F.col("size") / 2
    inside = copies.where(F.col("step") == full[0]).withColumn("total", total).where(F.col("total") <= budget)
    last = inside.agg(F.max("finish")).first()[0]
    return last if last is not None else copies.where(F.col("step") < full[0]).agg(F.max("finish")).first()[0] or 0.0


def mix(docs: DataFrame, text: str = "text", source: str = "source", **sharing) -> DataFrame:
    """The mixed corpus in the order of virtual finish times, with the columns of ``docs``.

    Sizes are word counts. A document taken more than once has a row for each time.
    """
    taken = allot(docs, word_count(F.col(text)), F.col(source), **sharing)
    return taken.select("row", F.explode("finishes").alias("finish")).orderBy("finish").select("row.*")

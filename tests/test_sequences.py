"""The sequence operators against a plain-Python walk over the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from encore.operators import sequences


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot key with most rows, several small keys, a NULL key and repeated order values.
    for i in range(600):
        rows.append(("hot", rnd.randint(0, 300), rnd.random() < 0.3))
    for k in range(20):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"k{k:02d}", rnd.randint(0, 50), rnd.random() < 0.5))
    rows += [(None, 1, True), (None, 2, False)]
    return [(k, t, f, i) for i, (k, t, f) in enumerate(rows)]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_neighbours_and_running_counts(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, f boolean, id long")
    arranged = sequences.arrange(df, ["k"], ["t", "id"], partitions)
    prev = {r.id: r.previous_id for r in sequences.with_neighbour(arranged, ["k"], ["id"], "previous").collect()}
    nxt = {r.id: r.next_id for r in sequences.with_neighbour(arranged, ["k"], ["id"], "next").collect()}
    counts = {r.id: r.n for r in sequences.running_count(arranged, ["k"], "f", "n").collect()}
    order = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[3]))
    expected_prev, expected_next, expected_counts = {}, {}, {}
    for i, r in enumerate(order):
        before = order[i - 1] if i > 0 else None
        after = order[i + 1] if i + 1 < len(order) else None
        expected_prev[r[3]] = before[3] if before is not None and before[0] == r[0] else None
        expected_next[r[3]] = after[3] if after is not None and after[0] == r[0] else None
        run = 0 if before is None or before[0] != r[0] else expected_counts[before[3]]
        expected_counts[r[3]] = run + (1 if r[2] else 0)
    assert prev == expected_prev
    assert nxt == expected_next
    assert counts == expected_counts


def test_a_hot_key_is_split_across_partitions(spark):
    """One key holding a third of the rows is spread over several range partitions, not one task."""
    from pyspark.sql import functions as F

    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.col("id").alias("t"),
    )
    arranged = sequences.arrange(df, ["k"], ["t"], 12)
    per_part = {
        r.p: r.c for r in arranged.where("k = 'hot'").groupBy(F.col(sequences.PART).alias("p")).count().withColumnRenamed("count", "c").collect()
    }
    assert len(per_part) >= 3
    assert max(per_part.values()) < n / 3 * 0.6
    counts = sequences.running_count(arranged.withColumn("f", F.lit(True)), ["k"], "f", "n")
    assert counts.where("k = 'hot'").agg(F.max("n")).first()[0] == n // 3


def test_each_task_gets_one_stretch(spark):
    arranged = sequences.arrange(spark.range(2000).selectExpr("id % 7 AS k", "id"), ["k"], ["id"], 12)
    dealt = sequences.one_stretch_per_task(arranged, 12).groupBy(F.spark_partition_id()).agg(F.count_distinct(sequences.PART).alias("stretches"))
    assert [r.stretches for r in dealt.collect()] == [1] * 12

"""Approximate aggregates and sampling for cheap questions over the full log.

These rely on Spark's mergeable sketches: HyperLogLog for distinct counts and
the Greenwald-Khanna quantile summary behind ``percentile_approx``. Each task
builds a small sketch of its rows and only the sketches are shuffled and merged,
so the cost is one scan whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import known_user

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_daily_distinct_users(plays: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per UTC day: exact plays and a HyperLogLog estimate of distinct known users.

    A sketch lists its users while they are few, so small days are exact, and has at most
    2^14 registers, which keeps large days within about one percent.
    """
    return (
        plays.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(known_user("userId"), F.col("userId")), log_registers)), F.lit(0))
            .cast("double")
            .alias("approx_users"),
        )
    )


def approx_play_length_quantiles(plays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of played length; each value is an observed length with rank error
    at most n / accuracy."""
    summary = plays.where(F.col("length").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("length", QUANTILES, accuracy).alias("values"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return summary.select(
        "n", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("pos", "pair")
    ).select(F.col("pair.q").alias("q"), "n", F.col("pair.value").alias("value"))


def heavy_hitter_songs(plays: DataFrame, support: float = 0.005) -> DataFrame:
    """(song, artist) pairs holding at least ``support`` of all plays, with their play counts.

    Counts are combined per task before the shuffle (so a hit song costs one
    partial row per task) and are exact, which satisfies any error bound; the total
    is a single scalar aggregate over the same partial counts.
    """
    songs = plays.where(F.col("song").isNotNull())
    counted = songs.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    # The total sums the per-pair counts in a scalar subquery; the grouped counts behind it
    # are the same shuffle as the main query's, which Spark reuses, so the log is read once.
    total = counted.agg(F.sum("plays")).scalar()
    return counted.where(F.col("plays") >= F.lit(support) * total).select(
        "song",
        "artist",
        F.col("plays").cast("double").alias("approx_plays"),
        (F.col("plays") / total).alias("share"),
    )


def sample_plays_by_level(plays: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every play kept independently with probability ``fraction``.

    Independent draws per row give every level group (free, paid, NULL) its own
    binomial sample. The seeded generator is reset per input partition, so the same
    input files give the same sample on rerun or task retry.
    """
    return plays.where(F.rand(seed) < fraction)

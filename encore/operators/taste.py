"""Kinds of songs learnt from who listens to them, and songs to recommend that a user has not played.

Users and songs get factors from the counts of plays, and songs with alike factors form a
kind. A user is then offered the most popular unplayed songs of each kind, weighted by how
much of their listening goes to it. That takes a few songs per user and kind, where scoring
each song for each user would take the product of both.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import known_user
from encore.operators.models import dense_index
from encore.sources.tables import materialize


def reported_plays(listens: DataFrame) -> DataFrame:
    """Each reported play of a known user and song once: (user_id, song_id, ts)."""
    usable = listens.where(F.col("song_id").isNotNull() & F.col("ts").isNotNull() & known_user("userId"))
    return usable.select("event_id", F.col("userId").alias("user_id"), "song_id", "ts").distinct().drop("event_id")


def song_kinds(plays: DataFrame, most: int = 20, rank: int = 16, seed: int = 5) -> DataFrame:
    """A kind from 1 to ``most`` for every song played: (song_id, kind). No plays give no songs."""
    counts = materialize(plays.groupBy("user_id", "song_id").agg(F.log1p(F.count("*")).cast("float").alias("weight")))
    if counts.isEmpty():
        return counts.select("song_id", F.lit(1).alias("kind"))
    users, songs = dense_index(counts, "user_id", "user"), dense_index(counts, "song_id", "song")
    ratings = materialize(counts.join(users, "user_id").join(songs, "song_id").select("user", "song", "weight").repartition("user"))
    als = ALS(userCol="user", itemCol="song", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=12, regParam=0.1, alpha=20.0, seed=seed)
    factors = als.fit(ratings).itemFactors.select(F.col("id").alias("song"), array_to_vector("features").alias("factors"))
    unit = materialize(Normalizer(inputCol="factors", outputCol="features").transform(factors).select("song", "features").orderBy("song"))
    clusters = KMeans(k=max(2, most), seed=seed, maxIter=30, initSteps=5).fit(unit)
    return clusters.transform(unit).join(songs, "song").select("song_id", (F.col("prediction") + 1).alias("kind"))


def unplayed_songs(plays: DataFrame, kinds: DataFrame, k: int = 10, count_repeats: bool = False) -> DataFrame:
    """Each user's ``k`` best songs out of those that only others have played: (user_id, rank, song_id).

    A song's score is the user's share of listening that goes to its kind, times the song's
    share of the kind's listeners, or of its plays with ``count_repeats``. Users get fewer
    songs only if no more are left.
    """
    played = materialize(plays.select("user_id", "song_id").distinct().join(kinds, "song_id"))
    counted = plays.join(kinds, "song_id") if count_repeats else played
    listeners = counted.groupBy("kind", "song_id").agg(F.count("*").alias("listeners"))
    ordered = F.struct("kind", (-F.col("listeners")).alias("fewer"), "song_id").alias("song")
    numbered = dense_index(listeners.select(ordered), "song", "at").select("song.*", "at")
    totals = numbered.groupBy("kind").agg(F.min("at").alias("first"), F.sum("fewer").alias("all"))
    ranked = numbered.join(totals, "kind").select("kind", "song_id", (F.col("at") - F.col("first")).alias("place"), (F.col("fewer") / F.col("all")).alias("share"))

    # In each kind, k more songs than the user has played there hold k unplayed ones.
    taste = played.groupBy("user_id", "kind").agg(F.count("*").alias("n"))
    grid = taste.select("user_id").distinct().join(F.broadcast(totals.select("kind")))  # as many kinds as ``song_kinds`` allows
    taste = grid.join(taste, ["user_id", "kind"], "left").na.fill(0)
    offered = taste.select("user_id", "kind", "n", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") + k - 1)).alias("place"))
    offered = offered.join(ranked, ["kind", "place"]).join(played.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc((F.col("n") + 0.1) * F.col("share")), "song_id")
    return offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "song_id")


def hit_rates(before: DataFrame, after: DataFrame, offers: dict[str, DataFrame]) -> DataFrame:
    """How many users later played a song that they were offered: (offer, users, hit_rate).

    Counts users with plays ``before`` who then played a song that was new to them.
    """
    known = before.select("user_id").distinct()
    new = after.select("user_id", "song_id").distinct().join(known, "user_id", "left_semi").join(before, ["user_id", "song_id"], "left_anti")
    new = materialize(new)
    users = new.select("user_id").distinct().count()
    rates = None
    for name, offered in offers.items():
        hits = new.join(offered, ["user_id", "song_id"], "left_semi").agg(F.count_distinct("user_id").alias("hits"))
        rate = hits.select(F.lit(name).alias("offer"), F.lit(users).cast("long").alias("users"), F.try_divide("hits", F.lit(users)).alias("hit_rate"))
        rates = rate if rates is None else rates.unionByName(rate)
    return rates


def favourite_kind_share(before: DataFrame, after: DataFrame, kinds: DataFrame) -> DataFrame:
    """How often new songs are of the user's favourite kind: (users, hit, chance).

    ``chance`` is the share to expect if the kinds were shuffled among these plays.
    """
    by_kind = before.join(kinds, "song_id").groupBy("user_id", "kind").agg(F.count("*").alias("n"))
    favourites = by_kind.groupBy("user_id").agg(F.max(F.struct("n", (-F.col("kind")).alias("kind"))).alias("top")).select("user_id", (-F.col("top.kind")).alias("favourite"))
    tests = materialize(after.join(before, ["user_id", "song_id"], "left_anti").join(kinds, "song_id").join(favourites, "user_id").select("user_id", "kind", "favourite"))
    total = tests.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("plays"), F.avg((F.col("kind") == F.col("favourite")).cast("int")).alias("hit"))
    of_kind, liked = tests.groupBy("kind").agg(F.count("*").alias("a")), tests.groupBy(F.col("favourite").alias("kind")).agg(F.count("*").alias("b"))
    both = of_kind.join(liked, "kind").agg(F.sum(F.col("a") * F.col("b")).alias("both"))
    return total.join(both).select("users", "hit", F.try_divide("both", F.col("plays") * F.col("plays")).alias("chance"))

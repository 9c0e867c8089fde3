"""Recommendations and kinds of songs from play reports, each with a test on later plays.

Every job runs twice: ``holdout`` learns only from plays before a moment, so that plays after
it can judge the method, and ``final`` learns from all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.taste import favourite_kind_share, hit_rates, reported_plays, song_kinds, unplayed_songs
from encore.sources.tables import materialize, read_table, table_path, write_table

EVALUATION = "evaluation"


def _runs(listens: DataFrame, holdout_from_ms: int) -> tuple[dict[str, DataFrame], DataFrame]:
    plays = materialize(reported_plays(listens))
    return {"holdout": plays.where(F.col("ts") < holdout_from_ms), "final": plays}, plays.where(F.col("ts") >= holdout_from_ms)


def _stored_runs(spark: SparkSession, path: str, runs: dict[str, DataFrame]) -> DataFrame:
    labelled = [rows.select(F.lit(run).alias("run"), "*") for run, rows in runs.items()]
    both = labelled[0].unionByName(labelled[1])
    write_table(both, path)
    return read_table(spark, path, both.schema)


def recommend_unplayed(spark: SparkSession, listens: DataFrame, holdout_from_ms: int, root: str, k: int = 10) -> DataFrame:
    """``k`` songs per user that only others have played: (run, user_id, rank, song_id).

    Stores them under ``root``, beside ``evaluation``: how many users later played one of
    their songs, and how many would have with the most played songs instead.
    """
    runs, later = _runs(listens, holdout_from_ms)
    offers = {run: materialize(unplayed_songs(plays, song_kinds(plays), k)) for run, plays in runs.items()}
    before = runs["holdout"]
    alike = before.select("song_id", F.lit(1).alias("kind")).distinct()
    popular = materialize(unplayed_songs(before, alike, k, count_repeats=True))
    write_table(hit_rates(before, later, {"model": offers["holdout"], "popular": popular}), table_path(root, EVALUATION))
    return _stored_runs(spark, table_path(root, "recommendations"), offers).select("run", "user_id", "rank", "song_id")


def group_songs(spark: SparkSession, listens: DataFrame, holdout_from_ms: int, root: str) -> DataFrame:
    """A kind for every song played: (run, song_id, kind).

    Stores them under ``root``, beside ``evaluation``: how often new songs that users play
    later are of their favourite kind, and how often they would be by chance.
    """
    runs, later = _runs(listens, holdout_from_ms)
    kinds = {run: materialize(song_kinds(plays)) for run, plays in runs.items()}
    write_table(favourite_kind_share(runs["holdout"], later, kinds["holdout"]), table_path(root, EVALUATION))
    return _stored_runs(spark, table_path(root, "kinds"), kinds).select("run", "song_id", F.col("kind").cast("int").alias("kind"))

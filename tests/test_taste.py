"""Unplayed recommendations and kinds of songs: stated laws, and plays that the models have not seen."""

from pyspark.sql import functions as F

from encore.operators import taste
from encore.plans import jobs, recommend
from encore.sources.tables import fresh_location, table_path


def test_recommendations_are_unplayed_and_beat_popular_songs(spark, folder):
    listens, root = spark.read.parquet(table_path(folder, "listens.parquet")), fresh_location(spark, "unplayed")
    found = recommend.recommend_unplayed(spark, listens, jobs.JANUARY_2027_MS, root).collect()
    plays = {"final": [tuple(r) for r in taste.reported_plays(listens).collect()]}
    plays["holdout"] = [p for p in plays["final"] if p[2] < jobs.JANUARY_2027_MS]
    for run, rows in plays.items():
        songs, played, offered = {song for _, song, _ in rows}, {}, {}
        for user, song, _ in rows:
            played.setdefault(user, set()).add(song)
        for row in found:
            if row.run == run:
                offered.setdefault(row.user_id, {})[row.rank] = row.song_id
        assert offered.keys() == played.keys()
        for user, ranks in offered.items():
            assert sorted(ranks) == list(range(1, 11)) and len(set(ranks.values())) == 10
            assert set(ranks.values()) <= songs - played[user]
    rates = {r.offer: r for r in spark.read.parquet(table_path(root, "evaluation")).collect()}
    assert rates["model"].users >= 100 and rates["model"].hit_rate > 1.2 * rates["popular"].hit_rate > 0


def test_later_plays_are_of_the_favourite_kind(spark, folder):
    listens, root = spark.read.parquet(table_path(folder, "listens.parquet")), fresh_location(spark, "kinds")
    found = recommend.group_songs(spark, listens, jobs.JANUARY_2027_MS, root)
    plays = taste.reported_plays(listens)
    assert found.where("run = 'final'").select("song_id").exceptAll(plays.select("song_id").distinct()).count() == 0
    assert found.where("run = 'final'").count() == plays.select("song_id").distinct().count()
    assert found.where("kind not between 1 and 50").count() == 0
    rates = spark.read.parquet(table_path(root, "evaluation")).first()
    assert rates.users >= 100 and rates.hit >= 2 * rates.chance


def test_few_songs_and_no_plays(spark):
    # Invented reports: two users, three songs, a redelivered report, rows without a user, song or time.
    rows = [(1, "a", "S1", 1), (1, "a", "S1", 1), (2, "b", "S2", 2), (3, "b", "S3", 3), (4, "b", "S2", 4), (5, "", "S4", 1), (6, None, "S4", 1), (7, "a", None, 1), (8, "a", "S4", None)]
    listens = spark.createDataFrame(rows, "event_id long, userId string, song_id string, ts long")
    plays = taste.reported_plays(listens)
    assert plays.count() == 4
    alike = plays.select("song_id", F.lit(1).alias("kind")).distinct()
    offered = taste.unplayed_songs(plays, alike, 10, count_repeats=True)
    assert sorted(map(tuple, offered.collect())) == [("a", 1, "S2"), ("a", 2, "S3"), ("b", 1, "S1")]
    none = recommend.recommend_unplayed(spark, listens.where("false"), 5, fresh_location(spark, "unplayed"))
    assert none.count() == 0

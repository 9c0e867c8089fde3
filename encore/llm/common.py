"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import fresh_location

#: White space between words: the space and the control characters tab to carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def result_names(docs: DataFrame, keep: list[str], *names: str) -> list[str]:
    """Names for results beside the columns ``keep``: as given, with underscores added where a kept column has that name."""
    kept = docs.select(*keep)
    return [unused_name(kept, name) for name in names]


def hashable(df: DataFrame) -> list[str]:
    """The columns that Spark can hash: all but maps."""
    return [name for name, kind in df.dtypes if "map<" not in kind]


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, chosen by a hash of their columns; all rows if it has no more."""
    share = min(1.0, rows / max(df.count(), 1))
    digest = F.xxhash64(*hashable(df))
    # The second part makes shares below a millionth exact, too.
    chance = (F.pmod(digest, F.lit(1_000_000)) + F.pmod(F.shiftright(digest, 20), F.lit(1 << 40)) / (1 << 40)) / 1_000_000
    return df.where(chance < share)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small table that is about to grow over all of the session's shuffle partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def words(text: Column) -> Column:
    """The words of a text in order; NULL, empty and all-space texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; NULL counts as 0."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACES}|{SPACES}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def covered(spans: Column) -> Column:
    """How many positions the (start, length) structs of an array cover together."""

    def add(so_far: Column, span: Column) -> Column:
        end = span.start + span.length
        more = F.greatest(F.lit(0), end - F.greatest(so_far.end, span.start))
        return F.struct(F.greatest(so_far.end, end).alias("end"), (so_far.total + more).alias("total"))

    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), add, lambda a: a.total)

"""Epoch-millisecond conversion and calendar fields, all independent of the session time zone.

Event times are epoch milliseconds in UTC. They become TIMESTAMP_NTZ values read as
UTC wall-clock time, so hour, day, ISO week and the rest never shift with the
session or host zone. Everything here is a native Catalyst expression, so it stays
inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Text form of a whole-second timestamp: 24-hour clock, zero-padded, no zone.
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ms) -> Column:
    """Epoch milliseconds to whole epoch seconds, truncated toward zero (as integral division)."""
    ms = _col(ms)
    # Spark's % keeps the sign of the dividend, so this truncates toward zero.
    return ((ms - ms % 1000) / 1000).cast("long")


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a whole-second TIMESTAMP_NTZ in UTC; NULL stays NULL.

    Milliseconds are dropped, so two events in one second share a value; -1500 ms
    becomes 1969-12-31 23:59:59.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("SECOND", whole_seconds(ms), epoch)


def epoch_ms_to_utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def calendar_fields(start_time="start_time") -> dict:
    """The six calendar fields of the time dimension, as int columns.

    week is the ISO-8601 week, while year is the calendar year, so 2027-01-01 can be
    week 53 of year 2027. weekday runs from 1 = Sunday to 7 = Saturday.
    """
    t = _col(start_time)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": F.dayofweek(t).cast("int"),
    }


def timestamp_to_text(t) -> Column:
    """Render a TIMESTAMP_NTZ as 'YYYY-MM-DD HH:MM:SS' without consulting any time zone."""
    return F.date_format(_col(t), TEXT_FORMAT)


def timestamp_from_text(text) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' back into a TIMESTAMP_NTZ (no zone, so no daylight-saving gap)."""
    return F.to_timestamp_ntz(_col(text), F.lit(TEXT_FORMAT))


def python_udf_epoch_ms_to_timestamp():
    """The same conversion as a vectorised Python function, kept to check parity with the native one.

    The native expression is what every job uses; this pandas UDF exists so that
    users migrating a per-row Python timestamp function can compare results.
    """
    import pandas as pd

    @F.pandas_udf(T.TimestampNTZType())
    def convert(ms: pd.Series) -> pd.Series:
        seconds = ms.astype("Int64")
        seconds = (seconds - seconds.mod(1000).where(seconds >= 0, -((-seconds).mod(1000)))) // 1000
        return pd.to_datetime(seconds, unit="s")

    return convert

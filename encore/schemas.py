"""Declared schemas of the inputs and the star-schema outputs.

Declaring schemas avoids an inference pass over the raw data and pins the types
that partition discovery would otherwise re-guess on read-back.
"""

from pyspark.sql import types as T

# Catalogue record fields, in the order the app's song JSON lists them.
SONG_FIELDS = [
    ("num_songs", T.LongType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.LongType()),
]

# Event fields of the app's log, in the order the log JSON lists them.
EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.LongType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.LongType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]


def struct_of(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SONG_RECORD_SCHEMA = struct_of(SONG_FIELDS)
EVENT_SCHEMA = struct_of(EVENT_FIELDS)
# The parsed event log as delivered carries the day of the daily file it arrived in.
EVENT_LOG_SCHEMA = struct_of(EVENT_FIELDS + [("log_date", T.DateType())])
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_LOG_COLUMNS = EVENT_COLUMNS + ["log_date"]

SONGS_SCHEMA = struct_of([
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("year", T.LongType()),
    ("duration", T.DoubleType()),
])
ARTISTS_SCHEMA = struct_of([
    ("artist_id", T.StringType()),
    ("name", T.StringType()),
    ("location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
])
USERS_SCHEMA = struct_of([
    ("user_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("level", T.StringType()),
])
TIME_SCHEMA = struct_of([
    ("start_time", T.TimestampNTZType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("weekday", T.IntegerType()),
])
SONGPLAYS_SCHEMA = struct_of([
    ("songplay_id", T.LongType()),
    ("start_time", T.TimestampNTZType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("user_id", T.StringType()),
    ("level", T.StringType()),
    ("song_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("session_id", T.LongType()),
    ("location", T.StringType()),
    ("user_agent", T.StringType()),
])

# Partition columns of the stored tables.
SONGS_PARTITIONS = ["year", "artist_id"]
TIME_PARTITIONS = ["year", "month"]
SONGPLAYS_PARTITIONS = ["year", "month"]

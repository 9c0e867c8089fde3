"""encore: a Spark-native star-schema builder and analytics library for a music-streaming app.

It turns a song catalogue and the app's event log (parsed rows or raw JSON text) into
songs, artists, users, time and songplays tables stored as partitioned Parquet, and
answers listening, session, quality and streaming questions over the same data.

Every function is a DataFrame -> DataFrame transformation or a job taking a
SparkSession and input/output locations; nothing is computed on the driver.
"""

__version__ = "0.1.0"

"""Strict parsing of raw JSON text (log lines and catalogue file bodies) with a quarantine.

A text is accepted when it is exactly one JSON object whose declared fields all hold a
value of the declared kind: NULL or a string (a JSON number there is kept as
written) for string fields, an integral number without fraction or exponent for bigint
fields, and any number for double fields. Missing fields are NULL and extra fields
are ignored; names match case-sensitively. Blank texts are skipped. Everything else
is rejected, never dropped silently.

The work stays in Spark's JSON reader (JVM side, no Python per row):

* the typed parse with a corrupt-record column catches malformed text, non-objects
  and numbers of the wrong kind;
* a second parse of the text as the first of two elements of an array catches
  trailing content after the object, such as a line written twice onto itself;
* Spark renders numbers in string fields anew (``1.50`` as ``1.5``), so where a value
  may be such a number, it is read again from the text with all numbers in quotes;
* for the rare string-field value that reads as ``true``/``false`` or starts with
  ``{`` or ``[``, the value's JSON kind is looked up in a variant parse of the text,
  so booleans, objects and arrays are rejected while such strings are kept;
* a double read from a quoted ``"NaN"`` or ``"Infinity"`` is rejected as not a number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options that keep Spark's JSON reader to standard JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

CORRUPT = "_corrupt_text"
STATUS = "parse_status"
OK = "ok"
REJECTED = "rejected"


def is_blank(text: Column) -> Column:
    """Empty or white-space-only text, which is neither parsed nor quarantined."""
    return F.regexp_like(text, F.lit(r"^\s*$"))


def _single_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The text's own hash follows it in the array, which no text can hold itself: a text
    that closes the array early loses it.
    """
    mark = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    values = F.from_json(wrapped, T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == mark), F.lit(False))


#: What lies between two numbers of a JSON text (whole strings included), and a number.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _as_written(text: Column, value: Column, name: str) -> Column:
    """The value of a string field, with a number's text as it was written."""
    quoted = F.regexp_replace(text, _UP_TO_NUMBER, '$1"$2"')
    written = F.from_json(quoted, T.StructType([T.StructField(name, T.StringType())]), STRICT_JSON_OPTIONS)
    rendered = value.rlike(r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|-?0|"-?Infinity")$')
    return F.when(rendered, written[name]).otherwise(value)


def _string_field_fits(text: Column, value: Column, name: str) -> Column:
    suspicious = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    kinds = F.from_json(text, T.MapType(T.StringType(), T.VariantType()), STRICT_JSON_OPTIONS)
    kind = F.schema_of_variant(F.element_at(kinds, F.lit(name)))
    fits = ~(kind.isin("BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(value.isNull() | ~suspicious, F.lit(True)).otherwise(F.coalesce(fits, F.lit(True)))


def parse_strict(df: DataFrame, text_col: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Parse the non-blank texts of ``text_col`` against ``schema``.

    Returns ``keep`` columns, the text (kept only for rejected rows), the typed
    fields (NULL unless accepted) and ``parse_status``: 'ok' or 'rejected'. Blank texts are
    dropped first with a plain text test, which Spark can push to the scan.
    """
    text = F.col(text_col)
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    options = dict(STRICT_JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT)
    parsed = df.where(~is_blank(text)).select(*keep, text.alias("_text"), F.from_json(text, with_corrupt, options).alias("_j"))

    checks = [F.col(f"_j.{CORRUPT}").isNull(), F.col("_j").isNotNull(), _single_value(F.col("_text"))]
    for field in schema.fields:
        value = F.col(f"_j.{field.name}")
        if isinstance(field.dataType, T.StringType):
            checks.append(_string_field_fits(F.col("_text"), value, field.name))
        elif isinstance(field.dataType, T.DoubleType):
            checks.append(value.isNull() | ~(F.isnan(value) | (F.abs(value) == float("inf"))))
    valid = reduce(lambda a, b: a & b, checks)
    with_status = parsed.withColumn(STATUS, F.when(valid, OK).otherwise(REJECTED))
    accepted = F.col(STATUS) == OK

    def typed(field: T.StructField) -> Column:
        value = F.col(f"_j.{field.name}")
        return _as_written(F.col("_text"), value, field.name) if isinstance(field.dataType, T.StringType) else value

    fields = [F.when(accepted, typed(f)).alias(f.name) for f in schema.fields]
    return with_status.select(*keep, F.when(~accepted, F.col("_text")).alias(text_col), *fields, STATUS)


def store_parsed(parsed: DataFrame, path: str) -> None:
    """Store accepted and rejected texts in one pass, as the ``parse_status=ok`` and ``parse_status=rejected``
    partitions of one table: the parsed events and the quarantine.

    Splitting the parse into two filtered writes would evaluate it twice (and Spark
    would push each filter below the parse); one partitioned write parses each text once.
    """
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(STATUS).parquet(path)


def read_parsed(spark, path: str, keep_schema: T.StructType, schema: T.StructType) -> DataFrame:
    """The accepted rows of a stored parse: ``keep`` columns then the typed fields."""
    full = T.StructType(keep_schema.fields + schema.fields + [T.StructField(STATUS, T.StringType(), True)])
    return (
        spark.read.schema(full)
        .parquet(path)
        .where(F.col(STATUS) == OK)
        .select(*keep_schema.fieldNames(), *schema.fieldNames())
    )


def read_quarantine(spark, path: str, keep_schema: T.StructType, text_col: str) -> DataFrame:
    """The rejected rows of a stored parse: ``keep`` columns and the original text."""
    full = T.StructType(keep_schema.fields + [T.StructField(text_col, T.StringType(), True), T.StructField(STATUS, T.StringType(), True)])
    return (
        spark.read.schema(full)
        .parquet(path)
        .where(F.col(STATUS) == REJECTED)
        .select(*keep_schema.fieldNames(), text_col)
    )


def parsed_rows(parsed: DataFrame, keep: list[str], schema: T.StructType) -> DataFrame:
    """The accepted rows of an in-memory parse: ``keep`` columns followed by the typed fields."""
    return parsed.where(F.col(STATUS) == OK).select(*keep, *schema.fieldNames())


def rejected_rows(parsed: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """The rejected rows of an in-memory parse: ``keep`` columns and the original text."""
    return parsed.where(F.col(STATUS) == REJECTED).select(*keep, text_col)


def field_kinds(df: DataFrame, text_col: str, source: str) -> DataFrame:
    """The schema implied by all texts that are one JSON object: (source, column_name, data_type).

    Every text counts (no sampling). A field is 'bigint' when all its non-null values
    are numbers written without fraction or exponent, 'double' when all are numbers
    and some has one, 'boolean' when all are booleans, and 'string' otherwise
    (including fields that are only ever null). Kinds come from a variant parse; the
    written form of a number comes from the JSON reader's text of the value.
    """
    text = F.col(text_col)
    objects = df.select(text.alias("_text")).where(
        _single_value(F.col("_text")) & F.col("_text").rlike(r"^\s*\{")
    )
    kinds_map = F.from_json(F.col("_text"), T.MapType(T.StringType(), T.VariantType()), STRICT_JSON_OPTIONS)
    texts_map = F.from_json(F.col("_text"), T.MapType(T.StringType(), T.StringType()), STRICT_JSON_OPTIONS)
    entries = objects.select(F.explode(kinds_map).alias("column_name", "_v"), texts_map.alias("_texts"))
    kind = F.schema_of_variant(F.col("_v"))
    written = F.element_at(F.col("_texts"), F.col("column_name"))
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    classified = entries.select(
        "column_name",
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(numeric & written.rlike(r"^-?[0-9]+$"), "integral")
        .when(numeric, "fractional")
        .otherwise("other")
        .alias("kind"),
    )
    per_field = classified.groupBy("column_name").agg(F.collect_set("kind").alias("kinds"))
    non_null = F.array_remove(F.col("kinds"), "null")

    def only(*allowed):
        return (F.size(non_null) > 0) & (F.size(F.array_except(non_null, F.array(*[F.lit(a) for a in allowed]))) == 0)

    data_type = (
        F.when(only("integral"), "bigint")
        .when(only("integral", "fractional"), "double")
        .when(only("boolean"), "boolean")
        .otherwise("string")
    )
    return per_field.select(F.lit(source).alias("source"), "column_name", data_type.alias("data_type"))


def read_text_files(spark, path: str) -> DataFrame:
    """Whole files under ``path`` (a folder, searched recursively, or a glob) as (path, body) rows.

    Each file is one row, so one-object-per-file catalogues such as
    ``song_data/A/B/C/TR....json`` can be parsed strictly with :func:`parse_strict`.
    """
    return (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.input_file_name().alias("path"), F.col("value").alias("body"))
    )

"""JSON post archives: text files (or a text column) holding one JSON post per line.

Lines are read as text and parsed with ``from_json`` against a declared schema,
never by schema inference (which would cost a full extra pass). A line is a post
only when it is a JSON object; arrays, numbers, strings, ``null``, cut-off or
non-JSON lines are told apart from objects whose fields merely have unfitting
types (those keep their other fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The post fields the archive jobs read.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
        T.StructField("user", T.StructType([T.StructField("id_str", T.StringType())])),
    ]
)


def _variant_strings(t: T.DataType) -> T.DataType:
    """The same type with every string replaced by VARIANT, so parsed values keep their JSON type."""
    if isinstance(t, T.StringType):
        return T.VariantType()
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _variant_strings(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_variant_strings(t.elementType))
    return t


def _typed(value: Column, t: T.DataType) -> Column:
    """Rebuild a value parsed with ``_variant_strings(t)`` as type ``t``.

    A string field holding a JSON string keeps its text; one holding a number,
    boolean, object or array becomes null, as a field of unfitting type does.
    """
    if isinstance(t, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(t, T.StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(t, T.ArrayType):
        return F.transform(value, lambda e: _typed(e, t.elementType))
    return value


# Columns that the archive readers return.
FLAT_COLUMNS = ("id", "created_at", "full_text", "lang", "retweet_count", "user_id_str", "hashtags")

#: Why a line is not loaded; the first reason that fits counts.
LINE_FAULTS = ("blank", "malformed", "not_object", "no_id", "no_text")


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def is_json_value(line: Column) -> Column:
    """True when the whole line is one valid JSON value.

    The parser stops after the first value. As the only element of an array and as the only
    field of an object, the line must be one value from its first to its last character: no
    text can close both and go on.
    """
    listed = F.concat(F.lit("["), line, F.lit("]"))
    named = F.concat(F.lit('{"value":'), line, F.lit("}"))
    return F.coalesce(
        F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1) & F.try_parse_json(named).isNotNull(),
        F.lit(False),
    )


def is_json_object(line: Column) -> Column:
    """True when the whole line is one JSON object."""
    return is_json_value(line) & line.rlike("\\A[ \\t\\r\\n]*\\{")


def allow_repeated_keys(spark: SparkSession) -> None:
    """An object that repeats a key is valid JSON; the session's VARIANT parser has to be told."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_lines(lines: DataFrame, line_col: str = "line", schema: T.StructType = POST_SCHEMA) -> DataFrame:
    """Adds ``_post`` (the parsed struct, null for non-objects) and ``_is_post``.

    String fields are parsed as VARIANT and kept only when they hold a JSON
    string: Spark's JSON reader would otherwise turn a number or an object in a
    string field into its text.
    """
    allow_repeated_keys(lines.sparkSession)
    raw_schema = _with_corrupt(_variant_strings(schema))
    parsed = F.from_json(F.col(line_col), raw_schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    with_parsed = lines.withColumn("_parsed", parsed)
    ok = is_json_object(F.col(line_col))
    post = F.struct(*[_typed(F.col("_parsed")[f.name], f.dataType).alias(f.name) for f in schema.fields])
    return with_parsed.withColumn("_is_post", ok).withColumn(
        "_post", F.when(F.col("_is_post"), post)
    ).drop("_parsed")


def line_fault(line: Column) -> Column:
    """The first of ``LINE_FAULTS`` that a raw line has; null for a post with a 64-bit ``id`` and a ``full_text``."""
    value = F.try_parse_json(line)

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get(value, path, "variant")), F.lit(""))

    return (
        F.when(F.coalesce(line.rlike("\\A[ \\t\\r\\n]*\\z"), F.lit(True)), "blank")
        .when(~is_json_value(line), "malformed")
        .when(~is_json_object(line), "not_object")
        .when(kind("$.id") != "BIGINT", "no_id")
        .when(kind("$.full_text") != "STRING", "no_text")
    )


def flatten_post(post: Column) -> list[Column]:
    return [
        post["id"].alias("id"),
        post["created_at"].alias("created_at"),
        post["full_text"].alias("full_text"),
        post["lang"].alias("lang"),
        post["retweet_count"].alias("retweet_count"),
        post["user"]["id_str"].alias("user_id_str"),
        post["entities"]["hashtags"]["text"].alias("hashtags"),
    ]


def parse_tweet_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Posts of the lines that are JSON objects; every other line is skipped.

    Keeps the other columns of ``lines`` (such as ``line_id``) beside the flat post fields.
    """
    parsed = parse_lines(lines, line_col).where(F.col("_is_post"))
    keep = [c for c in lines.columns if c != line_col]
    return parsed.select(*keep, *flatten_post(F.col("_post")))


def read_tweet_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archive text files: one row per non-blank line, all-null for a line that is not a post."""
    lines = spark.read.text(path).where(F.col("value").rlike("\\S"))
    parsed = parse_lines(lines, "value")
    return parsed.select(*flatten_post(F.col("_post")))

"""Functions callable from SQL text.

The political flag, letters-only cleaning and polarity label are registered as
SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``): their bodies are
ordinary Spark expressions, inlined into the caller's plan and run in the JVM.
Only the saved sentiment model needs Python, and it runs as an Arrow-batched
pandas UDF over weights broadcast once per job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from postlens.functions import lexicon as LX


def register_is_political(spark: SparkSession, triggers: list[str], name: str = "is_political") -> str:
    body = LX.political_flag_sql("s", triggers)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


def register_letters_only(spark: SparkSession, name: str = "letters_only") -> str:
    body = LX.letters_only_sql("s")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}")
    return name


def register_polarity_label(spark: SparkSession, lex: LX.PolarityLexicon, name: str = "polarity_label") -> str:
    body = LX.polarity_of_text_sql("s", lex, finish=LX.LABEL)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}")
    return name

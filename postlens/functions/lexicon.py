"""Lexicon-driven expressions: political flag, valence score and polarity score.

Lexicons and trigger lists are small lookup tables. They are fetched once,
with a hard size bound, and inlined into the plan as literal arrays and maps, so
every post is scored inside one projection: no explode, no join, no shuffle.
Each expression is built once as SQL text, so the DataFrame operators and the
SQL-callable functions share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import PUNCTUATION_DELETED

# Upper bound on lexicon rows inlined into a plan. Larger lexicons are refused
# rather than silently shipped to every task.
MAX_INLINE_TERMS = 50_000

# Words that flip the polarity of the next word (or of the word after an intensifier).
NEGATIONS = ("no", "not", "never")


class LexiconTooLarge(ValueError):
    pass


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_TERMS, what: str = "lexicon"):
    """Fetch a small lookup table, failing when it holds more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconTooLarge(f"{what} has more than {limit} rows; refusing to inline it")
    return rows


def sql_string(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _string_array(values) -> str:
    if not values:
        return "CAST(array() AS ARRAY<STRING>)"
    return "array(" + ", ".join(sql_string(v) for v in values) + ")"


def _map_literal(keys, values, value_type: str) -> str:
    if not keys:
        return f"CAST(map() AS MAP<STRING, {value_type}>)"
    vals = ", ".join(f"CAST({v!r} AS {value_type})" for v in values)
    return f"map_from_arrays({_string_array(keys)}, array({vals}))"


# ---------------------------------------------------------------- political

def load_triggers(term_df: DataFrame) -> list[str]:
    """Trigger terms from a one-column ``term`` table (nulls dropped, order fixed)."""
    rows = collect_bounded(term_df.where("term IS NOT NULL").select("term").distinct(),
                           what="trigger list")
    return sorted(r.term for r in rows)


def quote_regex(term: str) -> str:
    """A Java regex matching ``term`` literally."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def political_flag_sql(arg_sql: str, triggers: list[str]) -> str:
    """1 when the stripped text contains any trigger as a substring, else 0 (null text too).

    One regex alternation of the quoted triggers scans each text once.
    """
    if not triggers:
        return "0"
    cleaned = f"translate(lower({arg_sql}), {sql_string(PUNCTUATION_DELETED)}, '')"
    pattern = "|".join(quote_regex(t) for t in triggers)
    return f"CAST(coalesce({cleaned} RLIKE {sql_string(pattern)}, false) AS INT)"


def political_flag(col_name: str, triggers: list[str]) -> Column:
    return F.expr(political_flag_sql(sql_name(col_name), triggers))


# ---------------------------------------------------------------- valence

@dataclass(frozen=True)
class ValenceLexicon:
    terms: tuple
    valences: tuple

    @classmethod
    def load(cls, df: DataFrame) -> "ValenceLexicon":
        rows = collect_bounded(df.select("term", "valence"), what="valence lexicon")
        rows = sorted((r.term, int(r.valence)) for r in rows if r.term is not None and r.valence is not None)
        return cls(tuple(t for t, _ in rows), tuple(v for _, v in rows))


def valence_sum_sql(tokens_sql: str, lex: ValenceLexicon) -> str:
    """Sum of the valences of all tokens found in the lexicon; 0 for none or null."""
    vmap = _map_literal(lex.terms, lex.valences, "BIGINT")
    return (
        f"coalesce(aggregate({tokens_sql}, CAST(0 AS BIGINT), "
        f"(lx_acc, lx_tok) -> lx_acc + coalesce(try_element_at({vmap}, lx_tok), CAST(0 AS BIGINT))), "
        f"CAST(0 AS BIGINT))"
    )


# ---------------------------------------------------------------- polarity

@dataclass(frozen=True)
class PolarityLexicon:
    words: tuple          # terms with a polarity
    polarities: tuple
    boosters: tuple       # intensifiers: terms whose polarity is null
    intensities: tuple

    @classmethod
    def load(cls, df: DataFrame) -> "PolarityLexicon":
        rows = collect_bounded(df.select("term", "polarity", "intensity"), what="polarity lexicon")
        scored = sorted((r.term, float(r.polarity)) for r in rows
                        if r.term is not None and r.polarity is not None)
        boost = sorted((r.term, float(r.intensity)) for r in rows
                       if r.term is not None and r.polarity is None and r.intensity is not None)
        return cls(tuple(t for t, _ in scored), tuple(p for _, p in scored),
                   tuple(t for t, _ in boost), tuple(i for _, i in boost))


MEAN = "CASE WHEN lx_acc.n = 0 THEN CAST(0 AS DOUBLE) ELSE lx_acc.s / lx_acc.n END"
LABEL = ("CASE WHEN lx_acc.n = 0 OR lx_acc.s / lx_acc.n <= 0 THEN 'negative' "
         "ELSE 'positive' END")


def polarity_mean_sql(tokens_sql: str, lex: PolarityLexicon, negations=NEGATIONS,
                      finish: str = MEAN) -> str:
    """Mean clamped polarity of the lexicon words of a token array; 0.0 when none match.

    A word's value is its polarity, times the intensity of an intensifier just
    before it, times -0.5 when a negation stands just before the word or just
    before that intensifier, clamped to [-1, 1]. The token array is zipped with
    itself shifted by one and two places, so each token sees its predecessors
    without re-evaluating the array per element.
    """
    pmap = _map_literal(lex.words, lex.polarities, "DOUBLE")
    imap = _map_literal(lex.boosters, lex.intensities, "DOUBLE")
    negs = _string_array(list(negations))
    null_s = "CAST(NULL AS STRING)"
    # The cast names the zipped fields by position: the token, the one before
    # it and the one before that.
    zipped = (
        f"CAST(arrays_zip({tokens_sql}, concat(array({null_s}), {tokens_sql}), "
        f"concat(array({null_s}, {null_s}), {tokens_sql})) "
        f"AS ARRAY<STRUCT<w: STRING, p1: STRING, p2: STRING>>)"
    )
    word = "lx_z.w"
    prev = "lx_z.p1"
    prev2 = "lx_z.p2"
    pol = f"try_element_at({pmap}, {word})"
    boost = f"try_element_at({imap}, {prev})"
    negated = (
        f"(coalesce(array_contains({negs}, {prev}), false) OR "
        f"({boost} IS NOT NULL AND coalesce(array_contains({negs}, {prev2}), false)))"
    )
    value = (
        f"CASE WHEN {word} IS NULL OR {pol} IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
        f"greatest(CAST(-1 AS DOUBLE), least(CAST(1 AS DOUBLE), "
        f"{pol} * coalesce({boost}, CAST(1 AS DOUBLE)) * "
        f"CASE WHEN {negated} THEN CAST(-0.5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END)) END"
    )
    values = f"filter(transform({zipped}, lx_z -> {value}), lx_v -> lx_v IS NOT NULL)"
    # A null token array stays null all the way through. ``finish`` turns the
    # running (sum, count) into the mean, or straight into the label.
    return (
        f"aggregate({values}, named_struct('s', CAST(0 AS DOUBLE), 'n', 0), "
        f"(lx_acc, lx_v) -> named_struct('s', lx_acc.s + lx_v, 'n', lx_acc.n + 1), "
        f"lx_acc -> {finish})"
    )


def letters_only_sql(arg_sql: str) -> str:
    return f"trim(lower(regexp_replace({arg_sql}, '[^A-Za-z]+', ' ')))"


def polarity_of_text_sql(arg_sql: str, lex: PolarityLexicon, finish: str = MEAN) -> str:
    """Mean polarity (or, with ``finish=LABEL``, its label) of a raw text after letters-only cleaning."""
    return polarity_mean_sql(f"split({letters_only_sql(arg_sql)}, ' ')", lex, finish=finish)


def polarity_label_sql(value_sql: str) -> str:
    """'negative' for a mean polarity <= 0 (neutral included), else 'positive'; null stays null."""
    return (f"CASE WHEN {value_sql} <= 0 THEN 'negative' "
            f"WHEN {value_sql} > 0 THEN 'positive' END")

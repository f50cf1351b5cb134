"""Text column expressions. All are built-in Spark expressions (JVM, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that strip_punctuation deletes after lower-casing: the ten digits
# and the fourteen marks , . | ( ) : ' ? - ! ; # " $
PUNCTUATION_DELETED = "0123456789,.|():'?-!;#\"$"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Separators of word counting: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"

# clean_post_text patterns, applied in this order.
MENTION_PATTERN = "@[A-Za-z0-9_:]+"
RETWEET_PREFIX_PATTERN = "^RT(?![A-Za-z0-9_])"
LINK_PATTERN = "https?://[A-Za-z0-9./]+"
NON_LETTER_PATTERN = "[^A-Za-z]"

# Client families, matched case-sensitively; the leftmost occurrence wins and,
# at the same position, the one listed first.
DEVICE_NAMES = [
    "Android",
    "Twitter Web App",
    "iPhone",
    "Facebook",
    "HubSpot",
    "iPad",
    "EcoInternet3",
    "Echofon",
]

# First link of a text: lower-case scheme, then the longest non-space run.
FIRST_URL_PATTERN = "https?://\\S*"

# Relay wire record separator and the stand-in for a missing location.
WIRE_JOIN = " ~@ "
WIRE_SPLIT = "~@"
MISSING_LOCATION = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str) -> Column:
    """Lower-case, then delete digits and , . | ( ) : ' ? - ! ; # " $ (no space left behind)."""
    return F.translate(F.lower(_col(c)), PUNCTUATION_DELETED, "")


def word_pieces(cleaned: Column | str) -> Column:
    """Pieces of a text split on runs of space, tab, LF, CR and form feed.

    A leading or trailing separator leaves an empty piece; callers explode the
    pieces and drop empty ones with a plain filter, which stays in generated code.
    """
    return F.split(_col(cleaned), WORD_SEPARATORS)


def clean_post_text(c: Column | str) -> Column:
    """Delete mentions, a leading RT marker and links; every non-letter becomes a space. Case kept."""
    x = F.regexp_replace(_col(c), MENTION_PATTERN, "")
    x = F.regexp_replace(x, RETWEET_PREFIX_PATTERN, "")
    x = F.regexp_replace(x, LINK_PATTERN, "")
    return F.regexp_replace(x, NON_LETTER_PATTERN, " ")


def valence_tokens(c: Column | str) -> Column:
    """Lower-case words of ``clean_post_text``: the ASCII letter runs left after deleting
    mentions, a leading RT marker and links (one extraction instead of replace and split)."""
    x = F.regexp_replace(_col(c), MENTION_PATTERN, "")
    x = F.regexp_replace(x, RETWEET_PREFIX_PATTERN, "")
    x = F.regexp_replace(x, LINK_PATTERN, "")
    # Lower-casing only A-Z keeps every other character as it is, so the letter
    # runs found afterwards are exactly the ASCII runs of the text, lower-cased.
    x = F.translate(x, ASCII_UPPER, ASCII_UPPER.lower())
    return F.regexp_extract_all(x, F.lit("[a-z]+"), 0)


def letters_only(c: Column | str) -> Column:
    """Runs of non-ASCII-letters to one space, lower-case, trim spaces."""
    return F.trim(F.lower(F.regexp_replace(_col(c), "[^A-Za-z]+", " ")))


def normalize_line(c: Column | str) -> Column:
    """Delete commas and lower-case, as the live keyword queries see a line.

    Characters are mapped one by one: a capital sigma becomes the same letter at the end of a word.
    """
    return F.lower(F.translate(_col(c), "\u03a3,", "\u03c3"))


def source_label(c: Column | str) -> Column:
    """Text between the first '>' and the first '</a>' after it; null when absent or empty."""
    return F.nullif(F.regexp_extract(_col(c), "(?s)>(.*?)</a>", 1), F.lit(""))


def device_family(c: Column | str) -> Column:
    """Leftmost client family name in a source string, or null."""
    return F.nullif(F.regexp_extract(_col(c), "|".join(DEVICE_NAMES), 0), F.lit(""))


def first_url(c: Column | str) -> Column:
    """Leftmost http:// or https:// link (case-sensitive scheme) with its non-space tail."""
    return F.nullif(F.regexp_extract(_col(c), FIRST_URL_PATTERN, 0), F.lit(""))


def encode_wire(text: Column | str, location: Column | str, source: Column | str) -> Column:
    """``text ~@ location ~@ source`` with line feeds deleted from the text; null location is 'None'."""
    return F.concat(
        F.replace(_col(text), F.lit("\n"), F.lit("")),
        F.lit(WIRE_JOIN),
        F.coalesce(_col(location), F.lit(MISSING_LOCATION)),
        F.lit(WIRE_JOIN),
        _col(source),
    )


def wire_field(value: Column | str, position: int) -> Column:
    """Piece ``position`` (0-based) of a wire record split on '~@', spaces trimmed; null when missing."""
    return F.trim(F.get(F.split(_col(value), WIRE_SPLIT), position))


def space_tokens(c: Column | str) -> Column:
    """Tokens of a text split on single space characters (empty tokens kept)."""
    return F.split(_col(c), " ")

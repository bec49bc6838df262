"""Column expressions for normalizing text and splitting it into lines and words.

Whitespace is ASCII only: space, tab, LF, VT, FF and CR, matching ``\\s`` in Spark.
Case, punctuation and Unicode normalization form are always preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimming removes spaces and all control characters below U+0020.
TRIM_CHARACTERS = "".join(map(chr, range(0x21)))
LINE_END_PATTERN = r"\r\n|\r|\n"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing characters up to and including U+0020."""
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def words(text: Column | str) -> Column:
    """Trim the text and split it on whitespace. Blank text has no words; null stays null."""
    return F.regexp_extract_all(trim(text), F.lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.greatest(F.array_size(words(text)), F.lit(0))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text, r"\s+", " ")


def join_lines(text: Column | str) -> Column:
    """Replace each line ending with a single space."""
    return F.regexp_replace(text, LINE_END_PATTERN, " ")


def split_lines(text: Column | str) -> Column:
    """Split text into lines, dropping line endings. A trailing line ending adds no empty line."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^\r\n]*)(?:{LINE_END_PATTERN}|\z)"), 1
    )


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, stripping a leading BOM and replacing malformed sequences with U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), r"\A\uFEFF", "")

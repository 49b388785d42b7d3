"""Line and word splitting with exact, byte-preserving rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, LF or CR.
LINE_BREAK = r"\r\n|\n|\r"
# The numbered-file rule: the last path segment is ASCII digits then ".txt".
NUMBERED_NAME = r"(?:^|/)([0-9]+)\.txt$"


def split_lines(text: Column) -> Column:
    """Lines of ``text`` without terminators; a final terminator adds no line.

    An empty text gives an empty array; blank lines in the middle stay as
    empty strings.
    """
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    # drop the single empty piece that follows a final terminator (or an empty text)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
    return F.when(n == 1, F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(parts)) \
        .otherwise(trimmed)


def lines_of_parts(parts: Column, text: Column) -> Column:
    """Lines from the pieces of ``text`` split at line breaks (see ``split_lines``)."""
    n = F.size(parts)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
    return F.when(n == 1, F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(parts)) \
        .otherwise(trimmed)


def split_words(line: Column) -> Column:
    """Words of a line: split at every single space, empty pieces dropped."""
    return F.filter(F.split(line, " ", -1), lambda w: w != F.lit(""))


def split_tabs(line: Column) -> Column:
    """Fields of a line split at every tab, keeping all empty fields."""
    return F.split(line, "\t", -1)


def numbered_doc_id(path: Column) -> Column:
    """The document id of a numbered file name (``.../<digits>.txt``), else null."""
    digits = F.regexp_extract(path, NUMBERED_NAME, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))

"""Helpers for matching, cleaning and tokenizing document text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName, as_column

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
WHITESPACE_CHARS = " \t\r\n"

# Java regex flags for line patterns: ASCII case-insensitive, multiline ^ and $, and LF as the only line terminator.
LINE_FLAGS = "(?imd)"


def literal_pattern(text: str) -> str:
    """Build a Java regex that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def any_of_pattern(literals: Iterable[str]) -> str:
    """Build a Java regex that matches any of ``literals``."""
    return "(?:" + "|".join(literal_pattern(literal) for literal in literals) + ")"


def skip_lines_pattern(stop_pattern: str) -> str:
    """Build a regex that skips whole lines until one starts with a match of ``stop_pattern``.

    Testing ``stop_pattern`` once per line is several times faster than searching for it at every character.
    """
    return rf"(?:(?!{stop_pattern}).*\n)*+"


def continuation_lines_pattern(stop_pattern: str) -> str:
    """Build a regex that matches subsequent lines, each with its leading LF, until one starts with ``stop_pattern``."""
    return rf"(?:\n(?!{stop_pattern}).*)*+"


def tokenize(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens of Unicode letters and numbers, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text has a non-blank line; false for null."""
    return F.coalesce(as_column(text).rlike(r"[^ \t\r\n]"), F.lit(False))


def clean_lines(text: ColumnOrName) -> Column:
    """Trim spaces, tabs and CR from each line and remove blank lines."""
    needs_cleanup = reduce(
        or_,
        (
            F.contains(text, F.lit(substring))
            for substring in ("\r", "\t", " \n", "\n ", "\n\n")
        ),
    )
    # The lookbehind anchors each attempt at the start of a whitespace run, which keeps the search linear.
    line_break_pattern = r"(?<![ \t\r])[ \t\r]*+\n[ \t\r\n]*+"
    return F.btrim(
        F.when(
            needs_cleanup, F.regexp_replace(text, line_break_pattern, "\n")
        ).otherwise(as_column(text)),
        F.lit(WHITESPACE_CHARS),
    )


def join_lines(lines: ColumnOrName) -> Column:
    """Join wrapped lines into a single trimmed line."""
    return F.btrim(F.replace(lines, F.lit("\n"), F.lit(" ")), F.lit(WHITESPACE_CHARS))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Unlike ``nullif``, this evaluates ``text`` once even in lambdas and branches."""
    return F.get(F.array_remove(F.array(text), ""), 0)

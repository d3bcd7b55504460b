"""Tokens and word counts over raw text, kept exactly as stored.

Text is cut into lines at ``\\r\\n``, ``\\n`` or ``\\r`` (a terminator at the
very end adds no extra line) and each line into tokens at every single
space, so repeated spaces give empty tokens and an empty line gives one
empty token.  Case, punctuation and Unicode are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\n|\r"


def lines(text: Column) -> Column:
    """Array of the lines of ``text``; an empty text has no lines."""
    body = _without_final_break(text)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def _without_final_break(text: Column) -> Column:
    n = F.length(text)
    return (
        F.when(text.endswith(F.lit("\r\n")), F.left(text, n - 2))
        .when(text.endswith(F.lit("\n")) | text.endswith(F.lit("\r")), F.left(text, n - 1))
        .otherwise(text)
    )


def tokens(text: Column) -> Column:
    """Array of the space-separated tokens of every line of ``text``.

    Every line break becomes one space (``\\r\\n`` first, then ``\\n`` and
    ``\\r``, each a literal replace), so a single split on the space
    character gives the tokens of all lines.  No regular expression runs
    over the text.
    """
    body = _without_final_break(text)
    for brk in ("\r\n", "\n", "\r"):
        body = F.replace(body, F.lit(brk), F.lit(" "))
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, " ", -1))


def line_tokens(line: Column) -> Column:
    """Tokens of one line: split on every single space."""
    return F.split(line, " ", -1)


def count_tokens(token_arrays: DataFrame, column: str = "tokens") -> DataFrame:
    """Occurrences per distinct token; counts are combined map-side first."""
    return token_arrays.select(F.explode(column).alias("word")).groupBy("word").count()


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    return count_tokens(docs.select(tokens(F.col(text_col)).alias("tokens")))


def format_count_line(word: Column, count: Column) -> Column:
    """``word<TAB>count``: tokens hold no line breaks, so one line per word."""
    return F.concat(word, F.lit("\t"), count.cast("string"))


def parse_count_line(line: Column) -> tuple[Column, Column]:
    """Inverse of :func:`format_count_line` (the count follows the last tab)."""
    # (?s): a token may hold characters that count as line ends, such as U+0085
    pattern = r"(?s)^(.*)\t([0-9]+)$"
    return F.regexp_extract(line, pattern, 1), F.regexp_extract(line, pattern, 2).cast("bigint")

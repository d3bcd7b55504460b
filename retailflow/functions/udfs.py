"""Python functions for the rare logic that has no built-in expression.

They are vectorized (pandas over Arrow batches) and null-preserving, and
are built as closures so executors unpickle them without importing
this package.  Library code prefers the native expression next to each.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per mile.
KM_PER_MILE = 1.60934


def miles_to_km_udf():
    """A float-returning pandas UDF: miles times 1.60934."""

    def convert(miles: pd.Series) -> pd.Series:
        return (miles.astype("float64") * KM_PER_MILE).astype("float32")

    return F.pandas_udf(convert, "float")


def miles_to_km(miles: Column) -> Column:
    """The same conversion as a native expression (stays in generated code)."""
    return (miles.cast("double") * F.lit(KM_PER_MILE)).cast("float")


def squared_udf():
    """A Python function declared without a return type: its result is text."""

    def square(value):
        return None if value is None else value * value

    return F.udf(square, useArrow=True)


def plain_name_udf():
    """A text-returning pandas UDF: names in lower case, without accents and extra spaces.

    Spark has no function that decomposes characters.  The table of combining
    marks is built once per task, then each batch takes three passes.
    """

    def simplify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = dict.fromkeys(c for c in range(sys.maxunicode + 1) if unicodedata.combining(chr(c)))
        for names in batches:
            bare = names.str.normalize("NFD").str.translate(marks).str.lower()
            yield bare.str.replace(" +", " ", regex=True).str.strip(" ")

    # Spark reads the kind of function from its type hints.
    simplify.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(simplify, "string")

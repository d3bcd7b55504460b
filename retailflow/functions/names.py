"""Display forms of names and name prefixes, as SQL and Python functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def name_forms(name: Column) -> dict[str, Column]:
    """Capitalized, upper, lower, blank-collapsed and first-word forms."""
    clean = F.trim(F.regexp_replace(name, " +", " "))
    return {
        "name_title": F.initcap(name),
        "name_upper": F.upper(name),
        "name_lower": F.lower(name),
        "name_clean": clean,
        "first_word": F.substring_index(clean, " ", 1),
    }


def register_sql_prefix(spark: SparkSession, function_name: str, prefix: str = "Mr ") -> str:
    """A SQL function stored in the catalog: ``prefix || name`` (null stays null)."""
    literal = prefix.replace("'", "''")
    spark.sql(f"CREATE OR REPLACE FUNCTION {function_name}(n STRING) RETURNS STRING RETURN '{literal}' || n")
    return function_name


def register_python_prefix(spark: SparkSession, function_name: str, prefix: str = "Mr ") -> str:
    """A vectorized Python function callable from SQL: ``prefix + name``.

    It is a pandas UDF (Arrow batches, not one Python call per row) built as
    a closure, so executors unpickle it without importing this package.
    """
    def add_prefix(names: pd.Series) -> pd.Series:
        out = prefix + names.fillna("")
        return out.where(names.notna(), None)

    spark.udf.register(function_name, F.pandas_udf(add_prefix, "string"))
    return function_name

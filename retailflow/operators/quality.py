"""Named data-quality rules: keep, drop, quarantine and count.

A rule set maps a rule name to a SQL predicate, for example
``{"valid_id": "sales_id IS NOT NULL"}``.  A row passes a rule only when the
predicate is true; a predicate that evaluates to null fails, so a missing
value never slips through a comparison such as ``quantity > 0``.

All checks are plain Catalyst expressions, so they run inside whole-stage
codegen next to the scan and push nothing through Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, str]

# The sales feed rules.  Names are part of the output: quarantined rows and
# reports carry them exactly as spelled here.
SALES_RULES: dict[str, str] = {
    "valid_id": "sales_id IS NOT NULL",
    "valid_price": "price_per_unit > 0",
    "valid_quanity": "quantity > 0",
}
CUSTOMER_RULES: dict[str, str] = {"valid_id": "customer_id IS NOT NULL"}
PRODUCT_RULES: dict[str, str] = {"valid_id": "product_id IS NOT NULL"}


def passes(predicate: str) -> Column:
    """True when the predicate holds; null counts as a failure."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond


def failed_rules(rules: Rules) -> Column:
    """Array of the names of the failed rules, in rule order; empty if none."""
    flags = [F.when(~passes(p), F.lit(name)) for name, p in rules.items()]
    return F.array_compact(F.array(*flags))


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the rows that pass every rule."""
    return df.filter(all_pass(rules))


def quarantine(df: DataFrame, rules: Rules, column: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined); quarantined rows list their failures.

    Both outputs come from one projection, so a caller that persists ``df``
    (or writes both sides from one cached batch) evaluates the rules once.
    """
    tagged = df.withColumn(column, failed_rules(rules))
    kept = tagged.filter(F.size(column) == 0).drop(column)
    bad = tagged.filter(F.size(column) > 0)
    return kept, bad


def failure_count_columns(rules: Rules) -> list[Column]:
    return [F.count_if(~passes(p)).alias(name) for name, p in rules.items()]


def failure_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule: ``rule`` and ``failed`` (rows failing that rule).

    One aggregate pass with a partial aggregate per task, then an unpivot of
    the single result row.
    """
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *failure_count_columns(rules))
    return wide.unpivot("__rows", list(rules), "rule", "failed").select(
        "rule", F.col("failed").cast("bigint").alias("failed"), F.col("__rows").alias("checked")
    )


def observe_failures(df: DataFrame, rules: Rules, name: str = "quality") -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counters that fill in when ``df`` is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *failure_count_columns(rules)), obs

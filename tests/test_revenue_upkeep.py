"""Revenue and upkeep jobs against reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from retailflow.operators.snapshots import diff_rows
from retailflow.plans import spend_model
from retailflow.sources import tables


def test_diff_of_a_version_with_itself_and_null_keys(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (None, "x"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (None, "y"), (3, "c")], "k int, v string")
    assert diff_rows(old, old, "k").isEmpty()
    got = {tuple(r) for r in diff_rows(old, new, "k").collect()}
    assert got == {
        ("changed", 1, "a", 2, 1), ("changed", None, "x", 1, 0), ("changed", None, "y", 0, 1),
        ("removed", 2, "b", 1, 0), ("added", 3, "c", 0, 1),
    }


def test_gaps_are_filled_by_the_model(spark, base):
    got = spend_model.spend_gap_fill(spark, base)
    profiles = tables.read_table(spark, base, "shopper_profiles")
    assert got.count() == profiles.select("shopper_id").distinct().count()
    assert got.filter("(source = 'unknown') <> (yearly_amount_spent is null)").isEmpty()
    labeled = spend_model.assemble(spend_model.training_rows(spark, base))
    gaps = profiles.filter(F.col(spend_model.LABEL).isNull()).dropna(subset=spend_model.FEATURES).fillna(0.0, [spend_model.LABEL])
    want = {r.shopper_id: r.prediction for r in spend_model.fit(labeled).transform(spend_model.assemble(gaps)).collect()}
    have = {r.shopper_id: r[1] for r in got.filter("source = 'predicted'").collect()}
    assert have.keys() == want.keys() and all(abs(have[k] - want[k]) < 1e-6 for k in want)

"""The command-line runner resolves a job and writes its result."""

from __future__ import annotations

import pytest

from retailflow.__main__ import main, resolve
from retailflow.plans import people

from conftest import data_dir, multiset


def test_resolve():
    assert resolve("plans.people:bank_high_balance") is people.bank_high_balance
    with pytest.raises(SystemExit):
        resolve("plans.people")


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "result")
    main(["plans.people:bank_high_balance", data_dir("sf0.01"), out])
    got = spark.read.parquet(out)
    assert multiset(got.collect()) == multiset(people.bank_high_balance(spark, data_dir("sf0.01")).collect())

"""Names, bank profiles, app order documents, word counts and the spend model."""

from __future__ import annotations

import numpy as np
import pytest

from retailflow.plans import app_orders as a
from retailflow.plans import app_orders_sql as aq
from retailflow.plans import people as p
from retailflow.plans import people_sql as pq
from retailflow.plans import spend_model as m
from retailflow.plans import words as w

from conftest import assert_matches_sql, data_dir, duck_rows

CASES = [
    (p.customer_name_forms, pq.CUSTOMER_NAME_FORMS_SQL),
    (p.customer_name_prefix, pq.CUSTOMER_NAME_PREFIX_SQL),
    (p.bank_age_profile, pq.BANK_AGE_PROFILE_SQL),
    (p.bank_high_balance, pq.BANK_HIGH_BALANCE_SQL),
    (w.word_count, pq.WORD_COUNT_SQL),
    (m.spend_features, pq.SPEND_FEATURES_SQL),
    (a.app_orders_dedup, aq.APP_ORDERS_DEDUP_SQL),
    (a.customer_order_lists, aq.CUSTOMER_ORDER_LISTS_SQL),
    (a.order_item_flags, aq.ORDER_ITEM_FLAGS_SQL),
    (a.app_orders_flatten_batch, aq.APP_ORDERS_FLATTEN_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_bank_under20_extract(spark):
    base = data_dir("sf0.01")
    got = [tuple(r) for r in p.bank_under20_extract(spark, base).collect()]
    _, rows = duck_rows("SELECT * FROM bank_accounts WHERE age < 20", base)
    assert len(got) == min(10, len(rows))
    for r in set(got):
        assert got.count(r) <= rows.count(r)


def test_spend_regression_matches_least_squares(spark):
    base = data_dir("sf0.01")
    _, rows = duck_rows(
        "SELECT avg_session_length, time_on_app, time_on_website, length_of_membership, yearly_amount_spent "
        "FROM shopper_profiles WHERE yearly_amount_spent IS NOT NULL AND avg_session_length IS NOT NULL "
        "AND time_on_app IS NOT NULL AND time_on_website IS NOT NULL AND length_of_membership IS NOT NULL", base)
    x = np.array([[1.0, *r[:4]] for r in rows])
    y = np.array([r[4] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.value for r in m.spend_regression(spark, base).collect()}
    want = dict(zip(["intercept", *m.FEATURES], beta))
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6 * max(1.0, abs(v)), (k, got[k], v)
    res = m.spend_residuals(spark, base).collect()
    assert len(res) == len(rows)
    assert abs(sum(r.residual for r in res)) < 1e-6 * len(res)
    for r in res[:50]:
        assert abs(r.label - r.prediction - r.residual) < 1e-9


def _reference_tokens(text):
    import re

    if text is None or text == "":
        return []
    body = re.sub(r"(\r\n|\n|\r)\Z", "", text)
    out = []
    for line in re.split(r"\r\n|\n|\r", body):
        out.extend(line.split(" "))
    return out


def test_tokens_match_line_then_space_split(spark):
    from pyspark.sql import functions as F

    from retailflow.functions import text

    # made-up texts with every kind of line break, blank runs and empty lines
    samples = ["a b", "a  b\n", "x\r\ny\rz\n\n", "\n", "  lead", "trail  ", "é ü\r\n\r\n", "one", None, "",
               "tab\there", "a\n\nb", "end\r"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(text.tokens(F.col("t"))).collect()]
    for s, toks in zip(samples, got):
        assert (toks or []) == _reference_tokens(s), (s, toks)
    lines = [r[0] for r in df.select(text.lines(F.col("t"))).collect()]
    for s, ls in zip(samples, lines):
        want = [] if not s else __import__("re").split(r"\r\n|\n|\r", __import__("re").sub(r"(\r\n|\n|\r)\Z", "", s))
        assert (ls or []) == want, (s, ls)

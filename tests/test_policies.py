"""Column masks and row filters on rows the tests build."""

from __future__ import annotations

from retailflow.functions import policies

ORDERS = "order_id long, user_id string, payment_method string"


def test_mask_depends_on_exact_group_membership(spark):
    # made-up viewers and groups
    groups = spark.createDataFrame(
        [("a@example.com", "Admin"), ("b@example.com", "admin"), ("a@example.com", "Admin")], "email string, group_name string"
    )
    orders = spark.createDataFrame([(1, "U1", "UPI"), (2, None, "PayPal")], ORDERS)
    admin = policies.mask_column(orders, "user_id", groups, "a@example.com", "Admin").collect()
    other = policies.mask_column(orders, "user_id", groups, "b@example.com", "Admin").collect()
    assert [r.user_id for r in admin] == ["U1", None]
    assert [r.user_id for r in other] == ["*****", "*****"]
    assert len(admin) == 2


def test_row_filter_matches_exactly_and_never_repeats(spark):
    # made-up grants, with a repeated grant, a case variant and a null category
    grants = spark.createDataFrame(
        [("UPI", "v@example.com"), ("UPI", "v@example.com"), ("paypal", "v@example.com"), (None, "v@example.com"),
         ("PayPal", "w@example.com")],
        "payment_category string, email string",
    )
    orders = spark.createDataFrame(
        [(1, "U1", "UPI"), (2, "U2", "PayPal"), (3, "U3", None), (4, "U4", "UPI "), (1, "U1", "UPI")], ORDERS
    )
    seen = policies.row_filter(orders, "payment_method", grants, "payment_category", "v@example.com").collect()
    assert sorted(r.order_id for r in seen) == [1, 1]
    assert policies.row_filter(orders, "payment_method", grants, "payment_category", "nobody@example.com").count() == 0

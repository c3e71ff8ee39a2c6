import pytest

from tessera.plans import orders as q

from conftest import duck_over
from helpers import assert_same

CASES = [
    (q.order_value_by_item, q.ORDER_VALUE_BY_ITEM_SQL),
    (q.item_demand_full_outer, q.ITEM_DEMAND_FULL_OUTER_SQL),
    (q.orders_with_known_items, q.ORDERS_WITH_KNOWN_ITEMS_SQL),
    (q.orders_with_unknown_items, q.ORDERS_WITH_UNKNOWN_ITEMS_SQL),
    (q.order_quantity_profile, q.ORDER_QUANTITY_PROFILE_SQL),
    (q.order_quantity_scaled, q.ORDER_QUANTITY_SCALED_SQL),
    (q.order_daily_revenue, q.ORDER_DAILY_REVENUE_SQL),
    (q.order_rows_to_cells, q.ORDER_ROWS_TO_CELLS_SQL),
    (q.item_names_in_range, q.ITEM_NAMES_IN_RANGE_SQL),
    (q.customer_retention, q.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    con = duck_over(data_dir, ["order_rows", "item_catalog"])
    assert_same(fn(spark, data_dir), con, sql)


def test_item_cells_round_trip(spark, small_dir):
    import struct
    got = {(r.row_key, r.qualifier): r.value_hex for r in q.item_cells_export(spark, small_dir).collect()}
    items = spark.read.parquet(f"{small_dir}/item_catalog.parquet").collect()
    for it in items:
        if it.item_name is not None:
            assert bytes.fromhex(got[(it.item_id, "ITEMNAME")]).decode("utf-8") == it.item_name
        else:
            assert (it.item_id, "ITEMNAME") not in got
        if it.price is not None:
            assert struct.unpack(">d", bytes.fromhex(got[(it.item_id, "PRICE")]))[0] == it.price
        else:
            assert (it.item_id, "PRICE") not in got


def test_retention_by_cohort(spark, tmp_path):
    orders = [
        ("1", "ann", "2024-03-04"), ("2", "ann", "2024-03-10"), ("3", "ann", "3/18/24"), ("4", "bo", "2024-03-06"),
        ("5", "cy", "2024-03-11"), ("6", "cy", "no day"), ("7", None, "2024-03-04"), ("8", "di", None),
    ]
    spark.createDataFrame(orders, "order_id string, customer_id string, order_date string").write.parquet(f"{tmp_path}/order_rows.parquet")
    got = {(str(r.cohort_week), *r[1:]) for r in q.customer_retention(spark, str(tmp_path)).collect()}
    assert got == {("2024-03-04", 0, 2, 2, 3), ("2024-03-04", 2, 2, 1, 1), ("2024-03-11", 0, 1, 1, 1)}

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import interface_log as il
from tessera.plans import packages as pk

from conftest import duck_over
from helpers import assert_same, rows_of

SQL_CASES = [
    (pk.package_listing_sql, pk.PACKAGE_LISTING_SQL),
    (pk.package_distinct_profiles, pk.PACKAGE_DISTINCT_PROFILES_SQL),
    (pk.package_orphan_details, pk.PACKAGE_ORPHAN_DETAILS_SQL),
    (pk.package_detail_conflicts, pk.PACKAGE_DETAIL_CONFLICTS_SQL),
    (pk.package_daily_orders, pk.PACKAGE_DAILY_ORDERS_SQL),
    (il.interface_calls_by_name_sql, il.INTERFACE_CALLS_BY_NAME_SQL),
    (il.interface_query_dates, il.INTERFACE_QUERY_DATES_SQL),
]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_dir, fn, sql):
    con = duck_over(data_dir, ["package_base", "package_detail", "interface_log"])
    assert_same(fn(spark, data_dir), con, sql)


def test_enrichment_picks_one_joined_row_per_id(spark, data_dir, tmp_path):
    con = duck_over(data_dir, ["package_base", "package_detail"])
    cols = pk.RESULT_COLUMNS
    sql = f"""SELECT DISTINCT b.detailid AS id, {", ".join("b." + c for c in pk.BASE_FIELDS)},
              {", ".join("d." + c for c in pk.DETAIL_FIELDS)}
              FROM package_base b JOIN package_detail d ON b.detailid = d.id"""
    allowed = defaultdict(set)
    for r in con.execute(sql).fetchall():
        allowed[r[0]].add(tuple(r))
    got = pk.package_enrichment(spark, data_dir, table="pkg_result_test", root=str(tmp_path)).collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(allowed)
    for r in got:
        assert tuple(r[c] for c in cols) in allowed[r.id]
    # a second run replaces the table instead of adding to it
    again = pk.package_enrichment(spark, data_dir, table="pkg_result_test", root=str(tmp_path))
    assert again.count() == len(ids)


def _log(data_dir):
    return pq.read_table(f"{data_dir}/interface_log.parquet").to_pylist()


def test_day_export(spark, data_dir, tmp_path):
    day = "20240315"
    rows = [r for r in _log(data_dir) if r["dt"] == day]
    by_id = defaultdict(set)
    for r in rows:
        by_id[r["trans_id"]].add(tuple(r[c] for c in il.PAYLOAD_COLUMNS))
    out = tmp_path / "cells"
    got = il.interface_day_export(spark, data_dir, day, out_path=str(out), files=3).collect()
    cells = defaultdict(dict)
    for c in got:
        assert c.family == "info"
        assert c.qualifier not in cells[c.row_key]
        cells[c.row_key][c.qualifier] = c.value
    assert set(cells) <= set(by_id)
    for tid, variants in by_id.items():
        recs = [{q: v for q, v in zip(il.PAYLOAD_COLUMNS, var) if v is not None} for var in variants]
        if any(recs):
            assert cells[tid] in recs
    for f in out.glob("*.parquet"):
        keys = [(r["row_key"], r["family"], r["qualifier"]) for r in pq.read_table(f).to_pylist()]
        assert keys == sorted(keys)


def test_partition_batches(spark, small_dir, tmp_path):
    folder = tmp_path / "store"
    sent = il.interface_day_to_store(spark, small_dir, "20240315", folder=str(folder), batch_size=7)
    exported = il.day_cells(il.day_partition(spark, small_dir, "20240315")).select("row_key", "qualifier", "value")
    assert rows_of(sent) == rows_of(exported)
    sizes = [len(r.records) for r in spark.read.json(str(folder)).select("records").collect()]
    assert len(sizes) > 1 and max(sizes) == 7


def test_daily_orders_keep_packages_and_days_without_orders(spark):
    """Made-up orders on two days, one of them only for a package that the catalogue lacks."""
    orders = [
        ("p1", "2024-03-01 10:00:00", "A"), ("p1", "2024-03-01 11:00:00", "A"), ("p1", "2024-03-01 12:00:00", None),
        ("gone", "2024-03-05 10:00:00", "B"), (None, "2024-03-01 10:00:00", "C"), ("p2", "yesterday", "C"), ("p2", None, "C"),
    ]
    base = spark.createDataFrame(orders, "detailid string, create_time string, dataprovince string")
    detail = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "id string")
    got = {(r.id, str(r.day)): (r.orders, r.provinces) for r in pk.daily_orders(base, detail).collect()}
    assert got == {("p1", "2024-03-01"): (3, 1), ("p1", "2024-03-05"): (0, 0), ("p2", "2024-03-01"): (0, 0), ("p2", "2024-03-05"): (0, 0)}

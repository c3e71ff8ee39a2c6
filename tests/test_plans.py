"""Physical plans: filters reach the scan, no Python in column-only jobs, top-k limited per task."""

from tessera.plans import commands, orders, sensor_cells


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(orders.order_value_by_item(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id), GreaterThan(customer_id,C0000002)" in plan
    plan = _plan(sensor_cells.scan_alert_family(spark, small_dir))
    assert "EqualTo(family,alert)" in plan and "EqualTo(qualifier,psi)" in plan
    plan = _plan(sensor_cells.scan_key_range(spark, small_dir))
    assert "GreaterThanOrEqual(row_key,TANKFIELD_3/10/24)" in plan and "LessThan(row_key,TANKFIELD_3/11/24)" in plan


def test_projection_is_pruned(spark, small_dir):
    plan = _plan(orders.order_value_by_item(spark, small_dir))
    assert "order_date" not in plan


def test_no_python_in_column_jobs(spark, small_dir):
    for df in (
        sensor_cells.sensor_rows(spark, small_dir),
        sensor_cells.decode_binary_cells(spark, small_dir),
        orders.item_cells_export(spark, small_dir),
        commands.latest_value(spark, small_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = commands.zset_top_k(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan

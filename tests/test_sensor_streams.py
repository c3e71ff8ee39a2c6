"""Sensor streams equal the batch result however the input is split, and after a restart."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import sensor_lines as batch
from tessera.plans.sensor_lines import MEASURES
from tessera.sources.tables import stream_folder
from tessera.streaming import sensors as s


def _split_source(data_dir, folder, parts):
    table = pq.read_table(f"{data_dir}/sensor_lines.parquet")
    n = table.num_rows
    step = max(1, n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, n if i == parts - 1 else step)
        path = folder / f"part-{i:03d}.parquet"
        files.append((path, chunk))
    return files


def _expected_cells(spark, data_dir):
    parsed = batch.parse_sensor_lines(spark.read.parquet(f"{data_dir}/sensor_lines.parquet"))
    cells = s.reading_cells(parsed)
    latest = cells.groupBy("row_key", "family", "qualifier").agg(F.max(F.struct("arrived_at", "line_id", "value")).alias("l"))
    return {(r.row_key, r.family, r.qualifier): r.l.value for r in latest.collect()}


def _eq(a, b):
    return (math.isnan(a) and math.isnan(b)) if isinstance(a, float) and math.isnan(a) else a == b


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_split_and_restart(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    src = tmp_path / "src"
    src.mkdir()
    files = _split_source(data_dir, src, 4)
    schema = spark.read.parquet(f"{data_dir}/sensor_lines.parquet").schema
    ingest = s.SensorIngest(spark, str(tmp_path / "ingest"))
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    ingest.start(stream_folder(spark, str(src), schema, max_files_per_trigger=1)).awaitTermination()
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    ingest.start(stream_folder(spark, str(src), schema, max_files_per_trigger=1)).awaitTermination()
    got = {(r.row_key, r.family, r.qualifier): r.value for r in ingest.current_cells().collect()}
    want = _expected_cells(spark, data_dir)
    assert set(got) == set(want)
    assert all(_eq(got[k], want[k]) for k in want)
    assert ingest.quarantined().count() > 0
    # a replayed batch overwrites its own folder instead of adding rows
    before = spark.read.parquet(ingest.store).count()
    ingest.write_batch(spark.read.parquet(str(files[0][0])), 0)
    assert spark.read.parquet(ingest.store).count() == before


def test_ingest_stores_one_row_for_each_line(spark, tmp_path):
    # made-up readings, one of them cut short
    lines = ["P1,3/10/14,1:01,1,2,3,4,4.5,6", "P1,3/10/14,1:01,7,8,9,10,95,12", "P2,3/10/14,1:02,1,1,1,1,NaN,1", "P1,broken"]
    rows = [(i, f"2014-03-10 0{i}:00:00", line) for i, line in enumerate(lines)]
    arrived = spark.createDataFrame(rows, "line_id long, arrived_at string, line string").withColumn("arrived_at", F.to_timestamp("arrived_at"))
    ingest = s.SensorIngest(spark, str(tmp_path / "ingest"))
    ingest.write_batch(arrived.where("line_id <> 0"), 0)
    ingest.write_batch(arrived.where("line_id = 0"), 1)  # comes late: its alert stays, its other values are outdated
    assert spark.read.parquet(ingest.store).count() == len(lines)
    data = {("P1_3/10/14 1:01", "data", m): float(v) for m, v in zip(MEASURES, (7, 8, 9, 10, 95, 12))}
    want = data | {("P1_3/10/14 1:01", "alert", "psi"): 4.5}
    for _ in range(2):
        cells = {(r.row_key, r.family, r.qualifier): r.value for r in ingest.current_cells().collect()}
        assert {k: v for k, v in cells.items() if k[0].startswith("P1")} == want and len(cells) == len(want) + 6
        assert [(r.line_id, r.line, r.reason) for r in ingest.quarantined().collect()] == [(3, "P1,broken", "short")]
        ingest.batches.compact(ingest._latest, 1, "cell")


def test_alert_stream_matches_batch(spark, small_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _split_source(small_dir, src, 3)
    schema = spark.read.parquet(f"{small_dir}/sensor_lines.parquet").schema
    out, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    pq.write_table(files[0][1], files[0][0])
    s.start_alert_stream(stream_folder(spark, str(src), schema), out, ck).awaitTermination()
    for path, chunk in files[1:]:
        pq.write_table(chunk, path)
    s.start_alert_stream(stream_folder(spark, str(src), schema), out, ck).awaitTermination()
    got = sorted(tuple(r) for r in s.read_alerts(spark, out).collect())
    want = sorted(tuple(r) for r in batch.sensor_alerts(spark, small_dir).collect())
    assert got == want


def test_registered_stream_queries(spark, small_dir):
    assert s.sensor_stream_alerts(spark, small_dir).count() == batch.sensor_alerts(spark, small_dir).count()
    assert s.sensor_stream_ingest(spark, small_dir).count() == len(_expected_cells(spark, small_dir))

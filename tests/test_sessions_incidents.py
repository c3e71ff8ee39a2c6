"""Browsing sessions and low-pressure incidents from text files, against plain Python. All lines are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.plans import access_log
from tessera.sinks import batches
from tessera.sources.tables import read_text_lines
from tessera.streaming.sensors import PressureWatch

MINUTE = 60_000


def plain_sessions(visits: list[tuple]) -> set[tuple]:
    found = set()
    for subscriber in {v[0] for v in visits}:
        run = []
        for _, ms, host in sorted((v for v in visits if v[0] == subscriber), key=lambda v: v[1]) + [(None, None, None)]:
            if run and (ms is None or ms - run[-1][0] > 30 * MINUTE):
                found.add((subscriber, run[0][0], run[-1][0], len(run), len({h for _, h in run if h})))
                run = []
            run.append((ms, host))
    return found


@pytest.mark.parametrize("partitions", [1, 8])
def test_sessions_of_a_busy_subscriber(spark, partitions):
    draw = random.Random(5)
    visits = [(draw.choice(["busy", "busy", "a", "b", ""]), draw.randrange(3000) * MINUTE // 2, draw.choice(["x", "y", "z", "", None])) for _ in range(900)]
    visits += visits[::9] + [("edge", 0, "x"), ("edge", 30 * MINUTE, "x"), ("edge", 60 * MINUTE + 1, "x"), ("far", -(2**63), "x"), ("far", 2**63 - 1, "x")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = access_log.sessions(spark.createDataFrame(visits, "subscriber string, epoch_ms long, host string"))
    assert {tuple(r) for r in found.collect()} == plain_sessions(visits)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sessions_from_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_bytes(b"0\ts1\tm\thost\r\nbad\ts1\n\n 60000 \ts1\tm\tother\r5")
    (tmp_path / "in" / "b.log").write_bytes(b"120000\ts1\n9000000\ts1\tm\t\n")
    found, quarantine, counts = access_log.import_sessions(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == {("s1", 0, 120000, 3, 2), ("s1", 9000000, 9000000, 1, 0)}
    assert {(r.line, r.reason) for r in quarantine.collect()} == {("bad\ts1", "non_numeric"), ("", "empty"), ("5", "one_field")}
    assert counts == {"lines": 7, "bad_lines": 3}


def reading(minute: int, psi, sensor: str = "S") -> str:
    return f"{sensor},3/1/24,{10 + minute // 60}:{minute % 60:02d},1,1,1,1,{psi},1"


def incidents(watch: PressureWatch) -> set[tuple]:
    minute = lambda t: (t - dt.datetime(2024, 3, 1, 10)) // dt.timedelta(minutes=1)
    return {(r.resid, minute(r.started), minute(r.ended), r.low_minutes, r.lowest_psi) for r in watch.incidents().collect()}


def test_late_files_split_and_join_incidents(spark, tmp_path, monkeypatch):
    """Every second batch folds the earlier ones into a snapshot; each start goes on where the last one stopped."""
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    folder = tmp_path / "in"
    folder.mkdir()
    watch = PressureWatch(spark, str(tmp_path / "watch"))

    def arrive(name: str, lines: list[str]) -> set[tuple]:
        (folder / name).write_text("\n".join(lines))
        watch.start(str(folder)).awaitTermination()
        return incidents(watch)

    first = [reading(0, 4), reading(5, 3), reading(9, 5.0), reading(12, 4.5), reading(12, 9), reading(3, 1, "T"), "short,line"]
    assert arrive("a.csv", first) == {("S", 0, 5, 2, 3.0), ("S", 12, 12, 1, 4.5), ("T", 3, 3, 1, 1.0)}
    assert arrive("b.csv", [reading(2, 6), reading(2, "NaN")]) == {("S", 0, 0, 1, 4.0), ("S", 5, 5, 1, 3.0), ("S", 12, 12, 1, 4.5), ("T", 3, 3, 1, 1.0)}
    assert arrive("c.csv", [reading(9, 2), reading(2, 4.9)]) == {("S", 0, 12, 5, 2.0), ("T", 3, 3, 1, 1.0)}
    assert arrive("d.csv", first) == {("S", 0, 12, 5, 2.0), ("T", 3, 3, 1, 1.0)}
    assert [r.line for r in watch.quarantined().collect()] == ["short,line"] * 2
    assert watch.batches._snapshot("minute")[0] == 1


def test_snapshot_replaces_batches(spark, tmp_path):
    """Rows that a snapshot stands for are no longer read, and a second one builds on the first."""
    store = batches.BatchStore(spark, str(tmp_path / "store"), "key string, n long")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "key string, n long")
    total = lambda r: r.groupBy("key").sum("n").toDF("key", "n")
    held = lambda: sorted(tuple(r) for r in store.rows().collect())
    for batch_id in range(3):
        store.write(rows(("a", 1), ("b", batch_id)), batch_id)
    store.compact(total, 1)
    assert held() == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    store.write(rows(("a", 100)), 0)
    store.compact(total, 1)
    assert held() == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    store.compact(total, 2)
    assert held() == [("a", 3), ("b", 3)]


def test_each_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.log").write_text("0\ts1\tm\thost")
    good = access_log.good_access_lines(read_text_lines(spark, str(tmp_path))).select("row_key")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1

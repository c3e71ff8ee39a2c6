"""Values beyond the usual ranges are handled like any other. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from tessera.operators.cells import TableMapping, cells_to_rows
from tessera.operators.keyed import counter_totals, retention_as_of
from tessera.plans.access_log import good_access_lines
from tessera.plans.messages import decoded
from tessera.plans.people import parse_people


def test_access_times_of_any_64_bit_value(spark):
    times = {
        "0": "19700101000000", "-1": "19691231235959", "1710504000123": "20240315120000", "253402300800000": "100000101000000",
        "-62135596800001": "00001231235959", "9223372036854775807": "2922789940817071255",
    }
    lines = spark.createDataFrame([(i, "f", f"{t}\t10\tx") for i, t in enumerate(times)], "line_id long, source_file string, line string")
    assert {r.date: r.row_key for r in good_access_lines(lines).collect()} == {t: f"10:{text}" for t, text in times.items()}


LOG = "seq long, ts timestamp_ntz, cmd string, key string, field string, value string, amount double, ttl_s long"


def test_far_expiry_and_fractional_counters(spark):
    import datetime as dt

    at = dt.datetime(2024, 3, 1)
    log = spark.createDataFrame(
        [
            (1, at, "EXPIRE", "gone", None, None, None, -(10**12)),
            (2, at, "EXPIRE", "kept", None, None, None, 2 * 10**11),
            (3, at, "INCRBY", "c", None, None, 0.5, None),
            (4, at, "INCRBY", "c", None, None, 0.5, None),
        ],
        LOG,
    )
    alive = {r.key: r.seconds_left for r in retention_as_of(log.where("seq < 3"), "2024-03-01 00:00:10").select("key", "seconds_left").collect()}
    assert alive == {"kept": 2 * 10**11 - 10}
    assert [r.total for r in counter_totals(log).collect()] == [1]


@pytest.mark.parametrize("line,name", [('{"name":"A","age":3}', "A"), ('{"name":"A","age":3} x', None), ('{"name":"A"},{"name":"B"}', None), ("\x01", None)])
def test_only_whole_json_objects_are_people(spark, line, name):
    (row,) = parse_people(spark.createDataFrame([(1, line)], "line_id long, line string")).collect()
    assert row.name == name and row.malformed == (name is None)


def test_invalid_utf8_is_replaced(spark):
    messages = spark.createDataFrame([(bytearray(b"k"), bytearray(b"a\xffb"))], "msg_key binary, msg_value binary")
    assert decoded(messages).first().value == "a�b"


def test_row_key_without_mapped_cells_stays(spark):
    cells = spark.createDataFrame([("a", "f", "other", "1", 1)], "row_key string, family string, qualifier string, value string, version long")
    assert cells_to_rows(cells, TableMapping(key="id", columns={"x": ("f", "x", "text")})).collect() == [("a", None)]

"""Column functions: byte codecs, text rules and glob patterns, on rows the tests build."""

import fnmatch
import math
import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import binary, text

EDGE_DOUBLES = [
    0.0, -0.0, 1.0, -1.0, 1.5, -2.25, 5.0, 4.999999999999999, 0.1, 1e-300, -1e-310, 5e-324, -5e-324,
    2.2250738585072014e-308, 2.225073858507201e-308, 1.7976931348623157e308, -1.7976931348623157e308,
    float("inf"), float("-inf"), float("nan"), 123456789.123456789, 2.0 ** 52, 2.0 ** 53 + 2, 3.0 * 2.0 ** -1060,
]


def _bits(v):
    return struct.pack(">d", v)


def test_double_codec_edges(spark):
    rows = [(v,) for v in EDGE_DOUBLES] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    out = df.select(
        "x", binary.double_to_hex("x").alias("h"), binary.double_from_bytes(binary.double_to_bytes("x")).alias("back")
    ).collect()
    for r in out:
        if r.x is None:
            assert r.h is None and r.back is None
            continue
        want = _bits(r.x).hex() if not math.isnan(r.x) else "7ff8000000000000"
        assert r.h == want, (r.x, r.h, want)
        assert _bits(r.back) == _bits(r.x) or (math.isnan(r.x) and math.isnan(r.back))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=40))
def test_double_codec_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.h for r in df.select(binary.double_to_hex("x").alias("h")).collect()]
    assert got == [_bits(v).hex() for v in values]
    back = df.select(binary.double_from_bytes(binary.double_to_bytes("x")).alias("y")).collect()
    assert [_bits(r.y) for r in back] == [_bits(v) for v in values]


def test_decode_widths_and_ints(spark):
    # made-up byte strings: a 4-byte value, an empty one and two big-endian ints
    rows = [(b"\x01\x02\x03\x04",), (b"",), (struct.pack(">i", -7),), (struct.pack(">i", 2**31 - 1),), (None,)]
    df = spark.createDataFrame(rows, "v binary")
    out = df.select(binary.double_from_bytes("v").alias("d"), binary.int_from_bytes("v").alias("i")).collect()
    assert [r.d for r in out] == [None] * 5
    assert [r.i for r in out] == [16909060, None, -7, 2**31 - 1, None]


def test_java_split_tokens(spark):
    # made-up message values covering the empty, blank, doubled and trailing space cases
    values = ["", "   ", "a", " a  b ", "INFO Info", "emoji 🙂 ok", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.w for r in df.select(text.java_split_tokens("t").alias("w")).collect()]
    want = []
    for v in values:
        if v is None:
            want.append(None)
        elif v == "":
            want.append([""])
        else:
            parts = v.split(" ")
            while parts and parts[-1] == "":
                parts.pop()
            want.append(parts)
    assert got == want


def test_decimal_and_trim(spark):
    # made-up field texts: padded, control characters, NaN, n/a and an empty field
    values = [" 1.5", "2\r", "NaN", "n/a", "", "-3e2", "1d", "inf", "\t7.25 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(text.parse_decimal(text.strip_control("t")).alias("d")).collect()]
    assert got[0] == 1.5 and got[1] == 2.0 and math.isnan(got[2])
    assert got[3] is None and got[4] is None and got[5] == -300.0 and got[6] is None and got[7] is None
    assert got[8] == 7.25


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="ab:1*?[]x", min_size=1, max_size=6), st.lists(st.text(alphabet="ab:1x[]", max_size=6), max_size=10))
def test_glob_matches_fnmatch(pattern, keys):
    if "[]" in pattern or pattern.count("[") != pattern.count("]"):
        return
    rx = re.compile(text.glob_to_regex(pattern))
    for k in keys:
        assert bool(rx.match(k)) == fnmatch.fnmatchcase(k, pattern), (pattern, k)


def test_row_digest_separates_null_from_empty(spark):
    from tessera.functions.digest import row_digest
    # made-up rows: a null and an empty field, a shifted separator and an exact copy
    rows = [("a", None), ("a", ""), ("a,", ""), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    digests = [bytes(r.d) for r in df.select(row_digest("x", "y").alias("d")).collect()]
    assert len(digests[0]) == 32
    assert digests[0] == digests[3]
    assert len({digests[0], digests[1], digests[2]}) == 3

"""Edge cases of the line, token and number rules, on rows built here.

Column expressions and their plain-Python forms must agree with each other and
with the expected values.
"""

from __future__ import annotations

import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoline.functions.jvm_text import format_jvm_double, jvm_double_text
from thermoline.functions.line_rules import LineRejected, parse_sensor_line, split_fields, split_words
from thermoline.functions.text_rules import JVM_WHITESPACE, jvm_strip
from thermoline.operators import readings, routing, words

PARSE_CASES = [
    (" a ,\t61.5 , 7 ", ("a", 61.5, 7, None)),
    ("a,1e2,+5,extra", ("a", 100.0, 5, None)),
    (",1,2", ("", 1.0, 2, None)),
    ("a,NaN,2", ("a", float("nan"), 2, None)),
    ("a,-Infinity,2", ("a", float("-inf"), 2, None)),
    ("a,0x1.8p1,2", ("a", 3.0, 2, None)),
    ("a,1.5d,2", ("a", 1.5, 2, None)),
    ("a,.5,2", ("a", 0.5, 2, None)),
    ("a,5.,2", ("a", 5.0, 2, None)),
    ("a,1e400,2", ("a", float("inf"), 2, None)),
    ("a,　57.5　,2", ("a", 57.5, 2, None)),
    ("a ,61,2", ("a ", 61.0, 2, None)),
    ("﻿a,61,2", ("﻿a", 61.0, 2, None)),
    ("a,61,2,,,", ("a", 61.0, 2, None)),
    ("a,61,-9223372036854775808", ("a", 61.0, -(1 << 63), None)),
    ("a,1", (None, None, None, "too_few_fields")),
    ("", (None, None, None, "too_few_fields")),
    ("a,1,,", (None, None, None, "too_few_fields")),
    (",,", (None, None, None, "too_few_fields")),
    ("a,,2", (None, None, None, "bad_temperature")),
    ("a,warm,2", (None, None, None, "bad_temperature")),
    ("a,inf,2", (None, None, None, "bad_temperature")),
    ("a,nan,2", (None, None, None, "bad_temperature")),
    ("a,6O.2,2", (None, None, None, "bad_temperature")),
    ("a,1_0,2", (None, None, None, "bad_temperature")),
    ("a,warm,2.0", (None, None, None, "bad_temperature")),
    ("a,1,2.0", (None, None, None, "bad_timestamp")),
    ("a,1, ", (None, None, None, "bad_timestamp")),
    ("a,1,9223372036854775808", (None, None, None, "bad_timestamp")),
    ("a,1,1.77e12", (None, None, None, "bad_timestamp")),
    ("a,61.5\u0085,2", (None, None, None, "bad_temperature")),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_parse_rule_on_edge_lines(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PARSE_CASES)], "line_id bigint, value string")
    got = {r.line_id: (r.id, r.temperature, r.ts_ms, r.reason) for r in readings.classify_lines(lines).collect()}
    for i, (value, expected) in enumerate(PARSE_CASES):
        assert all(_same(x, y) for x, y in zip(got[i], expected)), (value, got[i], expected)
        try:
            py = (*parse_sensor_line(value), None)
        except LineRejected as e:
            py = (None, None, None, e.reason)
        assert all(_same(x, y) for x, y in zip(py, expected)), (value, py, expected)


def test_strict_parse_fails_on_invalid_line(spark):
    lines = spark.createDataFrame([(0, "a,1,2"), (1, "a,warm,2")], "line_id bigint, value string")
    with pytest.raises(Exception, match="invalid sensor line"):
        readings.parse_readings(lines, strict=True).collect()
    ok = spark.createDataFrame([(0, "a,1,2")], "line_id bigint, value string")
    assert readings.parse_readings(ok, strict=True).count() == 1


def test_quarantine_and_readings_split_every_line(spark):
    lines = spark.createDataFrame(
        [(i, "f", i + 1, v) for i, (v, _) in enumerate(PARSE_CASES)], "line_id bigint, file string, line_no int, value string"
    )
    parsed = readings.parse_lines(lines)
    ids_ok = {r.line_id for r in parsed.readings.collect()}
    ids_bad = {r.line_id for r in parsed.rejected.collect()}
    assert not ids_ok & ids_bad and ids_ok | ids_bad == set(range(len(PARSE_CASES)))


TOKEN_CASES = [
    ("a\t\tb", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a \t", ["a"]),
    ("", [""]),
    (" \t ", []),
    ("a\u000bb", ["a", "b"]),
    ("a b　c", ["a b　c"]),
    ("a\fb\rc\nd", ["a", "b", "c", "d"]),
    ("hello   php", ["hello", "", "", "php"]),
]
FIELD_CASES = [("a, b,,c,,", ["a", " b", "", "c"]), (",,", []), ("", [""]), ("x", ["x"])]


def test_token_and_field_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "line_id bigint, value string")
    got: dict = {}
    for r in words.explode_words(df).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.word)
    for i, (v, expected) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == expected, v
        assert split_words(v) == expected, v
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(FIELD_CASES)], "line_id bigint, value string")
    got = {}
    for r in words.explode_fields(df).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.field)
    for i, (v, expected) in enumerate(FIELD_CASES):
        assert got.get(i, []) == expected, v
        assert split_fields(v) == expected, v


def test_word_count_of_sample_text(spark):
    df = spark.createDataFrame([(0, "hello world"), (1, "hello java"), (2, "hello   php")], "line_id bigint, value string")
    counts = {r.word: r["count"] for r in words.word_count_lines(df).collect()}
    assert counts == {"hello": 3, "world": 1, "java": 1, "php": 1, "": 2}


def test_strip_set_equals_jvm_whitespace(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(ord(c), c + "z" + c) for c in chars], "cp int, s string")
    jvm = df.select(
        "cp", F.regexp_replace("s", r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "").alias("a"), jvm_strip(F.col("s")).alias("b")
    )
    assert jvm.filter("a != b").count() == 0
    assert {c for c in JVM_WHITESPACE} == {chr(r.cp) for r in df.filter(r"s rlike '^\\p{javaWhitespace}z'").collect()}


def _random_doubles(n: int, seed: int) -> list[float]:
    rnd = random.Random(seed)
    out = [0.001, 1e7, 9999999.999999998, 1e-3 * (1 - 2**-52), 5e-324, 1e23, 2e22, 123456789.0, 0.1, -0.0, 60.0]
    out += [struct.unpack("<d", struct.pack("<Q", rnd.getrandbits(64)))[0] for _ in range(n)]
    out += [round(rnd.uniform(-60, 130), rnd.randint(0, 15)) for _ in range(n)]
    return [x for x in out if not math.isnan(x)]


def test_jvm_text_reads_back_and_is_shortest(spark):
    values = _random_doubles(3000, 7)
    for x in values:
        text = format_jvm_double(x)
        if math.isinf(x):
            continue
        assert float(text) == x
        mantissa = text.lstrip("-").split("E")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
        assert len(mantissa) <= len(repr(abs(x)).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0")
        plain = "E" not in text
        assert plain == (1e-3 <= abs(x) < 1e7 or x == 0)
        assert "." in text
    df = spark.createDataFrame([(float(x),) for x in values] + [(float("nan"),), (None,), (float("inf"),)], "x double")
    got = [r.t for r in df.select(jvm_double_text(F.col("x")).alias("t")).collect()]
    assert got[-3:] == ["NaN", None, "Infinity"]
    assert got[:-3] == [format_jvm_double(x) for x in values]


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_jvm_text_property(x):
    text = format_jvm_double(x)
    assert float(text) == x
    assert text.count(".") == 1


def test_jvm_text_layout():
    cases = {60.0: "60.0", 1e7: "1.0E7", 1e-4: "1.0E-4", 1.25e-4: "1.25E-4", 0.001: "0.001", -0.0: "-0.0",
             123456789.0: "1.23456789E8", 61.48203915527713: "61.48203915527713", 60.2371056026765: "60.2371056026765",
             float("-inf"): "-Infinity", 1e23: "1.0E23", 9999999.0: "9999999.0"}
    for x, text in cases.items():
        assert format_jvm_double(x) == text


def test_routes_cover_nan_and_threshold(spark):
    rows = [(0, "a", 61.5, 1), (1, "b", 60.0, 2), (2, "a", 58.0, 3), (3, "c", float("nan"), 4), (4, "d", 60.000001, 5)]
    df = spark.createDataFrame(rows, "line_id bigint, id string, temperature double, ts_ms bigint")
    tags = {r.line_id: r.tags for r in routing.route_tags(df).collect()}
    assert tags == {0: ["high"], 1: ["low"], 2: ["low"], 3: ["low"], 4: ["high"]}
    status = {r.line_id: r.status for r in routing.comap_status(df).collect()}
    assert status == {0: "warming", 1: "healthy", 2: "healthy", 3: "healthy", 4: "warming"}
    assert routing.union_of_routes(df).count() == 10
    mixed = {r.line_id: (r.kind, r.status, r.ts_ms) for r in routing.comap_mixed(df).collect()}
    assert mixed[0] == ("alert", "warming", None) and mixed[1] == ("reading", None, 2)


def test_extreme_numbers_parse_as_the_column_rules_do(spark):
    from thermoline.functions.line_rules import parse_sensor_line
    from thermoline.operators.readings import parse_readings

    lines = ["a,0x1p2000,1", "a,-0x1p2000,1", "a,1," + "0" * 5000 + "7", "a,1,-" + "0" * 30 + "9223372036854775808"]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    by_column = {r.line_id: (r.id, r.temperature, r.ts_ms) for r in parse_readings(frame).collect()}
    assert by_column == {n: parse_sensor_line(line) for n, line in enumerate(lines)}
    assert by_column[0][1] == float("inf") and by_column[2][2] == 7

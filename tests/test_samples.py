"""A few hand-written sensor and text lines through the main operators."""

from __future__ import annotations

from thermoline.operators import last_value, readings, routing, running, words

# Made-up readings and lines.
SENSOR_LINES = ["oven,81.5,1000", "attic,12.25,1001", "oven,60,1002", "boiler,60.5,1003", "attic,-3,1004"]
TEXT_LINES = ["tea or coffee", "coffee  please", "tea"]


def _lines(spark, values):
    return spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)], "line_id bigint, file string, line_no int, value string")


def test_sensor_lines(spark):
    parsed = readings.parse_readings(_lines(spark, SENSOR_LINES))
    rendered = {r.line_id: r.value for r in readings.render_readings(parsed).collect()}
    assert rendered[2] == "Sensor(oven,60.0,1002)" and len(rendered) == 5
    assert words.explode_fields(_lines(spark, SENSOR_LINES)).count() == 15
    assert {r.line_id for r in routing.select_route(parsed, "high").collect()} == {0, 3}
    assert routing.union_of_routes(parsed).count() == 10
    assert sorted(r.status for r in routing.comap_status(parsed).collect()) == ["healthy"] * 3 + ["warming"] * 2
    sums = {r.line_id: (r.temperature, r.ts_ms) for r in running.running_sum(parsed).collect()}
    assert sums == {0: (81.5, 1000), 1: (12.25, 1001), 2: (141.5, 1000), 3: (60.5, 1003), 4: (9.25, 1001)}
    assert {r.line_id: r.temperature for r in running.running_reduce(parsed).collect()} == {0: 81.5, 1: 12.25, 2: 91.5, 3: 60.5, 4: 22.25}
    assert {r.id: r.temperature for r in last_value.last_value_per_key(parsed).collect()} == {"oven": 60, "attic": -3, "boiler": 60.5}


def test_text_lines(spark):
    lines = _lines(spark, TEXT_LINES)
    counts = {r.word: r["count"] for r in words.word_count_lines(lines).collect()}
    assert counts == {"tea": 2, "or": 1, "coffee": 2, "": 1, "please": 1}
    running_counts = {(r.line_id, r.pos): r["count"] for r in running.running_word_count(words.explode_words(lines)).collect()}
    assert running_counts == {(0, 0): 1, (0, 1): 1, (0, 2): 1, (1, 0): 2, (1, 1): 1, (1, 2): 1, (2, 0): 2}

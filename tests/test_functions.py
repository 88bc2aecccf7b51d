from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.functions import geo, keys, numbers, rules, times
from tests import by_hand
from tests.comparing import collect_rows


def evaluate(spark, expression, sql_type, values):
    df = spark.createDataFrame([(list(values),)], f"xs array<{sql_type}>").coalesce(1)
    return [
        row["y"]
        for row in collect_rows(
            df.selectExpr("explode(xs) AS x").selectExpr(f"{expression} AS y")
        )
    ]


def assert_evaluates_to(spark, expression, sql_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, sql_type, cases))) == cases


def test_timestamp_parsing_is_strict(spark):
    valid = {
        "29-02-2024 12:30:59": datetime(2024, 2, 29, 12, 30, 59),
        "01-01-0001 00:00:00": datetime(1, 1, 1),
        "10-10-1582 00:00:00": datetime(1582, 10, 10),
        "31-12-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    out_of_range = [
        "29-02-2023 00:00:00",
        "01-13-2024 00:00:00",
        "01-01-0000 00:00:00",
        "01-01-2024 24:00:00",
    ]
    malformed = [
        None,
        "",
        "1-01-2024 00:00:00",
        " 01-01-2024 00:00:00",
        "01-01-2024 00:00:00\n",
        "٠١-01-2024 00:00:00",
    ]
    assert_evaluates_to(
        spark,
        times.parse_time("x"),
        "string",
        valid | dict.fromkeys([*out_of_range, *malformed]),
    )


def test_legacy_timestamp_parsing_is_lenient(spark):
    cases = {
        "31-02-2024 12:30:00": datetime(2024, 3, 2, 0, 30),
        "1-7-2024 24:05:06.0": datetime(2024, 7, 2, 0, 5, 6),
        "01-13-2023 13:00:00": datetime(2024, 1, 1, 13),
        "17-01-2024": None,
    }
    assert_evaluates_to(spark, times.parse_time_leniently("x"), "string", cases)


def test_parse_decimal_rejects_non_finite_and_malformed_values(spark):
    valid = {" 12.50 ": 12.5, "+1e2": 100.0, "-.5": -0.5, "7.": 7.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        "\t1",
        "1 2",
    ]
    assert_evaluates_to(
        spark, numbers.parse_decimal("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_parse_integer_rejects_overflow_and_malformed_values(spark):
    valid = {"+007": 7, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "1.0", " 1", "1\n", "١", ""]
    assert_evaluates_to(
        spark, numbers.parse_integer("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_limits_are_rounded_then_truncated(spark):
    cases = {
        12.9: 12,
        -12.9: -12,
        19.9999999: 20,
        19.999999: 19,
        2.0**63: None,
        float("inf"): None,
        None: None,
    }
    assert_evaluates_to(spark, rules.spending_limit("x"), "double", cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=100,
    )
)
def test_format_double_uses_shortest_representation(spark, values):
    values = [*values, 2e23, 1e7, 9999999.0, 0.001, 0.00099, 123456789012345678.0]
    assert evaluate(spark, numbers.format_double("x"), "double", values) == list(
        map(by_hand.java_text, values)
    )


def test_legacy_keys_match_known_values(spark):
    card = "'4000000000000001'"
    timestamp = "TIMESTAMP '2018-01-01 10:00:00Z'"
    keys_df = spark.sql(
        f"SELECT {keys.legacy_batch_key(card, '100D')}, {keys.checksum(keys.legacy_stream_key_input(card, '100D', timestamp))}"
    )
    assert tuple(keys_df.first()) == (1174167379, 4262233892)


def test_identity_key_normalizes_negative_zero(spark):
    key_expr = keys.identity_key("'1'", "x", "TIMESTAMP '2024-01-01 00:00:00Z'")
    assert len(set(evaluate(spark, key_expr, "double", [0.0, -0.0]))) == 1


def test_sql_and_python_distances_match_great_circle_reference(spark):
    point_pairs = [
        [25.0, -120.0, 27.5, -120.0],
        [60.0, 179.9, 60.0, -179.9],
        [10.0, 20.0, -9.0, -160.0],
        [1.0, 2.0] * 2,
    ]
    expected = [
        by_hand.great_circle_km({"lat": lat1, "lon": lon1}, {"lat": lat2, "lon": lon2})
        for lat1, lon1, lat2, lon2 in point_pairs
    ]
    distance_expr = geo.distance_km("x[0]", "x[1]", "x[2]", "x[3]")
    assert evaluate(
        spark, distance_expr, "array<double>", point_pairs
    ) == pytest.approx(expected, abs=1e-8)
    assert [geo.distance_between(*pair) for pair in point_pairs] == pytest.approx(
        expected, abs=1e-8
    )
    assert evaluate(spark, distance_expr, "array<double>", [[1.0, None, 1.0, 2.0]]) == [
        None
    ]

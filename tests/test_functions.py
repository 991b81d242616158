from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from threatlens.functions import addresses, display, requests, sampling, times


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return df.select(expression).toArrow().column(0).to_pylist()


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


CASES = {
    "error_flag": (
        "int",
        lambda: requests.error_flag("x"),
        {399: 0, 400: 1, 503: 1, -1: 0, None: 0},
    ),
    "threat_flag": (
        "double",
        lambda: requests.threat_flag("x"),
        {0.5: 0, 0.5000001: 1, 1.0: 1, None: 0},
    ),
    "route_of": (
        "string",
        lambda: requests.route_of("x"),
        {
            "/a/12/3?b=/4": "/a/:id/:id",
            "7//v2/": ":id//v2/",
            "/5\n": "/5\n",
            "?x": "",
            None: None,
        },
    ),
    "parse_iso_time": (
        "string",
        lambda: times.parse_iso_time("x"),
        {
            "2025-03-30T01:30:00Z": utc(2025, 3, 30, 1, 30),
            "2025-03-30T01:30:00.25+02:00": utc(2025, 3, 29, 23, 30, 0, 250_000),
            "2025-03-30T01:30:00-19:30": utc(2025, 3, 30, 21, 0),
            "2024-02-29T00:00:00.000001-00:30": utc(2024, 2, 29, 0, 30, 0, 1),
            "2025-02-29T00:00:00Z": None,
            "2025-02-29T00:00:00+01:00": None,
            "2025-03-30T01:30:00": None,
            " 2025-03-30T01:30:00Z": None,
            None: None,
        },
    ),
    "format_iso_time": (
        "timestamp",
        lambda: times.format_iso_time("x", "Z"),
        {
            utc(2025, 3, 30, 1, 30): "2025-03-30T01:30:00.000000Z",
            utc(1969, 12, 31, 23, 59, 59, 120): "1969-12-31T23:59:59.000120Z",
            None: None,
        },
    ),
    "time_of_day": (
        "timestamp",
        lambda: times.time_of_day("x", "Europe/Berlin"),
        {
            utc(2025, 3, 30, 0, 59, 59, 999_999): "01:59:59",
            utc(2025, 3, 30, 1): "03:00:00",
            None: None,
        },
    ),
    "attack_badge": (
        "string",
        lambda: display.attack_badge("x"),
        {
            "SQLi": "sqli",
            "DDoS": "ddos",
            "Brute Force": "brute",
            "sqli": "normal",
            None: "normal",
        },
    ),
    "confidence_label": (
        "double",
        lambda: display.confidence_label("x"),
        {
            0.5625: "56.3%",
            1.0: "100.0%",
            0.0001: "0.0%",
            -0.25: "-25.0%",
            0.0: "99.0%",
            None: "99.0%",
        },
    ),
    "percent_label": (
        "int",
        lambda: display.percent_label(F.col("x"), F.lit(160)),
        {1: "0.63%", 23: "14.38%", 160: "100.00%", 0: "0.00%"},
    ),
    "request_target": (
        "string",
        lambda: display.request_target("x", "x"),
        {"GET": "GET GET", None: " "},
    ),
    "ipv4_number": (
        "string",
        lambda: addresses.ipv4_number("x"),
        {
            "0.0.1.2": 258,
            "255.255.255.255": 2**32 - 1,
            "1.2.3.256": None,
            "1.2.3.04": None,
            "1.2.3.4\n": None,
        },
    ),
    "threat_key": (
        "string",
        lambda: addresses.threat_key("x"),
        {"a": "threat:a", "": "threat:", None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    data_type, build_expression, expected = CASES[name]
    assert evaluate(spark, data_type, expected, build_expression()) == list(
        expected.values()
    )


def test_holdout_assignment_depends_only_on_key(spark):
    def get_holdout_ids(df):
        return {row.id for row in df.filter(sampling.is_held_out("id")).collect()}

    holdout_ids = get_holdout_ids(spark.range(20_000))
    assert len(holdout_ids) / 20_000 == pytest.approx(0.2, abs=0.01)
    assert get_holdout_ids(spark.range(500, 900).repartition(3)) == holdout_ids & set(
        range(500, 900)
    )


def test_fold_sizes_are_balanced(spark):
    fold_sizes = dict(
        spark.range(30_000).groupBy(sampling.assign_fold("id", 3)).count().collect()
    )
    assert fold_sizes == pytest.approx({0: 10_000, 1: 10_000, 2: 10_000}, abs=300)

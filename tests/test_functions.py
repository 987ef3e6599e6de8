"""Column functions on small hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pinstrain.functions.bands import round_index, service_tier, severity_band
from pinstrain.functions.dates import month_label, parse_dayfirst_date, utc_date
from pinstrain.functions.keys import clean_pincode, holds_six_digit_code, is_valid_pincode, join_key
from pinstrain.functions.numbers import coerce_coord, coerce_count
from pinstrain.functions.text import canonical_district, canonical_state, normalize_name


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn("v").alias("out")).orderBy("i").collect()]


def test_normalize_name(spark):
    values = ["  orissa ", "JAMMU & KASHMIR", "NORTH-WEST", "Uttar  Pradesh", "JANJGIR-CHAMPA", "y.s.r. kadapa",
              None, "", " NA ", "n/a", "<NA>", "null", "\tdelhi ", "1st block"]
    assert _map(spark, normalize_name, values) == [
        "Orissa", "Jammu & Kashmir", "North-West", "Uttar  Pradesh", "Janjgir-Champa", "Y.S.R. Kadapa",
        None, None, None, None, None, None, "Delhi", "1St Block",
    ]


def test_aliases_are_compiled(spark):
    """Names with and without an alias, null ones too, by expressions that Spark compiles; it can't compile a lambda."""
    assert _map(spark, canonical_state, ["ORISSA ", "goa", "select", None, "jammu & kashmir", "uttar  PRADESH\n"]) == [
        "Odisha", "Goa", None, None, "Jammu and Kashmir", "Uttar  Pradesh",
    ]
    named = spark.range(1).select(canonical_state(F.col("id").cast("string")))
    assert "lambda" not in named._jdf.queryExecution().optimizedPlan().toString()


def test_normalize_name_is_idempotent(spark):
    values = ["  orissa ", "JAMMU & KASHMIR", "écolE-nord", "Namakkal *"]
    once = _map(spark, normalize_name, values)
    assert _map(spark, normalize_name, once) == once


def test_canonical_state_aliases(spark):
    values = ["select", "100000", "westbengal", "WEST BANGAL", " orissa", "Pondicherry", "dadra & nagar haveli",
              "Daman & Diu", "jammu & kashmir", "jammu and kashmir", "Andaman & Nicobar Islands", "NCT of Delhi", None]
    assert _map(spark, canonical_state, values) == [
        None, None, "West Bengal", "West Bengal", "Odisha", "Puducherry",
        "Dadra and Nagar Haveli and Daman and Diu", "Dadra and Nagar Haveli and Daman and Diu",
        "Jammu and Kashmir", "Jammu And Kashmir", "Andaman and Nicobar Islands", "Nct Of Delhi", None,
    ]


def test_canonical_district_aliases(spark):
    values = ["Namakkal *", "tuticorin", "KANCHEEPURAM", "viluppuram", "Thiruvallur", "the nilgiris", "THE-NILGIRIS", "x" * 400]
    assert _map(spark, canonical_district, values) == [
        "Namakkal", "Thoothukkudi", "Kanchipuram", "Villupuram", "Tiruvallur", "Nilgiris", "The-Nilgiris", "X" + "x" * 399,
    ]


def test_parse_dayfirst_date(spark):
    values = ["01-03-2025", "1/3/2025", "2025-03-01", " 1-3-2025 ", "31-02-2025", "junk", "NA", "", None,
              "2025-13-01", "01-03-25", "29-02-2024", "3/10/2025"]
    assert _map(spark, parse_dayfirst_date, values) == [
        dt.date(2025, 3, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, None, None, None,
        None, None, None, dt.date(2024, 2, 29), dt.date(2025, 10, 3),
    ]


def test_month_label_drops_year(spark):
    values = ["15-12-2025", "03-12-2026", "1/1/2026", "junk"]
    assert _map(spark, lambda c: month_label(parse_dayfirst_date(c)), values) == ["December", "December", "January", None]


def test_clean_pincode_and_validity(spark):
    values = ["215403", "215403.0", "215 403", "PIN-215403", "No.215403", "63700", "1100011", None, ""]
    cleaned = _map(spark, clean_pincode, values)
    assert cleaned == ["215403", "215403", "215403", "215403", "", "63700", "1100011", None, ""]
    valid = _map(spark, lambda c: is_valid_pincode(clean_pincode(c)), values)
    assert valid == [True, True, True, True, False, False, False, False, False]


def test_join_key(spark):
    values = ["215403.0", " 215403", "215403", None, "", " .0", "0215403 "]
    assert _map(spark, join_key, values) == ["215403", "215403", "215403", None, None, None, "0215403"]


def test_coerce_count_and_coord(spark):
    values = ["5", " 7 ", "1.5", "-2", "1e3", "x", "NaN", "5d", "1,000", "-", "", None, "inf", "NULL"]
    counts = _map(spark, coerce_count, values)
    assert counts == [5.0, 7.0, 1.5, -2.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    coords = _map(spark, coerce_coord, ["20.25", "0", "0.0", "NA", "abc", "", None, "nan"])
    assert coords == [20.25, 0.0, 0.0, None, None, None, None, None]


def test_six_digit_code(spark):
    values = ["215403.0", "PIN-215403", "2154031", "01-03-2025", None, "x 110001 y"]
    assert _map(spark, holds_six_digit_code, values) == [True, True, False, False, False, True]


def test_severity_bands(spark):
    zs = [3.0, 2.0, 1.0, 0.999, -5.0, float("nan"), None, 2.9999]
    assert _map(spark, severity_band, zs, "double") == [
        "Extreme", "Critical", "High", "Moderate", "Moderate", "Moderate", "Moderate", "Critical",
    ]
    tiers = _map(spark, service_tier, [3.5, 2.5, 1.5, 0.0, None], "double")
    assert [(t.radius, t.opacity, t.color, t.label) for t in tiers] == [
        (4.0, 0.8, "#ff0033", "Underserved"),
        (3.0, 0.7, "#ff6600", "Moderately Served"),
        (2.0, 0.6, "#ffff00", "Adequately Served"),
        (1.0, 0.4, "#00ffff", "Well Served"),
        (1.0, 0.4, "#00ffff", "Well Served"),
    ]


def test_round_index_half_even_on_binary_value(spark):
    out = _map(spark, round_index, [1.015, 0.125, 100.0, -37.705, None], "double")
    assert out[:3] == [1.01, 0.12, 100.0]
    assert math.isclose(out[3], round(-37.705 * 100) / 100)
    assert out[4] is None


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 8, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2025, 1, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)

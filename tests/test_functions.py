"""Scalar helpers: timestamps, place names, money, geography."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketflow.functions import (
    calendar_days,
    haversine_km,
    inside_box,
    normalize_city,
    normalize_state,
    parse_local_timestamp,
    sentence_case,
    state_name,
    to_cents,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_timestamp_rule_accepts_space_and_t_rejects_everything_else(spark):
    values = ["2017-02-03 10:00:00", "2017-02-03T10:00:00", "junk", "", "N/A", "null", None,
              "2017-02-30 10:00:00", "2017-2-3 10:00:00", "2017-02-03 24:00:00", " 2017-02-03 10:00:00"]
    got = [r[0] for r in one_col(spark, values).select(parse_local_timestamp("v")).collect()]
    ok = dt.datetime(2017, 2, 3, 10, 0, 0)
    assert got == [ok, ok] + [None] * 9


def test_calendar_days_counts_midnights(spark):
    df = spark.createDataFrame(
        [("2017-01-01 23:59:00", "2017-01-02 00:01:00"), ("2017-01-02 10:00:00", "2017-01-02 23:00:00"),
         ("2017-01-05 00:00:00", "2017-01-02 00:00:00"), (None, "2017-01-02 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(calendar_days(parse_local_timestamp("a"), parse_local_timestamp("b"))).collect()]
    assert got == [1, 0, -3, None]


def test_city_normalisation_folds_accents_hyphens_case_and_outer_spaces(spark):
    values = ["Ibiaça", "IBIACA ", " são-joão ", "SAO  JOAO", "a\tb "]
    got = [r[0] for r in one_col(spark, values).select(normalize_city("v")).collect()]
    assert got == ["ibiaca", "ibiaca", "sao joao", "sao  joao", "a\tb"]


def test_state_normalisation_and_names(spark):
    got = one_col(spark, [" sp", "rj ", "XX", None]).select(
        normalize_state("v").alias("s"), state_name(normalize_state("v")).alias("n")).collect()
    assert [(r.s, r.n) for r in got] == [("SP", "Sao Paulo"), ("RJ", "Rio de Janeiro"), ("XX", None), (None, None)]


def test_sentence_case_only_capitalises_first_letter(spark):
    got = [r[0] for r in one_col(spark, ["sao paulo", "RIO DE JANEIRO", ""]).select(sentence_case("v")).collect()]
    assert got == ["Sao paulo", "Rio de janeiro", ""]


def test_money_to_cents(spark):
    got = [r[0] for r in one_col(spark, [12.345, 0.005, 100.0, -1.005, None], "double").select(to_cents("v")).collect()]
    assert got == [Decimal("12.35"), Decimal("0.01"), Decimal("100.00"), Decimal("-1.01"), None]


def test_haversine_and_box(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert 355 < km < 365  # Sao Paulo to Rio de Janeiro
    box = spark.createDataFrame([(-35.0, -75.0), (6.0, -30.0), (6.01, -40.0), (None, -40.0)], "la double, ln double")
    got = [r[0] for r in box.select(inside_box(F.col("la"), F.col("ln"))).collect()]
    assert got == [True, True, False, None]

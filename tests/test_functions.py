from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.functions import dates, money, text
from stallbook.functions.ids import generate_surrogate_id
from stallbook.functions.keys import digest
from tests.market import utc


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("spend", "fee"),
    [
        ("4.99", 0),
        ("5.00", 1),
        ("24.95", 2),
        ("25.00", 3),
        ("-25.00", -3),
        ("-24.95", -2),
    ],
)
def test_platform_fee_rounds_half_away_from_zero_without_double_rounding(
    evaluate, spend, fee
):
    assert evaluate(money.platform_fee(F.lit(Decimal(spend)))) == fee


def test_mean_price_rounds_down_just_below_half_cent(spark):
    prices_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 1.01, 1.00) AS decimal(15,2)) AS price"
    )
    assert prices_df.agg(
        money.mean_price(money.sum_amount("price"), F.count("price"))
    ).first()[0] == Decimal("1.00")


@pytest.mark.parametrize(
    ("born", "day", "age"),
    [
        ("2000-02-29", "2023-02-28", 22),
        ("2000-02-29", "2023-03-01", 23),
        ("2000-02-29", "2024-02-29", 24),
        ("2026-02-27", "2025-02-28", 0),
        ("2031-07-01", "2025-02-28", -6),
    ],
)
def test_full_years_between(evaluate, born, day, age):
    assert (
        evaluate(
            dates.full_years_between(
                F.lit(date.fromisoformat(born)), F.lit(date.fromisoformat(day))
            )
        )
        == age
    )


@pytest.mark.parametrize(
    "moment",
    ["2024-12-24 00:00", "2024-12-24 23:59:59.999999", "1969-12-31 23:59:59.5"],
)
def test_timestamps_convert_to_utc_dates(evaluate, moment):
    assert (
        evaluate(dates.utc_date(dates.timestamp_literal(utc(moment))))
        == utc(moment).date()
    )


def test_report_period_and_shift_month(evaluate):
    assert evaluate(dates.report_period(F.lit(date(2024, 3, 5)))) == "2024-03"
    assert dates.shift_month(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert dates.shift_month(date(2024, 11, 2), 2) == date(2025, 1, 1)


def test_surrogate_ids_are_unique_when_partitions_exceed_block_size(spark):
    ids = [
        row[0]
        for row in spark.range(1000, numPartitions=7)
        .select(generate_surrogate_id(41, block=16))
        .collect()
    ]
    assert len(set(ids)) == 1000
    assert min(ids) == 42


def test_digest_distinguishes_column_boundaries_and_nulls(spark):
    df = spark.sql(
        "VALUES ('ab', 'c'), ('a', 'bc'), (NULL, 'abc'), ('abc', NULL), ('abc', ''), ('abc', '')"
    )
    assert df.select(digest(df.columns)).distinct().count() == 5


# The names and emails below are synthetic test data.
@pytest.mark.parametrize(
    "spellings",
    [
        ("Юлия Белова", "Yuliya  BELOVA", "Julia Belova."),
        ("Zoë Faß", "Zoë Fass", "zoe fas"),
    ],
)
def test_name_variants_normalize_to_same_value(evaluate, spellings):
    assert (
        len(
            {evaluate(text.normalize_words(F.lit(name))) for name in spellings} - {None}
        )
        == 1
    )


@pytest.mark.parametrize(
    ("email", "plain", "mailbox"),
    [
        (" A.Lee+shop@Example.org ", "a.lee+shop@example.org", "alee@example.org"),
        ("É", "É", None),
        ("  ", None, None),
    ],
)
def test_normalize_and_canonicalize_email(evaluate, email, plain, mailbox):
    assert evaluate(text.normalize_email(F.lit(email))) == plain
    assert evaluate(text.canonicalize_email(F.lit(email))) == mailbox

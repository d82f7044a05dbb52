"""Tests for models and approximate reports: accuracy on held-out sample data and behaviour on synthetic rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from stallbook import models, reports
from stallbook.models.forecast import seasonal_factor
from stallbook.sources.tables import CUSTOMERS, FACTS
from tests.market import MarketBuilder, dirty_market, minimal_market
from tests.support import collect_sorted, run_sql


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(params=["sample", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def craftsmen_by_customer(data_dir: str, condition: str) -> dict[int, set[int]]:
    by_customer = defaultdict(set)
    for customer, craftsman in sql_rows(
        data_dir, f"SELECT customer_id, craftsman_id FROM f_order WHERE {condition}"
    ):
        by_customer[customer].add(craftsman)
    return by_customer


def recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    recommended = defaultdict(list)
    for customer, rank, craftsman in collect_sorted(
        models.craftsman_recommendations(spark, data_dir)
    ):
        recommended[customer].append(craftsman)
        assert rank == len(recommended[customer])
    return recommended


def test_completion_time_model_beats_median_baseline(spark, sample):
    predicted, actual = np.array(
        collect_sorted(models.completion_time_model(spark, sample).dropna())
    ).T[1:]
    [(median_days,)] = sql_rows(
        sample,
        """SELECT median(order_completion_date - order_created_date) FROM f_order WHERE order_status = 'done'
           AND order_completion_date BETWEEN order_created_date AND DATE '2024-06-30'""",
    )
    assert predicted.min() >= 0
    assert (
        np.abs(predicted - actual).mean() <= 0.8 * np.abs(median_days - actual).mean()
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, sample):
    scored = models.repeat_purchase_model(spark, sample).toArrow().to_pandas()
    positives, negatives = (
        scored.probability[scored.ordered_again == label].to_numpy()
        for label in (True, False)
    )
    assert scored.probability.between(0, 1).all()
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.8


def test_product_type_model_meets_accuracy_threshold(spark, sample):
    labelled = collect_sorted(
        models.product_type_model(spark, sample).where("actual_type IS NOT NULL")
    )
    assert np.mean([predicted == actual for _, predicted, actual in labelled]) >= 0.7


def test_product_type_model_uses_last_token_of_long_description(spark, tmp_path):
    market = MarketBuilder()
    for product_id, (word, category) in enumerate(
        [("yarn", " Wool"), ("glaze", "clay")] * 3
    ):
        market.product(product_id, "Item", description=word, category=category)
    market.product(10, None, description="lovely " * 5000 + "yarn", category=None)
    market.product(11, "Glaze", "2024-01-01", description=None, category="Wool")
    predictions_df = models.product_type_model(spark, market.write(tmp_path))
    assert collect_sorted(predictions_df) == [(10, "wool", None), (11, "clay", "wool")]


def test_segments_explain_most_of_the_variance(spark, sample):
    rows = np.array(
        collect_sorted(models.customer_segments(spark, sample)), dtype=float
    )
    log_features = np.log1p(rows[:, 1:4].clip(0))
    segments = rows[:, 4]
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(6))
    inertia = sum(
        scaled[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(6)
    )
    assert inertia <= 0.3 * (scaled**2).sum()


def test_recommends_up_to_ten_unseen_craftsmen_per_customer(spark, odd_dir, large):
    seen = craftsmen_by_customer(odd_dir, "order_created_date < '2024-07-01'")
    all_craftsmen = set().union(*seen.values())
    recommended = recommendations(spark, odd_dir)
    assert set(recommended) <= set(seen)
    for customer, craftsmen in seen.items():
        assert set(recommended[customer]) <= all_craftsmen - craftsmen
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(10, len(all_craftsmen - craftsmen))
        )


def test_recommendations_beat_popularity_baseline(spark, sample):
    seen, holdout = (
        craftsmen_by_customer(sample, f"order_created_date {op} '2024-07-01'")
        for op in ("<", ">=")
    )
    popularity = Counter(
        craftsman for craftsmen in seen.values() for craftsman in craftsmen
    )
    ranked = sorted(
        popularity, key=lambda craftsman: (-popularity[craftsman], craftsman)
    )
    targets = {
        customer: relevant
        for customer in seen
        if (relevant := (holdout[customer] & popularity.keys()) - seen[customer])
    }

    def recall_at_10(recommended: dict[int, list[int]]) -> float:
        return np.mean(
            [
                len(relevant.intersection(recommended[customer][:10])) / len(relevant)
                for customer, relevant in targets.items()
            ]
        )

    baseline = {
        customer: [craftsman for craftsman in ranked if craftsman not in seen[customer]]
        for customer in targets
    }
    assert recall_at_10(recommendations(spark, sample)) >= 1.5 * recall_at_10(baseline)


def test_product_type_model_uses_rare_tokens_and_falls_back_to_majority_class(
    spark, tmp_path
):
    market = (
        MarketBuilder()
        .product(1, "Bowl", description="", category="clay")
        .product(2, "Sock", category="wool")
    )
    market.product(3, "Hat", category="wool").product(
        10, "Bowl", description=None, category=None
    )
    predictions_df = models.product_type_model(
        spark, market.product(11, "Kite", description="", category="").write(tmp_path)
    )
    assert collect_sorted(predictions_df) == [(10, "clay", None), (11, "wool", None)]


def test_forecast_beats_last_month_baseline(spark, sample):
    forecasts = collect_sorted(models.category_demand_forecast(spark, sample))
    baseline = dict(
        sql_rows(
            sample,
            """SELECT lower(trim(product_type)), count(*) FROM f_order JOIN d_product USING (product_id)
               WHERE strftime(order_created_date, '%Y-%m') = '2024-09' GROUP BY ALL""",
        )
    )
    error = sum(abs(forecast - actual) for *_, forecast, actual in forecasts)
    assert error <= 0.75 * sum(
        abs(baseline.get(category, 0) - actual) for category, *_, actual in forecasts
    )


def test_seasonal_factor_reflects_prior_year_peak_or_falls_back_to_flat():
    assert seasonal_factor({**dict.fromkeys(range(-15, 0), 100), -10: 600}, step=2) == 2
    assert seasonal_factor({-2: 10, -1: 30}, step=2) == 1 / 2


def test_seasonal_factor_reflects_peak_from_six_years_ago():
    flat_history = dict.fromkeys(range(-75, 0), 100)
    assert seasonal_factor({**flat_history, -70: 700}, step=2) == 2 * seasonal_factor(
        flat_history, step=2
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "column", "outcomes"),
    [
        (
            models.completion_time_model,
            date(2024, 7, 1),
            "order_completion_date",
            ["actual_days"],
        ),
        (
            models.repeat_purchase_model,
            date(2024, 10, 1),
            "order_created_date",
            ["ordered_again"],
        ),
        (models.craftsman_recommendations, date(2024, 7, 1), "order_created_date", []),
        (
            models.category_demand_forecast,
            date(2024, 10, 1),
            "order_created_date",
            ["actual_orders"],
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_dir, tmp_path, model, cutoff, column, outcomes
):
    masked_market = dirty_market()
    for fact in masked_market.rows[FACTS]:
        if fact[column] and fact[column] >= cutoff:
            fact.update({column: None, "order_status": None})
    full_predictions, masked_predictions = (
        collect_sorted(model(spark, data_dir).drop(*outcomes))
        for data_dir in (odd_dir, masked_market.write(tmp_path))
    )
    assert masked_predictions == [pytest.approx(row) for row in full_predictions]


def test_fuzzy_matching_handles_transliteration_and_surname_or_address_changes(
    spark, tmp_path
):
    market = MarketBuilder().customer(
        1,
        "Юлия Белова",
        email="j.b@example.org",
        address="7 Elm St",
        birthday="1980-01-02",
    )
    market.customer(
        2,
        "Eva Lund",
        email="eva@example.org",
        address="9 Oak St",
        birthday="1975-06-07",
    )
    market.customer(3, "Tom Ray", email="t1@example.org").customer(
        4, "Tom Ray", email="t2@example.org"
    )
    market.source_customer(10, "Eva Lund", email="eva@example.org")
    market.source_customer(
        11,
        "Yuliya Belova",
        email="JB+shop@example.org",
        address="2 New St",
        birthday=None,
    )
    market.source_customer(
        12, "Eva Berg", email=" Eva@example.org", address=None, birthday="1975-06-07"
    )
    market.source_customer(13, "Tom Ray", email=None)
    market.source_customer(
        14,
        "Ida Holm",
        email="eva@example.org",
        address="3 Fir St",
        birthday="2001-01-01",
    )
    market.source_customer(15, None, email=None, address=None, birthday=None)
    matches_df = models.customer_fuzzy_matching(spark, market.write(tmp_path))
    assert collect_sorted(
        matches_df, "source_customer_id", "verdict", "customer_id", "candidates"
    ) == [
        (10, "exact", 2, 1),
        (11, "match", 1, 1),
        (12, "match", 2, 1),
        (13, "review", 3, 2),
        (14, "new", None, 0),
        (15, "new", None, 0),
    ]


def test_fuzzy_matching_links_synthetic_variants_but_not_relatives(
    spark, sample, tmp_path
):
    existing_customers = run_sql(sample, "FROM d_customer").to_pylist()
    eligible_customers = run_sql(
        sample,
        """FROM d_customer WHERE customer_name LIKE '% %' AND customer_email LIKE '%___@%'
           AND customer_address <> '' AND year(customer_birthday) > 1900
           QUALIFY count(*) OVER (PARTITION BY customer_birthday) = 1 ORDER BY customer_id""",
    ).to_pylist()
    market, expected = MarketBuilder(), {}
    market.rows[CUSTOMERS] = existing_customers
    for source_id, row in enumerate(eligible_customers[:600]):
        name, address, birthday, email = (
            row[f"customer_{field}"]
            for field in ("name", "address", "birthday", "email")
        )
        given_name, *_, surname = name.split()
        mistyped_email = f"{email[:2]}q{email[2:]}"
        variant, expected_verdict = [
            (
                (
                    f"{given_name} Newname",
                    "1 New St",
                    birthday,
                    f"{email[:2]}_{email[2:]}",
                ),
                "match",
            ),
            (
                (
                    f"{surname} {given_name}",
                    address,
                    birthday,
                    f"fresh{source_id}@example.org",
                ),
                "match",
            ),
            ((name, "1 New St", birthday, mistyped_email), "match"),
            ((f"{given_name} Newname", "1 New St", birthday, mistyped_email), "review"),
            ((f"Relative {surname}", address, date(1911, 1, 1), email), "review"),
        ][source_id % 5]
        market.source_customer(
            source_id, **dict(zip(("name", "address", "birthday", "email"), variant))
        )
        expected[source_id] = (expected_verdict, row["customer_id"])

    matches_df = models.customer_fuzzy_matching(spark, market.write(tmp_path))
    actual = {
        source_id: tuple(rest)
        for source_id, *rest in collect_sorted(
            matches_df, "source_customer_id", "verdict", "customer_id"
        )
    }
    correct_counts = Counter(
        source_id % 5
        for source_id in expected
        if actual[source_id] == expected[source_id]
    )
    assert all(
        actual[source_id] == expected[source_id]
        for source_id in actual
        if actual[source_id][0] == "match"
    )
    assert all(
        correct_counts[variant_type] >= 0.95 * len(expected) / 5
        for variant_type in range(5)
    )


def test_anomaly_detection_flags_tenfold_spend_and_open_order_status_shift(
    spark, tmp_path
):
    market = minimal_market()
    for customer in range(2, 32):
        # Prices vary by up to 1000x across customers, and every customer's order volume triples in December.
        market.customer(customer).product(customer, price=str(10 ** (customer % 4)))
        for month in range(1, 13):
            for _ in range((3 if month == 12 else 1) * (20 if customer > 25 else 1)):
                product = 7 if (customer, month) == (6, 4) else customer
                status = "delivery" if (customer, month) == (30, 7) else "created"
                market.fact(
                    customer, product, created=date(2024, month, 5), status=status
                )
    anomalies_df = models.unusual_customer_months(spark, market.write(tmp_path))
    actual = collect_sorted(anomalies_df, "customer_id", "report_period", "reasons")
    assert actual == [(6, "2024-04", "spend"), (30, "2024-07", "status")]
    assert collect_sorted(anomalies_df.where("customer_id = 30"), "odd_status") == [
        ("delivery",)
    ]


def test_anomaly_detection_flags_only_injected_anomalies(spark, tmp_path):
    market = minimal_market().product(2, price="900000")
    for customer in range(2, 42):
        market.customer(customer)
        for month in range(1, 13):
            for _ in range(4 if month == 12 else 1):
                market.fact(customer, created=date(2024, month, 5), status="done")
    market.fact(2, product=2, created="2024-03-09", status="done")
    for _ in range(30):
        market.fact(3, created="2024-06-09", status="created")
    anomalies_df = models.unusual_customer_months(spark, market.write(tmp_path))
    actual = collect_sorted(anomalies_df, "customer_id", "report_period", "reasons")
    assert actual == [(2, "2024-03", "spend"), (3, "2024-06", "spend, orders, status")]


def test_approx_active_customers_is_within_five_percent(spark, any_dir):
    buyers = defaultdict(set)
    for category, order_date, customer in sql_rows(
        any_dir,
        "SELECT product_type, order_created_date, customer_id FROM f_order JOIN d_product USING (product_id)",
    ):
        if order_date:
            buyers[category, np.datetime64(order_date, "M")].add(customer)
    estimates = collect_sorted(reports.approx_active_customers(spark, any_dir))
    assert len(estimates) == len(buyers)
    for category, period, _, monthly_count, trailing_year_count in estimates:
        monthly_buyers = [
            buyers.get((category, np.datetime64(period) - lag), set())
            for lag in range(12)
        ]
        assert (monthly_count, trailing_year_count) == pytest.approx(
            (len(monthly_buyers[0]), len(set().union(*monthly_buyers))), rel=0.05, abs=2
        )


def test_approx_dominant_accounts_finds_all_heavy_hitters(spark, any_dir):
    heavy_hitters = collect_sorted(reports.approx_dominant_accounts(spark, any_dir))
    for entity in ("customer", "craftsman", "product"):
        exact_counts = dict(
            sql_rows(any_dir, f"SELECT {entity}_id, count(*) FROM f_order GROUP BY ALL")
        )
        total_orders = sum(exact_counts.values())
        estimates = {
            entity_id: orders
            for dimension, entity_id, orders, total in heavy_hitters
            if (dimension, total) == (entity, total_orders)
        }
        assert {
            entity_id
            for entity_id, orders in exact_counts.items()
            if orders >= 0.01 * total_orders
        } <= estimates.keys()
        for entity_id, orders in estimates.items():
            assert exact_counts[entity_id] >= 0.005 * total_orders
            assert abs(orders - exact_counts[entity_id]) <= 0.005 * total_orders

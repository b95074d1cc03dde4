"""Tests for customer segmentation and lifetime value: edge cases, and fitted models against reference formulas."""

import datetime as dt
import math
from math import lgamma, log

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    parse_iso_dates,
    read_pandas,
    read_report,
    collect_sorted_rows,
    write_rows,
)
from tillsight.customers.likelihood import FitResult, digamma, log_gamma
from tillsight.customers.purchase_model import expected_purchases, fit_purchase_model
from tillsight.customers.value import build_histories_from_summary
from tillsight.plans import omnichannel, personas, retail
from tillsight.sources.schemas import SHOPPER_TOTALS
from tillsight.sources.tables import read_table

HISTORY_SCHEMA = "frequency double, recency double, age double"


def make_invoice_line(invoice, customer_id, day, quantity=1, price=10.0, **overrides):
    invoice_date = dt.datetime(2024, 1, day, 15)
    defaults = {
        "stock_code": "A",
        "description": "",
        "country": "France",
        "invoice_date": invoice_date,
    }
    return {
        **defaults,
        "invoice": invoice,
        "customer_id": customer_id,
        "quantity": quantity,
        "price": price,
        **overrides,
    }


def log_beta(u, w):
    return lgamma(u) + lgamma(w) - lgamma(u + w)


def purchase_objective(parameters, customers):
    r, alpha, a, b = parameters
    log_likelihood = 0.0
    for c in customers:
        x = c.frequency
        log_active = log_beta(a, b + x) - (r + x) * log(alpha + c.age)
        log_churned = log_beta(a + 1, b + x - 1) - (r + x) * log(alpha + c.recency)
        log_likelihood += (
            lgamma(r + x)
            - lgamma(r)
            + r * log(alpha)
            + np.logaddexp(log_active, log_churned)
            - log_beta(a, b)
        )
    return -log_likelihood / len(customers) + 0.001 * (
        r**2 + (alpha / max(c.age for c in customers)) ** 2 + a**2 + b**2
    )


def spend_objective(parameters, customers):
    p, q, v = parameters
    log_likelihood = sum(
        -log_beta(p * x, q)
        + q * log(v)
        + (p * x - 1) * log(m)
        + p * x * log(x)
        - (p * x + q) * log(x * m + v)
        for x, m in ((c.frequency, c.monetary) for c in customers)
    )
    return -log_likelihood / len(customers) + 0.01 * (p * p + q * q + v * v)


def reference_expected_purchases(t, r, alpha, a, b, x, recency, age):
    z, term, series = t / (alpha + age + t), 1.0, 1.0
    for j in range(3000):
        term *= (r + x + j) * (b + x + j) / ((a + b + x - 1 + j) * (j + 1)) * z
        series += term
    churn_odds = (
        a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x) if x else 0
    )
    return (
        (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (r + x) * series) / (1 + churn_odds)
    )


def assert_minimum(objective, parameters, customers):
    for delta in 1e-4 * np.eye(len(parameters)):
        loss_plus, loss_minus = (
            objective(np.array(parameters) * np.exp(step), customers)
            for step in (delta, -delta)
        )
        assert abs(loss_plus - loss_minus) / 2e-4 < 1e-7
        assert min(loss_plus, loss_minus) >= objective(parameters, customers) - 1e-12


def test_rejected_lines_include_reason_and_reruns_overwrite_output(spark, tmp_path):
    lines = [
        make_invoice_line("1", 1, 1),
        make_invoice_line("1", 1, 1),
        make_invoice_line("2C", 1, 2),
        make_invoice_line("3", None, 2),
    ]
    lines += [
        make_invoice_line("4", 1, 2, quantity=0),
        make_invoice_line("5", 1, 2, price=0.0),
    ]
    input_dir = write_rows(tmp_path, "invoice_lines", lines)
    for _ in range(2):
        retail.retail_clean_lines(spark, input_dir, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/clean_lines")).count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/rejected_lines")).select(
            "invoice", "reason"
        )
    ) == [
        ("2C", "cancelled"),
        ("3", "missing_value"),
        ("4", "quantity_not_positive"),
        ("5", "price_not_positive"),
    ]


def test_zero_spend_customer_still_sets_analysis_date(spark, tmp_path):
    input_dir = write_rows(
        tmp_path,
        "invoice_lines",
        [make_invoice_line("1", 1, 1), make_invoice_line("2", 2, 20, price=0.0)],
    )
    assert collect_sorted_rows(retail.retail_rfm_segments(spark, input_dir)) == [
        (1, 20, 1, 10.0, 5, 1, 1, "new_customers")
    ]
    assert (
        retail.retail_rfm_segments(spark, input_dir, as_of="2024-01-05").first().recency
        == 3
    )


def test_historical_cltv_is_null_without_churn(spark, tmp_path):
    input_dir = write_rows(
        tmp_path,
        "invoice_lines",
        [make_invoice_line("1", 1, 1), make_invoice_line("2", 1, 2)],
    )
    assert retail.retail_cltv_historical(spark, input_dir).select(
        "cltv", "segment"
    ).first() == (None, None)
    assert retail.rfm_segment_profile(spark, input_dir).where(
        "measure = 'cltv'"
    ).first()[2:] == (1, *[None] * 5)


def test_models_are_not_fitted_without_repeat_customers(spark, tmp_path):
    input_dir = write_rows(tmp_path, "invoice_lines", [make_invoice_line("1", 1, 1)])
    for job in (
        retail.purchase_model_fit,
        retail.spend_model_fit,
        retail.retail_cltv_forecast,
    ):
        assert job(spark, input_dir).isEmpty()
    assert {
        row[1:] for row in retail.purchase_calibration(spark, input_dir).collect()
    } == {(0, 0)}
    assert (
        retail.retail_lifetime_summary(spark, input_dir, count_first_purchase=False)
        .first()
        .frequency
        == 0
    )


def test_prospect_persona_is_based_on_latest_order(spark, tmp_path):
    def make_order(user_id, day, age, price=None, country="tur"):
        attributes = {"country": country, "device": "ios", "sex": "male", "age": age}
        return {
            "user_id": user_id,
            "service_id": 1,
            "create_date": dt.datetime(2024, 1, day),
            "price": price,
            **attributes,
        }

    customer_orders = [
        make_order(1, 1, 45, 10.0),
        make_order(1, 2, 45, 10.0),
        make_order(2, 1, 50, 40.0),
        make_order(2, 2, 50),
    ]
    prospect_orders = [
        make_order(3, 1, 20),
        make_order(3, 2, 70, country="Tur"),
        make_order(3, 2, 0),
        make_order(4, 1, 0),
        make_order(5, 1, 18),
    ]
    assert collect_sorted_rows(
        personas.persona_lookup(
            spark,
            write_rows(tmp_path, "service_orders", customer_orders + prospect_orders),
        )
    ) == [
        (3, "TUR_IOS_MALE_41_50", 25.0, "D"),
        (5, "TUR_IOS_MALE_0_18", None, None),
        (4, None, None, None),
    ]


def test_gamma_functions():
    x = np.array([1e-12, 0.3, 1.0, 2.5, 47.0, 1e9])
    np.testing.assert_allclose(
        log_gamma(x), [lgamma(value) for value in x], rtol=1e-13, atol=1e-13
    )
    assert digamma(np.array([1.0, 0.5])) == pytest.approx(
        [-np.euler_gamma, -np.euler_gamma - log(4)], rel=1e-13
    )


def test_purchase_model_recovers_true_parameters_from_simulated_data(table):
    rng, rows = np.random.default_rng(5), []
    for rate, dropout in zip(rng.gamma(0.8, 1 / 4.0, 8000), rng.beta(0.9, 3.0, 8000)):
        age = rng.uniform(20, 80)
        purchase_times = rng.exponential(
            1 / rate, min(rng.geometric(dropout), 999)
        ).cumsum()
        rows.append(
            (
                float((purchase_times < age).sum()),
                purchase_times[purchase_times < age].max(initial=0),
                age,
            )
        )
    fit = fit_purchase_model(table(rows, HISTORY_SCHEMA), penalty=0.0)
    assert fit.converged and fit.rows == 8000
    assert fit.parameters == pytest.approx(
        {"r": 0.8, "alpha": 4.0, "a": 0.9, "b": 3.0}, rel=0.2
    )


def test_expected_purchases_match_published_value_and_stay_finite(table):
    def forecast(a, *history):
        fit = FitResult({"r": 0.243, "alpha": 4.414, "a": a, "b": 2.426}, 0.0, 0, True)
        return (
            table([history], HISTORY_SCHEMA)
            .select(expected_purchases(fit, [39])[0])
            .first()[0]
        )

    assert forecast(0.793, 2, 30.43, 38.86) == pytest.approx(1.226, abs=1e-3)
    assert forecast(1.0, 2, 30.43, 38.86) == pytest.approx(
        forecast(1.000001, 2, 30.43, 38.86), rel=1e-5
    )
    assert 1e5 < forecast(0.793, 1e6, 100, 100) < 39e4
    assert forecast(0.793, 1e6, 50, 100) == 0


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    jobs = (
        retail.retail_lifetime_summary,
        retail.purchase_model_fit,
        retail.spend_model_fit,
    )
    customers, (purchase_fit,), (spend_fit,) = (
        job(spark, data_dir).collect() for job in jobs
    )
    return customers, purchase_fit, spend_fit


def test_fits_minimise_their_objectives(fitted):
    customers, purchase_fit, spend_fit = fitted
    assert purchase_fit.customers == spend_fit.customers == len(customers)
    assert purchase_fit.objective == pytest.approx(
        purchase_objective(purchase_fit[1:5], customers), rel=1e-11
    )
    assert spend_fit.objective == pytest.approx(
        spend_objective(spend_fit[1:4], customers), rel=1e-11
    )
    assert_minimum(purchase_objective, purchase_fit[1:5], customers)
    assert_minimum(spend_objective, spend_fit[1:4], customers)


def test_forecast_matches_reference_formulas(spark, data_dir, fitted, tmp_path):
    customers, purchase_fit, (_, p, q, v, _, _) = fitted
    forecast = {
        row.customer_id: row
        for row in retail.retail_cltv_forecast(spark, data_dir, str(tmp_path)).collect()
    }
    for c in sorted(customers, key=lambda c: -c.frequency)[::20]:
        horizon_weeks = (0, 4.345, 8.69, 13.035, 12)
        cumulative_purchases = [
            reference_expected_purchases(
                t, *purchase_fit[1:5], c.frequency, c.recency, c.age
            )
            for t in horizon_weeks
        ]
        order_value = p * (v + c.frequency * c.monetary) / (p * c.frequency + q - 1)
        clv = sum(
            order_value
            * (cumulative_purchases[month] - cumulative_purchases[month - 1])
            / 1.01**month
            for month in (1, 2, 3)
        )
        row = forecast[c.customer_id]
        assert (row.purchases_3_month, row.expected_value, row.clv) == pytest.approx(
            (cumulative_purchases[4], order_value, clv), rel=1e-8
        )
    assert read_report(tmp_path / "fits").converged.all()
    total = read_report(tmp_path / "total_purchases").purchases_1_month[0]
    assert total == pytest.approx(
        read_report(tmp_path / "customers").purchases_1_month.sum()
    )


def test_calibration_matches_reference_formula(spark, data_dir, fitted):
    customers, (_, r, alpha, a, b, _), _ = fitted

    def compute_pmf(x, age):
        nbd_pmf = [
            math.exp(lgamma(r + j) - lgamma(r) - lgamma(j + 1))
            * alpha**r
            * age**j
            / (alpha + age) ** (r + j)
            for j in range(x + 1)
        ]
        churn_term = (
            math.exp(log_beta(a + 1, b + x - 1) - log_beta(a, b))
            * (1 - sum(nbd_pmf[:x]))
            if x
            else 0
        )
        return math.exp(log_beta(a, b + x) - log_beta(a, b)) * nbd_pmf[x] + churn_term

    calibration = retail.purchase_calibration(spark, data_dir).toPandas()
    assert list(calibration.expected[:7]) == pytest.approx(
        [sum(compute_pmf(x, c.age) for c in customers) for x in range(7)]
    )
    assert list(calibration.observed) == list(
        np.bincount([min(c.frequency, 7) for c in customers])
    )
    assert calibration.expected.sum() == pytest.approx(len(customers))


def test_omnichannel_models_are_fitted_on_forecast_customers(spark, data_dir, tmp_path):
    customers = omnichannel.omnichannel_cltv_forecast(
        spark, data_dir, str(tmp_path)
    ).collect()
    fitted_params = read_report(tmp_path / "fits").set_index("parameter").value
    assert_minimum(
        purchase_objective, list(fitted_params[["r", "alpha", "a", "b"]]), customers
    )
    assert_minimum(spend_objective, list(fitted_params[["p", "q", "v"]]), customers)
    assert all(
        c.frequency > 1 and 0 <= c.recency <= c.age - 2 / 7 + 1e-9 for c in customers
    )
    segments = [c.segment for c in sorted(customers, key=lambda c: -c.clv)]
    assert segments == sorted(segments) and segments.count("A") == pytest.approx(
        len(segments) / 4, abs=1
    )


def test_omnichannel_histories_match_pandas_reference(spark, data_dir):
    shoppers = read_pandas(data_dir, "shoppers").set_index("master_id")
    totals = shoppers[list(SHOPPER_TOTALS)]
    p01 = totals.quantile(0.01)
    p99 = totals.quantile(0.99)
    lower_bound = p01 - 1.5 * (p99 - p01)
    upper_bound = p99 + 1.5 * (p99 - p01)
    totals = totals.mask(totals < lower_bound, lower_bound.round(), axis=1).mask(
        totals > upper_bound, upper_bound.round(), axis=1
    )
    first_date, last_date = (
        parse_iso_dates(shoppers[column])
        for column in ("first_order_date", "last_order_date")
    )
    expected = totals.eval("frequency = orders_online + orders_offline")
    expected = expected.eval("monetary = (spend_online + spend_offline) / frequency")
    expected = expected[first_date <= last_date].query("frequency > 1 and monetary > 0")
    expected["recency"] = (last_date - first_date).dt.days / 7
    expected["age"] = ((last_date[expected.index].max() - first_date).dt.days + 2) / 7

    actual = (
        build_histories_from_summary(read_table(spark, data_dir, "shoppers"))
        .toPandas()
        .set_index("master_id")
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(), expected[actual.columns].sort_index()
    )

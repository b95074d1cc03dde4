"""Tests that run jobs on small inputs and compare against hand-calculated results."""

import datetime as dt

import pytest

from tests.support import collect_sorted_rows, write_rows
from tillsight.plans import baskets, preparation, rankings, retail
from tillsight.sources.schemas import HOUSE_MEASURES


def make_invoice_line(
    invoice: str,
    customer_id: int,
    day: int,
    stock_code: str,
    quantity: int = 1,
    description: str = "x",
) -> dict:
    invoice_date = dt.datetime(2024, 3, day)
    keys = {
        "invoice": invoice,
        "customer_id": customer_id,
        "invoice_date": invoice_date,
        "stock_code": stock_code,
    }
    return keys | {
        "quantity": quantity,
        "description": description,
        "price": 1.25,
        "country": "Peru",
    }


def test_house_cleaning(spark, tmp_path):
    # The 10% and 90% quantiles of the areas are 1 and 9, so the cap is 9 + 1.5 * 8. The median is 5.
    areas = [*range(10), 1000, None]
    zones = ["b", "b", "a", "a", *[None] * 8]
    rows = [
        {
            "house_id": i,
            "lot_area": areas[i],
            "zoning": zones[i],
            "sale_price": areas[i],
        }
        for i in range(12)
    ]
    result = preparation.house_cleaning(
        spark, write_rows(tmp_path, "houses", rows)
    ).filter("house_id >= 9")
    assert collect_sorted_rows(
        result.select("house_id", "lot_area", "zoning", "alley", "street", "sale_price")
    ) == [
        (9, 9, "a", "No", None, 9),
        (10, 21, "a", "No", None, 1000),
        (11, 5, "a", "No", None, None),
    ]


def test_house_features(spark, tmp_path):
    house = dict.fromkeys(HOUSE_MEASURES, 10) | {
        "house_id": 1,
        "lot_area": 0,
        "living_area": 30,
        "deck_area": 5,
    }
    house |= {
        "year_built": 1990,
        "year_remod": 2005,
        "garage_year": 1995,
        "year_sold": 2000,
    }
    result = preparation.house_features(
        spark, write_rows(tmp_path, "houses", [house])
    ).first()
    assert result[1:10] == (300, 300, 20, 100, 20, 20, 45, 30, 40)
    assert result[10:] == (None, None, None, 1 / 3, -70, 15, 10, -5, 5, 10, 5)


def test_churn_features(spark, tmp_path):
    columns = [
        "subscriber_id",
        "tenure",
        "monthly_charges",
        "total_charges",
        "contract",
        "phone_service",
        "tech_support",
    ]
    rows = [
        ("a", 0, 20.0, " ", "Month-to-month", "No", "No internet service"),
        ("b", 1, 40.0, "120", "One year", "Yes", "No"),
        ("c", 4, 60.0, "390", "Two year", "Yes", "Yes"),
    ]
    data_dir = write_rows(
        tmp_path, "subscribers", (dict(zip(columns, row)) for row in rows)
    )
    a, b, c = sorted(preparation.churn_features(spark, data_dir).collect())
    # Before scaling, the payment ratios are 1, 2 and 1.5, and the charges per service 20, 40 and 30.
    assert a[1:] == (1, 0, 0, 0, 0, 0, 0, 0, [], None)
    assert b[1:9] == pytest.approx((0, 1 / 4, 1 / 2, 120 / 390, 1, 1 / 16, 1 / 2, 1))
    assert (c.payment_ratio, c.charge_per_service) == (0.5, 0.5)
    assert c.indicators == ["phone_service=Yes", "tech_support=Yes"]


def test_vote_charts(spark, tmp_path):
    rows = [
        {
            "movie_id": 1,
            "vote_average": 8.0,
            "vote_count": 2500,
            "ten_star_votes": [9] * 10,
        },
        {
            "movie_id": 2,
            "vote_average": 6.0,
            "vote_count": 400,
            "ten_star_votes": [0] * 10,
        },
    ]
    result = rankings.movie_vote_charts(
        spark, write_rows(tmp_path, "movies", rows)
    ).collect()
    assert all(row.rank_no == row.movie_id for row in result)
    assert {(row.chart, row.movie_id): row.score for row in result} == pytest.approx(
        {
            ("average", 1): 8,
            ("average_count", 1): 80,
            ("average_count", 2): 6,
            ("weighted", 1): 7.5,
            ("weighted", 2): 199 / 29,
            ("bayesian", 1): 5.5 - 1.959964 * (8.25 / 101) ** 0.5,
            ("bayesian", 2): 0,
        }
    )


def test_segment_top_products(spark, tmp_path):
    # The only customer gets the highest recency score and the lowest frequency score, which maps to new_customers.
    rows = [
        make_invoice_line("1", 7, 1, "tea", 2, "Old name"),
        make_invoice_line("2", 7, 2, "tea", 1, "New name"),
        make_invoice_line("2", 7, 2, "Tea", 3),
    ]
    result = retail.segment_top_products(
        spark,
        write_rows(
            tmp_path, "invoice_lines", [*rows, make_invoice_line("C3", 7, 3, "jam")]
        ),
    )
    assert collect_sorted_rows(result) == [
        ("new_customers", 1, "Tea", "x", 3, 3.75, 1),
        ("new_customers", 2, "tea", "Old name", 3, 3.75, 1),
    ]


def test_next_products(spark, tmp_path):
    # Tea is in two of three baskets and jam in one of those, so the lift is (1 / 2) / (1 / 3).
    rows = [
        make_invoice_line("1", 1, 1, "tea"),
        make_invoice_line("1", 1, 1, "jam"),
        make_invoice_line("2", 2, 2, "salt"),
        make_invoice_line("3", 2, 3, "tea"),
    ]
    result = baskets.customer_next_products(
        spark, write_rows(tmp_path, "invoice_lines", rows), country="Peru"
    )
    assert collect_sorted_rows(result) == [
        (2, 1, "jam", pytest.approx(1.5), "champions")
    ]

"""Test data quality on 21 synthetic customer records, few enough to verify every score by hand."""

import datetime as dt
from collections import Counter

import pytest

from millrace import plans
from tests.support.odd_tables import write_tables
from tests.support.tables import rows, values


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    default_ages = iter([25, 26, 27, 28, 29, 29, 30, 31, 32, 33, 38, 42])
    age_overrides = {
        2: 35,
        3: None,
        10: None,
        16: None,
        4: 150,
        6: -5,
        12: 180,
        19: 200,
    }
    email_overrides = {
        3: "c@",
        10: "j@",
        16: "p@",
        7: "G@SHOP.TEST",
        8: " h@shop.test ",
    }
    customers = [
        {
            "customer_id": n,
            "email": email_overrides.get(n, f"user{n}@shop.test"),
            "full_name": f"Customer {n}",
            "age": age_overrides[n] if n in age_overrides else next(default_ages),
            "city": None if n in (5, 10, 14, 16) else "Kazan",
            "gender": "female",
            "phone": "+70000000000" if n in (5, 9, 12, 15, 19) else "8 000 000-00-00",
            "registration_date": dt.date(2024, 1, n),
        }
        for n in range(1, 21)
    ]
    raw_records = [
        {**row, "line_no": n} for n, row in enumerate([*customers, customers[1]])
    ]
    return write_tables(tmp_path_factory.mktemp("example"), customers_raw=raw_records)


def test_validation_report(spark, shop):
    report_df = plans.customer_validation_report(spark, shop)
    assert dict(
        rows(report_df.filter("layer = 'domain'"), "check_name", "valid_rows")
    ) == {
        "valid_email": 17,
        "valid_phone": 5,
        "valid_age_range": 14,
        "required_fields": 21,
        "unique_id": 19,
        "all": 3,
    }
    assert values(report_df.filter("layer = 'business'"), "valid_rows") == [
        16,
        17,
        20,
        21,
    ]
    [(score, verdict)] = set(rows(report_df, "overall_score", "verdict"))
    assert (round(score, 4), verdict) == (0.5857, "FAILED")


def test_quality_scores(spark, shop):
    overall_df = plans.customer_quality_metrics(spark, shop).filter("subject = 'all'")
    assert dict(rows(overall_df, "metric", "metric_value")) == pytest.approx(
        {"duplicates": 0.0476, "weighted_score": 0.8905, "report_score": 0.9554},
        abs=5e-5,
    )
    scores = values(plans.row_quality_scores(spark, shop), "quality_score")
    assert [scores[0], sum(scores) / 21, scores[-1]] == pytest.approx(
        [16.7, 81.3, 100], abs=0.05
    )


def test_cleaning_and_triage(spark, shop):
    ages = dict(rows(plans.clean_customers(spark, shop), "customer_id", "age"))
    assert (len(ages), ages[3]) == (16, 31)
    statuses = values(plans.customer_error_triage(spark, shop), "status")
    assert Counter(statuses) == {"clean": 13, "fixed": 1, "quarantined": 7}

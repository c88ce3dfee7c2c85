"""Tests that approximate jobs stay within their documented error bounds."""

import datetime as dt
from collections import defaultdict

import pytest

from millrace import plans
from tests.support.tables import check_in_parallel, rows, read_source_rows


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2) if true_count else 0


def test_event_profile(spark, all_tables):
    def check(data_dir):
        events = read_source_rows(data_dir, "web_events")
        profile = rows(plans.approx_event_profile(spark, data_dir))
        assert len(profile) == 13
        for name, *counts in profile:
            column, _, nested_field = name.partition(".")
            values = [
                (e[column] or {}).get(nested_field) if nested_field else e[column]
                for e in events
            ]
            non_missing = [
                value for value in values if value is not None and value == value
            ]
            assert counts == [
                len(non_missing),
                len(values) - len(non_missing),
                approx_count(len(set(non_missing))),
            ]

    check_in_parallel(check, all_tables)


def test_trailing_visitors(spark, all_tables):
    def check(data_dir):
        users_by_day = defaultdict(set)
        for event in read_source_rows(data_dir, "web_events"):
            if event["event_timestamp"]:
                users_by_day[event["event_timestamp"].date()] |= {event["user_id"]} - {
                    None
                }

        def get_trailing_users(day):
            return set().union(
                *[users_by_day.get(day - dt.timedelta(n), ()) for n in range(30)]
            )

        expected = [
            (
                day,
                approx_count(len(users_by_day[day])),
                approx_count(len(get_trailing_users(day))),
            )
            for day in sorted(users_by_day)
        ]
        assert rows(plans.approx_trailing_visitors(spark, data_dir)) == expected

    check_in_parallel(check, all_tables)


def test_outlier_fences(spark, all_tables):
    def check(data_dir):
        totals_by_product = defaultdict(dict)
        for item in read_source_rows(data_dir, "order_items"):
            totals_by_product[item["product_id"]][item["item_id"]] = item["total_price"]
        actual = rows(plans.approx_outlier_fences(spark, data_dir))
        assert [row[:2] for row in actual] == sorted(
            (key, len(v)) for key, v in totals_by_product.items()
        )
        for product_id, n, q1, median, q3, outlier_count in actual:
            totals, iqr_margin = (
                totals_by_product[product_id].values(),
                (q3 - q1) * 3 / 2,
            )
            for p, estimate in {0.25: q1, 0.5: median, 0.75: q3}.items():
                assert estimate in totals
                assert sum(total < estimate for total in totals) <= (p + 0.01) * n + 1
                assert sum(total <= estimate for total in totals) >= (p - 0.01) * n - 1
            assert outlier_count == sum(
                not q1 - iqr_margin <= total <= q3 + iqr_margin for total in totals
            )

    check_in_parallel(check, all_tables)


def test_sentiment_meets_auc_threshold_on_held_out_reviews(
    spark, sample_tables, tmp_path
):
    scored_df = plans.feedback_sentiment_score(
        spark, sample_tables, output_dir=str(tmp_path)
    )
    held_out = rows(scored_df.filter("NOT is_training"), "label", "sentiment_score")
    pos_scores, neg_scores = (
        [score for label, score in held_out if label == target] for target in (1, 0)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in pos_scores for n in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc >= 0.8
    report = spark.read.json(str(tmp_path / "sentiment_quality")).first()
    assert (report["positives"], report["roc_auc"]) == (
        len(pos_scores),
        pytest.approx(auc),
    )


def test_sentiment_score_depends_only_on_comment_text(spark, all_tables):
    def check(data_dir):
        reviews = {
            r["feedback_id"]: r for r in read_source_rows(data_dir, "feedback_docs")
        }
        scored_rows = rows(plans.feedback_sentiment_score(spark, data_dir))
        score_by_comment = {}
        commented_ids = [
            feedback_id
            for feedback_id, review in reviews.items()
            if review["comment_text"]
        ]
        assert [row[0] for row in scored_rows] == sorted(commented_ids)
        for feedback_id, label, is_training, score in scored_rows:
            rating = reviews[feedback_id]["rating"] or 0
            feedback_date = reviews[feedback_id]["feedback_date"]
            assert label == (1 if 4 <= rating <= 5 else 0 if 1 <= rating <= 2 else None)
            is_before_cutoff = (
                feedback_date is not None and feedback_date < dt.datetime(2025, 4, 1)
            )
            assert is_training == (label is not None and is_before_cutoff)
            assert score == score_by_comment.setdefault(
                reviews[feedback_id]["comment_text"].lower(), score
            )
            assert 0 <= score <= 1

    check_in_parallel(check, all_tables)

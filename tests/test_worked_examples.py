"""Tests against hand-calculated expected results on small synthetic datasets."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from plumbline.plans import chats, posts, prices, sales, scans, scores
from plumbline.sources import schemas
from tests.support import assert_same_rows, collect_sorted_rows, write_table


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    """Write eight cases labeled 1, 1, 0, 0, 0, 0, 0, 1 by descending score, plus two invalid rows."""
    score_label_pairs = [
        (0.9, 1),
        (0.8, 1),
        (0.6, 0),
        *[(0.3, 0)] * 4,
        (0.2, 1),
        (1.5, 1),
        (0.4, None),
    ]
    rows = [
        (case_id, "m", None, *pair) for case_id, pair in enumerate(score_label_pairs)
    ]
    return write_table(tmp_path_factory.mktemp("cases"), schemas.SCORED_CASES, rows)


def write_closing_prices(data_dir, closes):
    rows = [
        (day, "T", date(2022, 1, 3) + timedelta(day), *[float(x)] * 4, 1)
        for day, x in enumerate(closes)
    ]
    return write_table(data_dir, schemas.STOCK_PRICES, rows)


def make_post(post_id, text=None, engagement=None):
    return post_id, text, None, None, 0, None, None, engagement


def test_roc_and_precision_recall_curves(spark, cases):
    assert_same_rows(
        collect_sorted_rows(
            scores.score_roc_pr_curves(spark, cases).drop("model_name")
        ),
        [
            (0.9, 1, 0, 1 / 3, 0.0, 1.0),
            (0.8, 2, 0, 2 / 3, 0.0, 1.0),
            (0.6, 2, 1, 2 / 3, 0.2, 2 / 3),
            (0.3, 2, 5, 2 / 3, 1.0, 2 / 7),
            (0.2, 3, 5, 1.0, 1.0, 3 / 8),
        ],
    )


def test_fleet_cost_curve_and_cost_vs_f1_tradeoff(spark, cases):
    # Each of the eight valid cases represents 300,000 readings per day.
    curve = collect_sorted_rows(
        scores.score_fleet_cost_curve(spark, cases).filter(
            "threshold_pct IN (20, 21, 95)"
        )
    )
    assert curve == [
        ("m", 20, 0, 1_500_000, 750_000_000, 0.5455),
        ("m", 21, 300_000, 1_500_000, 3_750_000_000, 0.4),
        ("m", 95, 900_000, 0, 9_000_000_000, 0.0),
    ]
    assert collect_sorted_rows(scores.score_cost_vs_f1(spark, cases)) == [
        (
            "m",
            5,
            750_000_000,
            0.5455,
            61,
            3_000_000_000,
            0.8,
            2_250_000_000,
            821_250_000_000,
        )
    ]


def test_review_workload(spark, cases):
    expected = (
        "m",
        "unknown",
        2 / 3,
        2 / 3,
        19_999,
        13_333,
        6_667,
        6_666,
        19_999 / 30,
        83,
    )
    assert_same_rows(
        collect_sorted_rows(scores.score_review_workload(spark, cases)), [expected]
    )


def test_return_moments_and_histogram(spark, tmp_path):
    source = write_closing_prices(tmp_path, [100, 100, 100, 130])
    assert_same_rows(
        collect_sorted_rows(prices.price_return_moments(spark, source)),
        [("T", 3, 0.1, 0.5**0.5, -1.5)],
    )
    histogram_df = prices.price_return_histogram(spark, source)
    assert_same_rows(
        collect_sorted_rows(histogram_df.filter("n > 0")),
        [("T", 0, 0.0, 0.5, 2), ("T", 59, 29.5, 30.0, 1)],
    )
    assert histogram_df.count() == 60


def test_baseline_lags_linear_trend_by_seven_thirds_of_a_step(spark, tmp_path):
    metrics_df = prices.price_baseline_gate(
        spark, write_closing_prices(tmp_path, range(200, 245, 3))
    )
    assert_same_rows(
        collect_sorted_rows(metrics_df),
        [("T", 2, 7.0, 7.0, 50 * (7 / 239 + 7 / 242), 100.0, "supplementary")],
    )


def test_engagement_box_plot_statistics(spark, tmp_path):
    rows = [
        make_post(post_id, engagement=x)
        for post_id, x in enumerate([1, 2, 3, 4, 5, 100, None])
    ]
    box_plot_df = posts.post_engagement_box(
        spark, write_table(tmp_path, schemas.SOCIAL_POSTS, rows)
    )
    assert collect_sorted_rows(box_plot_df) == [(0, 6, 2.25, 3.5, 4.75, 1.0, 5.0, 0, 1)]


def test_keyword_and_semantic_search(spark, tmp_path):
    def make_vector(x, y):
        return [x, y, *[0.0] * 62]

    write_table(
        tmp_path,
        schemas.SOCIAL_POSTS,
        [make_post(1, "mi"), make_post(2, "Ka lo!"), make_post(3, "ka")],
    )
    write_table(
        tmp_path,
        schemas.POST_VECTORS,
        [(1, make_vector(3.0, 4.0)), (2, make_vector(-1.0, 0.0))],
    )
    source = write_table(
        tmp_path, schemas.SEARCH_QUERIES, [(7, "KA", make_vector(2.0, 0.0))]
    )
    # Document frequencies across the three posts and the query: 3 for "ka", 1 each for "lo" and "ka lo".
    common_idf = 1 + math.log(5 / 4)
    rare_idf = 1 + math.log(5 / 2)
    partial_match_score = common_idf / math.hypot(common_idf, rare_idf, rare_idf)
    hits = collect_sorted_rows(posts.post_keyword_search(spark, source))
    assert_same_rows(
        hits, [(7, 1, 3, 1.0), (7, 2, 2, partial_match_score), (7, 3, 1, 0.0)]
    )
    assert_same_rows(
        collect_sorted_rows(posts.post_search_job(spark, source).drop("query_id")),
        [
            ("keyword", 1, 3, "ka", 1.0, (1 + partial_match_score) / 3, False),
            (
                "keyword",
                2,
                2,
                "ka lo",
                partial_match_score,
                (1 + partial_match_score) / 3,
                False,
            ),
            ("keyword", 3, 1, "mi", 0.0, (1 + partial_match_score) / 3, True),
            ("semantic", 1, 1, "mi", 0.6, 0.6, True),
        ],
    )


def test_years_are_aligned_by_position_not_by_date(spark, tmp_path):
    rows = [(1, date(2022, 12, 30), 10.0), (1, date(2023, 1, 1), 30.0)]
    assert collect_sorted_rows(
        sales.sales_year_over_year(
            spark, write_table(tmp_path, schemas.DAILY_SALES, rows)
        )
    ) == [
        (1, 1, 2022, date(2022, 12, 30), 10.0, date(2023, 1, 1), 30.0),
        (1, 2, 2022, date(2022, 12, 31), 20.0, None, None),
    ]


def test_interaction_sequences_and_feature_histograms(spark, tmp_path):
    rows = [
        (1, "b", "2024-01-01", "billing", "positive", "chat", 90, 1, "s", 1),
        (2, "a", "2024-01-03", "billing", "negative", "chat", 30, 1, "s", 1),
        (3, "a", "2024-01-02", None, None, "email", None, None, "s", None),
        (4, "a", "never", "other", None, None, None, None, "s", 0),
    ]
    source = write_table(tmp_path, schemas.CHAT_LOGS, rows)
    padding = [0.0] * 5
    assert_same_rows(
        collect_sorted_rows(chats.chat_last_sequences(spark, source)),
        [
            (
                "a",
                [
                    *[padding] * 8,
                    [0.5, 0.5, 0.0, 0.0, 1 / 6],
                    [1.0, 0.0, 1.0, 1.0, 0.5],
                ],
                2,
                1,
            ),
            ("b", [*[padding] * 9, [1.0] * 5], 1, 1),
        ],
    )
    nonempty_bins_df = chats.chat_feature_histograms(spark, source).filter(
        "n > 0 AND feature LIKE 'n_%'"
    )
    assert_same_rows(
        collect_sorted_rows(nonempty_bins_df),
        [
            ("n_escalations", 1, 12, -0.5, 0.04, 2, 25.0),
            ("n_interactions", 1, 0, 1.0, 0.04, 1, 12.5),
            ("n_interactions", 1, 24, 1.0, 0.04, 1, 12.5),
        ],
    )


def test_recall_and_miss_risk_when_network_always_predicts_normal(spark, tmp_path):
    weight_rows = [
        ("n", 1, unit, 9.0 * (unit == 0), [0.0] * 256, None) for unit in range(5)
    ]
    site_label_pairs = [
        ("x", "normal"),
        ("x", "effusion"),
        ("x", "effusion"),
        (None, "covid19"),
        ("x", "unclear"),
    ]
    scan_rows = [
        (scan_id, site, None, [0] * 256, label)
        for scan_id, (site, label) in enumerate(site_label_pairs)
    ]
    write_table(tmp_path, schemas.NETWORK_WEIGHTS, weight_rows)
    source = write_table(
        tmp_path,
        schemas.XRAY_SCANS,
        [*scan_rows, scan_rows[0], (9, "x", None, None, "pneumonia")],
    )
    assert collect_sorted_rows(
        scans.scan_recall_by_site(spark, source).drop("network")
    ) == [
        ("unknown", "covid19", 1, 0, 0.0, 1, 1),
        ("x", "effusion", 2, 0, 0.0, 1, 1),
        ("x", "normal", 1, 1, 1.0, 2, 1),
    ]
    assert collect_sorted_rows(
        scans.scan_triage_miss_risk(spark, source).drop("network")
    ) == [
        ("auto", 4, 0.8, 3, 3, 1.0),
        ("rescan", 1, 0.2, 1, 0, 0.0),
        ("review", 0, 0.0, 0, 0, 0.0),
    ]

"""Evaluate the models on held-out data and check that they handle empty training sets."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from ringvault.mart.sql import BILLING_LEG, ISSUE_LEG, TRAFFIC_LEG
from ringvault.models import queries
from ringvault.sources.sql import VALID_BILLING, VALID_ISSUE, TRAFFIC_RECORDS
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, collect_rows, run_sql
from tests.samples import make_bill, make_profile, make_traffic_record, make_ticket

pytestmark = pytest.mark.slow

CHURNED = f"""
    SELECT user_id, NOT bool_or(year(created_at) = 2018)
    FROM ({VALID_BILLING})
    WHERE quarter(created_at) = 4
    GROUP BY user_id
    HAVING bool_or(year(created_at) = 2017)"""

USER_FEATURES = f"""
    SELECT user_id, ln(1 + greatest(sum(billing_sum), 0)) AS log_billing,
        ln(1 + greatest(sum(traffic_amount), 0)) AS log_traffic,
        ln(1 + greatest(sum(issue_cnt), 0)) AS log_issues
    FROM (
        FROM ({BILLING_LEG})
        UNION ALL BY NAME FROM ({TRAFFIC_LEG}) UNION ALL BY NAME FROM ({ISSUE_LEG}))
    GROUP BY user_id
    HAVING count(bill_cnt) > 0"""

UNSEEN_TICKETS = f"""
    SELECT title, description, service FROM ({VALID_ISSUE}) WHERE year(start_time) >= 2018"""

TEXTS_TO_ROUTE = """
    SELECT title, description, count(*) AS row_count
    FROM stg_issue
    WHERE year(start_time) >= 2018 OR coalesce(trim(service, ' '), '') = ''
    GROUP BY ALL"""

TRAFFIC_DAYS = f"""
    SELECT user_id, time_stamp::DATE AS traffic_date, count(*) AS record_cnt,
        count(*) FILTER (metered IS NOT TRUE) AS faulty_cnt,
        coalesce(sum(size) FILTER (metered), 0)::BIGINT AS traffic_amount
    FROM (SELECT *, bytes_sent >= 0 AND bytes_received >= 0 AS metered FROM ({TRAFFIC_RECORDS}))
    GROUP BY ALL"""

BEFORE_2018 = {
    "stg_billing": "trim(created_at) < '2018'",
    "stg_payment": "trim(pay_date) < '2018'",
    "stg_issue": "year(start_time) < 2018",
    "stg_traffic": "timestamp_ms < epoch_ms(TIMESTAMP '2018-01-01')",
    "mdm_user": "year(registered_at) < 2018",
}


def restage(folder, target, **table_queries):
    for table, sql in table_queries.items():
        run_sql(f"COPY ({sql}) TO '{Path(target, table)}.parquet'", folder)
    return str(target)


def k_means_cost(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_k_means(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(40):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_churned_users_score_higher_than_retained_users(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = dict(collect_rows(queries.churn_scores(spark, folder)))
    churned = dict(run_sql(CHURNED, folder).fetchall())
    assert scores.keys() == churned.keys()
    assert all(0 <= score <= 1 for score in scores.values())

    churned_scores = np.array([scores[user] for user in scores if churned[user]])
    retained_scores = np.array([scores[user] for user in scores if not churned[user]])
    assert (churned_scores[:, None] > retained_scores).mean() > 0.68


def test_churn_scores_do_not_leak_future_data(spark, sample, tmp_path):
    table_queries = {
        table: f"FROM {table} WHERE {predicate}"
        for table, predicate in BEFORE_2018.items()
    }
    pre_2018_scores_df = queries.churn_scores(
        spark, restage(sample, tmp_path, **table_queries)
    )
    assert collect_rows(pre_2018_scores_df) == collect_rows(
        queries.churn_scores(spark, sample)
    )


def test_churn_model_learns_injected_signal_among_edge_case_rows(spark, stage):
    # In each cohort, users with an odd ID open a ticket and churn the following year.
    tables = generate_edge_case_tables()
    for year, users in ((2015, range(100, 140)), (2017, range(200, 210))):
        for user in users:
            billed_years = [year] if user % 2 else range(year, 2018)
            tables["stg_billing"] += [
                make_bill(f"{billed_year}-11-01", user_id=user)
                for billed_year in billed_years
            ]
            tables["stg_issue"] += [make_ticket(f"{year}-12-01", user_id=str(user))] * (
                user % 2
            )

    scores = dict(collect_rows(queries.churn_scores(spark, stage(**tables).folder)))
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[user] > 0.5 for user in range(200, 210)] == [False, True] * 5


def test_churn_scores_are_equal_without_training_history(spark, stage):
    bills = [
        make_bill("2017-10-01"),
        make_bill("2017-12-31", user_id=2),
        make_bill("2017-09-30", user_id=3),
    ]
    scores_df = queries.churn_scores(spark, stage(stg_billing=bills).folder)
    assert collect_rows(scores_df) == [(1, 0.5), (2, 0.5)]


def test_segmentation_cost_is_close_to_best_reference_k_means_run(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    segments_df = queries.user_segments(spark, folder)
    assert_matches_sql(segments_df.drop("segment"), USER_FEATURES, folder)

    actual = np.array(collect_rows(segments_df))
    features, segments = actual[:, 1:4], actual[:, 4]
    points = features / features.std(axis=0)
    rng = np.random.default_rng(1)
    best_cost = min(
        k_means_cost(points, reference_k_means(points, rng)) for _ in range(100)
    )
    assert set(segments) == {0, 1, 2, 3, 4}
    assert k_means_cost(points, segments) <= 1.1 * best_cost


@pytest.mark.parametrize("users", [1, 3])
def test_identical_users_share_a_segment(spark, stage, users):
    staging = stage(
        stg_billing=[make_bill(billing_sum="-4", user_id=user) for user in range(users)]
    )
    actual = collect_rows(queries.user_segments(spark, staging.folder))
    assert actual == [(user, 0.0, 0.0, 0.0, 0) for user in range(users)]


def test_service_prediction_accuracy_on_held_out_tickets(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    prediction_rows = collect_rows(queries.issue_service_prediction(spark, folder))
    predicted = {
        (title, description): service
        for title, description, _, service in prediction_rows
    }
    is_correct = [
        predicted[row[:2]] == row[2]
        for row in run_sql(UNSEEN_TICKETS, folder).fetchall()
    ]
    assert np.mean(is_correct) > 0.75


def test_service_prediction_uses_full_text_and_ignores_held_out_labels(spark, stage):
    # Synthetic log output that precedes the only informative token.
    log = "0042 " * 20_000
    tickets = [
        make_ticket(description="антенна", service="tv"),
        make_ticket(description="router", service="web"),
        make_ticket("2018-01-01", description=f"{log} ROUTER", service="radio"),
        *[make_ticket(None, title=None, description="Антенна", service=" ")] * 2,
    ]
    predictions_df = queries.issue_service_prediction(
        spark, stage(stg_issue=tickets).folder
    )
    assert collect_rows(predictions_df, "row_count", "predicted_service") == [
        (1, "WEB"),
        (2, "TV"),
    ]


@pytest.mark.parametrize(("lessons", "service"), [([], None), ([make_ticket()], "TV")])
def test_service_prediction_with_zero_or_one_training_rows(
    spark, stage, lessons, service
):
    staging = stage(
        stg_issue=[*lessons, make_ticket("2018-01-01", title=None, description="")]
    )
    predictions_df = queries.issue_service_prediction(spark, staging.folder)
    assert collect_rows(predictions_df) == [(None, "", 1, service)]


def test_detects_injected_anomalies_across_traffic_scales(spark, stage):
    rng = random.Random(3)
    days = [date(2015, 1, 1) + timedelta(day) for day in range(60)]
    anomaly_factors = {(1, days[10]): 50, (1, days[11]): 50, (5, days[20]): 0.02}

    def make_daily_record(user, day):
        size = (
            10 ** (3 + user)
            * rng.uniform(0.6, 1.6)
            * anomaly_factors.get((user, day), 1)
        )
        return make_traffic_record(str(day), user_id=user, bytes_sent=round(size))

    records = [make_daily_record(user, day) for user in range(6) for day in days]
    records += [
        make_traffic_record(str(days[30]), user_id=user, bytes_sent=-1)
        for user in (2, 9)
    ]
    staging = stage(
        stg_traffic=records, mdm_user=[make_profile(user_id=user) for user in range(3)]
    )

    scores_df = queries.traffic_anomaly_scores(spark, staging.folder)
    assert scores_df.filter("anomaly_score >= 0").count() == 6 * 60 + 1
    assert collect_rows(
        scores_df.filter("finding IS NOT NULL"), "user_id", "traffic_date", "finding"
    ) == [
        (1, days[10], "surge"),
        (1, days[11], "surge"),
        (2, days[30], "meter_fault"),
        (5, days[20], "drop"),
        (9, days[30], "meter_fault"),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.churn_scores, queries.user_segments, queries.traffic_anomaly_scores],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("query", "answer", "sql"),
    [
        (queries.user_segments, "segment", USER_FEATURES),
        (queries.issue_service_prediction, "predicted_service", TEXTS_TO_ROUTE),
        (queries.traffic_anomaly_scores, "anomaly_score", TRAFFIC_DAYS),
    ],
    ids=["segments", "routing", "anomalies"],
)
def test_every_edge_case_row_gets_a_prediction(spark, awkward, query, answer, sql):
    predictions_df = query(spark, awkward).dropna(subset=answer)
    assert assert_matches_sql(
        predictions_df.drop(answer, "usual_amount", "finding"), sql, awkward
    )

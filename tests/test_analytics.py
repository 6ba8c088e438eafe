"""Tests with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import date, timedelta

from ringvault.analytics import queries
from tests.compare import collect_rows
from tests.samples import make_bill, make_payment, make_traffic_record, make_ticket


def make_monthly_bills(*amounts, user_id=1):
    return [
        make_bill(
            billing_sum=amount, billing_period=f"2013-{month:02}", user_id=user_id
        )
        for month, amount in enumerate(amounts, 1)
        if amount
    ]


def test_revenue_bridge_reconciles_month_over_month(spark, stage):
    bills = [
        *make_monthly_bills("10", None, "7"),
        *make_monthly_bills("5", "8", "6", user_id=2),
    ]
    assert collect_rows(
        queries.revenue_bridge_monthly(spark, stage(stg_billing=bills).folder)
    ) == [
        ("2013-01", 0, 15, 0, 0, 0, 0, 15),
        ("2013-02", 15, 0, 0, 3, 0, -10, 8),
        ("2013-03", 8, 0, 7, 0, -2, 0, 13),
    ]


def test_revert_is_missed_only_when_both_amounts_are_in_same_load(spark, stage):
    def make_reverted_bills(user_id, corrected_at):
        versions = {"2013-02-01": "10", corrected_at: "12", "2015-01-01": "10"}
        return [
            make_bill(created_at, amount, user_id=user_id)
            for created_at, amount in versions.items()
        ]

    staging = stage(
        stg_billing=make_reverted_bills(1, "2013-03-01")
        + make_reverted_bills(2, "2014-03-01")
    )
    missed_reverts_df = queries.bill_reverts_missed(spark, staging.folder)
    assert collect_rows(missed_reverts_df, "user_id", "source_sum", "vault_sum") == [
        (1, 10, 12)
    ]


def test_ticket_closed_at_midnight_is_excluded_from_new_day_backlog(spark, stage):
    tickets = [
        make_ticket("2013-01-01 08:00", "2013-01-02 00:00"),
        make_ticket("2013-01-01 09:00"),
        make_ticket("2013-01-01 09:00", "2013-01-03 12:00"),
        make_ticket("2013-01-01 10:00", "2013-01-01 10:00"),
        make_ticket("2013-01-01 11:00", "2013-01-01 10:00"),
    ]
    assert collect_rows(
        queries.issue_backlog_daily(spark, stage(stg_issue=tickets).folder)
    ) == [
        ("TV", date(2013, 1, 1), 3, 1, 2, 2),
        ("TV", date(2013, 1, 2), 0, 1, 1, 1),
        ("TV", date(2013, 1, 3), 0, 1, 0, 1),
    ]


def test_outage_requires_tickets_from_many_distinct_users(spark, stage):
    tickets = [make_ticket(str(date(2013, 1, 1) + timedelta(day))) for day in range(60)]
    tickets += [make_ticket(f"2013-02-10 10:{minute:02}") for minute in range(20)]
    tickets += [make_ticket("2013-02-20", user_id=str(user)) for user in range(20)]
    daily_df = queries.issue_bursts(spark, stage(stg_issue=tickets).folder)
    assert collect_rows(daily_df.filter("is_outage"), "ticket_date") == [
        (date(2013, 2, 20),)
    ]


def test_traffic_windows_around_ticket_include_start_and_exclude_end(spark, stage):
    timestamps = [
        "2013-03-01 23:59:59",
        "2013-03-02",
        "2013-04-01",
        "2013-04-02",
        "2013-05-02",
    ]
    staging = stage(
        stg_issue=[make_ticket("2013-04-01", "2013-04-02")],
        stg_traffic=[
            make_traffic_record(ts, bytes_sent=10**n, bytes_received=0)
            for n, ts in enumerate(timestamps)
        ],
    )
    traffic_df = queries.traffic_around_issues(spark, staging.folder)
    assert collect_rows(traffic_df, "bytes_before", "bytes_during", "bytes_after") == [
        (10, 100, 1000)
    ]


def test_links_users_transitively_ignoring_blank_phones_and_cross_type_matches(
    spark, stage
):
    staging = stage(
        stg_payment=[
            make_payment(user_id=4, account="a", phone=" "),
            make_payment(user_id=2, account=" A", phone="555-0102"),
            make_payment(user_id=3, account="b", phone="555-0102"),
            make_payment(user_id=5, account="d1", phone=" "),
        ],
        stg_traffic=[make_traffic_record(user_id=3), make_traffic_record(user_id=1)],
    )
    groups = collect_rows(queries.user_same_as_groups(spark, staging.folder))
    assert groups == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)]

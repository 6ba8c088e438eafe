"""Verify that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ringvault.analytics import queries as analytics
from ringvault.analytics import sql as analytics_sql
from ringvault.mart import queries as mart
from ringvault.mart import sql as mart_sql
from ringvault.plans import queries as plans
from ringvault.plans import sql as plans_sql
from ringvault.quality import queries as quality
from ringvault.quality import sql as quality_sql
from ringvault.sources import sql as sources_sql
from ringvault.vault import queries as vault
from ringvault.vault import sql as vault_sql
from tests.compare import assert_matches_sql

QUERIES = {
    vault.ods_billing: sources_sql.TYPED_BILLING,
    vault.ods_issue: sources_sql.TYPED_ISSUE,
    vault.ods_mdm: sources_sql.TYPED_MASTER,
    vault.ods_payment: sources_sql.TYPED_PAYMENT,
    vault.ods_traffic: sources_sql.TYPED_TRAFFIC,
    vault.hashed_billing: vault_sql.HASHED_BILLING,
    vault.hashed_issue: vault_sql.HASHED_ISSUE,
    vault.hashed_mdm: vault_sql.HASHED_MASTER,
    vault.hashed_payment: vault_sql.HASHED_PAYMENT,
    vault.hashed_traffic: vault_sql.HASHED_TRAFFIC,
    vault.hub_user: vault_sql.USER_HUB,
    vault.hub_text_keys: vault_sql.TEXT_HUBS,
    vault.vault_links: vault_sql.LINKS,
    vault.billing_vault_load: vault_sql.BILLING_HISTORY,
    vault.issue_vault_load: vault_sql.ISSUE_HISTORY,
    vault.mdm_vault_load: vault_sql.MASTER_HISTORY,
    vault.payment_vault_load: vault_sql.PAYMENT_HISTORY,
    vault.traffic_vault_load: vault_sql.TRAFFIC_HISTORY,
    vault.sat_user_phone: vault_sql.PHONE_HISTORY,
    vault.sat_device_address: vault_sql.ADDRESS_HISTORY,
    mart.report_billing_leg: mart_sql.BILLING_LEG,
    mart.report_payment_leg: mart_sql.PAYMENT_LEG,
    mart.report_traffic_leg: mart_sql.TRAFFIC_LEG,
    mart.report_issue_leg: mart_sql.ISSUE_LEG,
    mart.report_development: mart_sql.DEVELOPMENT,
    plans.billing_year_reload: plans_sql.RELOADED_BILLS,
    plans.mdm_refresh_load: plans_sql.MASTER_AFTER_REFRESH,
    quality.source_quarantine: quality_sql.QUARANTINE_CAUSES,
    quality.source_profile: quality_sql.COLUMN_PROFILE,
    analytics.bill_corrections: analytics_sql.CORRECTED_BILLS,
    analytics.bill_reverts_missed: analytics_sql.MISSED_REVERTS,
    analytics.tariff_revenue_monthly: analytics_sql.TARIFF_REVENUE,
    analytics.tariff_migrations: analytics_sql.TARIFF_CHANGES,
    analytics.revenue_bridge_monthly: analytics_sql.REVENUE_BRIDGE,
    analytics.service_subscriptions: analytics_sql.SUBSCRIPTIONS,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.issue_resolution_times: analytics_sql.RESOLUTION_TIMES,
    analytics.issue_backlog_daily: analytics_sql.DAILY_BACKLOG,
    analytics.issue_bursts: analytics_sql.TICKET_BURSTS,
    analytics.traffic_around_issues: analytics_sql.TRAFFIC_AROUND_TICKETS,
    analytics.user_overview: analytics_sql.USER_OVERVIEW,
    analytics.users_without_master: analytics_sql.USERS_WITHOUT_MASTER,
    analytics.user_same_as_groups: analytics_sql.SAME_AS_GROUPS,
}
END_TO_END_QUERIES = {
    plans.vault_resume_after_stop: plans_sql.PAYMENT_ROWS_PER_USER,
}


def make_cases(sql_by_query, dataset, *marks):
    return [
        pytest.param(
            (query, sql, dataset), id=f"{query.__name__}-{dataset}", marks=marks
        )
        for query, sql in sql_by_query.items()
    ]


CASES = [
    *make_cases(END_TO_END_QUERIES, "awkward", pytest.mark.slow),
    *make_cases(QUERIES, "awkward"),
    *make_cases(QUERIES, "sample"),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, sample):
    """Submit all selected cases to a thread pool, since a single small job leaves most cores idle."""
    folders = {"awkward": awkward, "sample": sample}

    def compare(query, sql, dataset):
        return assert_matches_sql(query(spark, folders[dataset]), sql, folders[dataset])

    tests = (test for test in request.session.items if test.module is request.module)
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, case):
    assert comparisons[case].result() > 0

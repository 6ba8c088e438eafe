"""Reference implementations of the reports in DuckDB SQL."""

from ringvault.sources.sql import CURRENT_PROFILES
from ringvault.vault import sql as vault

_PERIOD_YEAR = "left(billing_period, 4)::INTEGER"
_SEGMENT = """billing_year, legal_type, district, billing_mode,
    year(registered_at)::INTEGER AS registration_year, is_vip"""
_SUMS = """sum(payment_sum)::DECIMAL(18,2) AS payment_sum,
    sum(billing_sum)::DECIMAL(18,2) AS billing_sum,
    sum(issue_cnt)::BIGINT AS issue_cnt, sum(traffic_amount)::BIGINT AS traffic_amount"""
_DIMENSIONS = (
    "billing_year",
    "legal_type",
    "district",
    "billing_mode",
    "registration_year",
)


def _billing_leg(history: str) -> str:
    return f"""
    SELECT user_id, {_PERIOD_YEAR} AS billing_year,
        sum(billing_sum)::DECIMAL(18,2) AS billing_sum, count(*) AS bill_cnt
    FROM (
        FROM ({history})
        QUALIFY row_number() OVER (
            PARTITION BY billing_pk ORDER BY effective_from DESC, billing_sum NULLS LAST) = 1)
    GROUP BY ALL"""


def _payment_leg(history: str) -> str:
    return f"""
    SELECT user_id, {_PERIOD_YEAR} AS billing_year,
        sum(payment_sum)::DECIMAL(18,2) AS payment_sum, count(*) AS payment_cnt
    FROM ({history})
    GROUP BY ALL"""


BILLING_LEG = _billing_leg(vault.BILLING_HISTORY)
PAYMENT_LEG = _payment_leg(vault.PAYMENT_HISTORY)

TRAFFIC_LEG = f"""
    SELECT user_id, year(time_stamp)::INTEGER AS billing_year,
        sum(bytes_sent + bytes_received)::BIGINT AS traffic_amount, count(*) AS record_cnt
    FROM ({vault.TRAFFIC_HISTORY})
    GROUP BY ALL"""

ISSUE_LEG = f"""
    SELECT user_id, year(start_time)::INTEGER AS billing_year, count(*) AS issue_cnt
    FROM ({vault.ISSUE_HISTORY})
    GROUP BY ALL"""


def _billed_years(billing_sql: str, payment_sql: str) -> str:
    return f"""
    SELECT user_id, billing_year, coalesce(payment_sum, 0) AS payment_sum, billing_sum,
        coalesce(issue_cnt, 0) AS issue_cnt, coalesce(traffic_amount, 0) AS traffic_amount
    FROM ({billing_sql})
    LEFT JOIN ({payment_sql}) USING (user_id, billing_year)
    LEFT JOIN ({TRAFFIC_LEG}) USING (user_id, billing_year)
    LEFT JOIN ({ISSUE_LEG}) USING (user_id, billing_year)
    WHERE billing_year >= 2012"""


def _segment_report(billing_sql: str, payment_sql: str, counted: str = "true") -> str:
    return f"""
    SELECT {_SEGMENT}, {_SUMS}
    FROM ({_billed_years(billing_sql, payment_sql)}) JOIN ({vault.MASTER_HISTORY}) USING (user_id)
    WHERE {counted}
    GROUP BY ALL"""


def _known_by_year_end(history: str) -> str:
    return f"FROM ({history}) WHERE year(load_date) <= {_PERIOD_YEAR}"


_BILLED_YEARS = _billed_years(BILLING_LEG, PAYMENT_LEG)

SEGMENT_REPORT = _segment_report(BILLING_LEG, PAYMENT_LEG)
SEGMENT_REPORT_WITH_LATE_PAYMENTS = _segment_report(
    BILLING_LEG, _payment_leg(vault.PAYMENT_HISTORY_WITH_LATE)
)
SEGMENT_REPORT_AT_YEAR_END = _segment_report(
    _billing_leg(_known_by_year_end(vault.BILLING_HISTORY)),
    _payment_leg(_known_by_year_end(vault.PAYMENT_HISTORY)),
    counted="year(load_date) <= billing_year",
)

USER_YEAR_REPORT = f"""
    SELECT user_id, billing_year, legal_type, district, billing_mode, is_vip, registered_at,
        payment_sum, billing_sum, issue_cnt, traffic_amount
    FROM ({_BILLED_YEARS}) JOIN ({vault.MASTER_HISTORY}) USING (user_id)"""

CURRENT_PROFILE_REPORT = f"""
    SELECT {_SEGMENT}, count(*) AS user_cnt, {_SUMS}
    FROM ({_BILLED_YEARS}) LEFT JOIN ({CURRENT_PROFILES}) USING (user_id)
    GROUP BY ALL"""

LEAKAGE = f"""
    WITH bills AS ({BILLING_LEG}), legs AS (
        SELECT 'billing_sum' AS measure, user_id, billing_year, billing_sum::DECIMAL(21,2) AS amount
        FROM bills
        UNION ALL SELECT 'payment_sum', user_id, billing_year, payment_sum FROM ({PAYMENT_LEG})
        UNION ALL SELECT 'issue_cnt', user_id, billing_year, issue_cnt FROM ({ISSUE_LEG})
        UNION ALL
        SELECT 'traffic_amount', user_id, billing_year, traffic_amount FROM ({TRAFFIC_LEG})
    ), master AS (
        SELECT user_id, count(*)::INTEGER AS records FROM ({vault.MASTER_HISTORY}) GROUP BY ALL
    )
    SELECT measure, billing_year, coalesce(sum(amount), 0) AS vault_total,
        coalesce(sum(amount) FILTER (bill_cnt IS NULL), 0) AS unbilled,
        coalesce(sum(amount) FILTER (bill_cnt > 0 AND records IS NULL), 0) AS unregistered,
        coalesce(sum(amount * (records - 1)) FILTER (bill_cnt > 0), 0) AS overcounted,
        vault_total - unbilled - unregistered + overcounted AS reported
    FROM legs LEFT JOIN bills USING (user_id, billing_year) LEFT JOIN master USING (user_id)
    WHERE billing_year >= 2012
    GROUP BY measure, billing_year"""

DEVELOPMENT = f"""
    WITH stored AS (
        SELECT *, {_PERIOD_YEAR} AS billing_year, year(load_date)::INTEGER AS load_year
        FROM (FROM ({vault.BILLING_HISTORY}) UNION ALL BY NAME FROM ({vault.PAYMENT_HISTORY}))
    ), known AS (
        SELECT stages.*, billing_sum, payment_sum
        FROM (SELECT DISTINCT billing_year, load_year FROM stored) stages
        JOIN stored
            ON stored.billing_year = stages.billing_year AND stored.load_year <= stages.load_year
        QUALIFY billing_pk IS NULL OR row_number() OVER (
            PARTITION BY stages.load_year, billing_pk
            ORDER BY effective_from DESC, billing_sum NULLS LAST) = 1
    ), totals AS (
        SELECT billing_year, load_year, coalesce(sum(billing_sum), 0)::DECIMAL(18,2) AS billed,
            coalesce(sum(payment_sum), 0)::DECIMAL(18,2) AS paid
        FROM known
        GROUP BY ALL
    )
    SELECT billing_year, load_year,
        (billed - lag(billed, 1, 0) OVER by_load)::DECIMAL(18,2) AS billing_change,
        (paid - lag(paid, 1, 0) OVER by_load)::DECIMAL(18,2) AS payment_change,
        billed AS billing_sum, paid AS payment_sum
    FROM totals
    WINDOW by_load AS (PARTITION BY billing_year ORDER BY load_year)"""

SUBTOTALS = f"""
    SELECT billing_year, legal_type, district, billing_mode, count(*) AS fact_rows, {_SUMS},
        coalesce(sum(billing_sum) FILTER (is_vip), 0)::DECIMAL(18,2) AS vip_billing_sum
    FROM ({SEGMENT_REPORT})
    GROUP BY CUBE (billing_year, legal_type, district, billing_mode)
    HAVING count(*) > 0"""

DISTRICT_TRENDS = f"""
    WITH years AS (
        SELECT district, billing_year, coalesce(sum(billing_sum), 0)::DECIMAL(18,2) AS billing_sum,
            sum(payment_sum)::DECIMAL(18,2) AS payment_sum
        FROM ({SEGMENT_REPORT})
        GROUP BY ALL
    )
    SELECT this.*, last.billing_sum AS previous_billing_sum,
        (this.billing_sum - last.billing_sum)::DOUBLE / nullif(last.billing_sum, 0) AS growth,
        this.payment_sum::DOUBLE / nullif(this.billing_sum, 0) AS collected,
        rank() OVER (PARTITION BY this.billing_year ORDER BY this.billing_sum DESC)::INTEGER
            AS district_rank
    FROM years this
    LEFT JOIN years last
        ON last.district = this.district AND last.billing_year = this.billing_year - 1"""

_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, {name}::VARCHAR AS member, min(billing_year) AS first_year,
        row_number() OVER (ORDER BY min(billing_year), {name}) AS id
    FROM report
    GROUP BY {name}""" for name in _DIMENSIONS)
_MEMBER_IDS = ", ".join(
    f"(SELECT id FROM members WHERE dimension = '{name}' AND member = {name}::VARCHAR) AS {name}_id"
    for name in _DIMENSIONS
)

DIMENSION_MEMBERS = f"WITH report AS ({SEGMENT_REPORT}) {_MEMBERS}"

FACT = f"""
    WITH report AS ({SEGMENT_REPORT}), members AS ({_MEMBERS})
    SELECT *, {_MEMBER_IDS} FROM report"""

"""Reference implementations of the analytics queries in DuckDB SQL."""

from ringvault.mart import sql as mart
from ringvault.sources.sql import (
    CURRENT_BILLS,
    CURRENT_PROFILES,
    DISTINCT_PAYMENTS,
    VALID_BILLING,
    VALID_ISSUE,
    VALID_MASTER,
    VALID_PAYMENT,
    VALID_ROWS,
    VALID_TRAFFIC,
    TICKETS,
    TRAFFIC_RECORDS,
)
from ringvault.vault.sql import BILLING_HISTORY

_BILL_KEY = "user_id, billing_period, service, tariff"
_PERIOD_START = "(billing_period || '-01')::DATE"
_TRAFFIC_AMOUNT = "coalesce(sum(size), 0)::BIGINT AS traffic_amount"

CORRECTED_BILLS = f"""
    SELECT {_BILL_KEY}, count(*) AS version_cnt, min(created_at) AS first_created_at,
        max(created_at) AS last_created_at,
        first(billing_sum ORDER BY created_at, billing_sum NULLS LAST) AS first_sum,
        first(billing_sum ORDER BY created_at DESC, billing_sum NULLS LAST) AS newest_sum,
        (newest_sum - first_sum)::DECIMAL(18,2) AS change
    FROM (SELECT DISTINCT * FROM ({VALID_BILLING}))
    GROUP BY {_BILL_KEY}
    HAVING count(DISTINCT coalesce(billing_sum::VARCHAR, 'none')) > 1"""

MISSED_REVERTS = f"""
    SELECT {_BILL_KEY}, bills.billing_sum AS source_sum, history.billing_sum AS vault_sum,
        created_at AS source_created_at, effective_from AS vault_effective_from
    FROM ({CURRENT_BILLS}) bills
    JOIN (
        FROM ({BILLING_HISTORY})
        QUALIFY row_number() OVER (
            PARTITION BY billing_pk ORDER BY effective_from DESC, billing_sum NULLS LAST) = 1
    ) history USING ({_BILL_KEY})
    WHERE source_sum IS DISTINCT FROM vault_sum"""

TARIFF_REVENUE = f"""
    SELECT *, revenue::DOUBLE / user_cnt AS revenue_per_user,
        revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY billing_period, service), 0)
            AS service_share
    FROM (
        SELECT billing_period, service, tariff, count(*) AS user_cnt,
            coalesce(sum(billing_sum), 0)::DECIMAL(18,2) AS revenue
        FROM ({CURRENT_BILLS})
        GROUP BY ALL)"""

TARIFF_CHANGES = f"""
    WITH main_tariffs AS (
        FROM ({CURRENT_BILLS})
        QUALIFY row_number() OVER (
            PARTITION BY user_id, service, billing_period
            ORDER BY billing_sum DESC NULLS LAST, tariff) = 1
    )
    SELECT service, from_tariff, tariff AS to_tariff,
        left(billing_period, 4)::INTEGER AS billing_year, count(*) AS move_cnt,
        count(DISTINCT user_id) AS user_cnt
    FROM (
        SELECT *,
            lag(tariff) OVER (PARTITION BY user_id, service ORDER BY billing_period) AS from_tariff
        FROM main_tariffs)
    WHERE from_tariff <> tariff
    GROUP BY ALL"""

REVENUE_BRIDGE = f"""
    WITH billed AS (
        SELECT user_id, {_PERIOD_START} AS month, coalesce(sum(billing_sum), 0) AS now
        FROM ({CURRENT_BILLS})
        GROUP BY ALL
    ), parts AS (
        SELECT strftime(month, '%Y-%m') AS billing_period, sum(earlier) AS opening,
            sum(now) FILTER (month = first_month) AS new_users,
            sum(now) FILTER (month > first_month AND earlier IS NULL) AS returning_users,
            sum(greatest(now - earlier, 0)) AS increases, sum(least(now - earlier, 0)) AS decreases,
            -sum(earlier) FILTER (now IS NULL) AS lost_users, sum(now) AS closing
        FROM billed
        FULL JOIN (SELECT user_id, month + INTERVAL 1 MONTH AS month, now AS earlier FROM billed)
            USING (user_id, month)
        JOIN (SELECT user_id, min(month) AS first_month FROM billed GROUP BY ALL) USING (user_id)
        WHERE month <= (SELECT max(month) FROM billed)
        GROUP BY ALL
    )
    SELECT billing_period, coalesce(COLUMNS(* EXCLUDE (billing_period)), 0)::DECIMAL(18,2)
    FROM parts"""

SUBSCRIPTIONS = f"""
    WITH bills AS (
        SELECT *, {_PERIOD_START} AS month FROM ({CURRENT_BILLS})
    ), starts AS (
        SELECT user_id, service, month FROM bills
        EXCEPT SELECT user_id, service, (month + INTERVAL 1 MONTH)::DATE FROM bills
    )
    SELECT user_id, service, min(billing_period) AS first_period,
        max(billing_period) AS last_period, count(DISTINCT billing_period) AS month_cnt,
        coalesce(sum(billing_sum), 0)::DECIMAL(18,2) AS revenue
    FROM bills ASOF JOIN starts USING (user_id, service, month)
    GROUP BY user_id, service, starts.month"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY registration_year) AS cohort_users
        FROM (
            SELECT user_id, year(min(registered_at))::INTEGER AS registration_year
            FROM ({VALID_MASTER})
            GROUP BY user_id)
    ), billed AS (
        SELECT *, billing_period = max(billing_period) OVER (PARTITION BY user_id) AS is_last
        FROM (SELECT DISTINCT user_id, billing_period FROM ({VALID_BILLING}))
    )
    SELECT registration_year, billing_period, cohort_users, count(*) AS billed_users,
        count(*) / cohort_users AS billed_share, count(*) FILTER (is_last) AS last_billed_users
    FROM billed JOIN cohorts USING (user_id)
    GROUP BY registration_year, billing_period, cohort_users"""

_PERIOD_TOTALS = f"""
    SELECT user_id, billing_period, coalesce(billed, 0)::DECIMAL(18,2) AS billed,
        coalesce(paid, 0)::DECIMAL(18,2) AS paid, last_pay_date, bills
    FROM (
        SELECT user_id, billing_period, sum(billing_sum) AS billed, count(*) AS bills
        FROM ({CURRENT_BILLS})
        GROUP BY ALL)
    FULL JOIN (
        SELECT user_id, billing_period, sum(payment_sum) AS paid, max(pay_date) AS last_pay_date
        FROM ({DISTINCT_PAYMENTS})
        GROUP BY ALL) USING (user_id, billing_period)"""

SETTLEMENTS = f"""
    SELECT * EXCLUDE (bills),
        CASE WHEN bills IS NULL THEN 'no_bill' WHEN paid >= billed THEN 'settled'
            WHEN last_pay_date IS NULL THEN 'unpaid' ELSE 'short' END AS status
    FROM ({_PERIOD_TOTALS})"""

MONTHLY_BALANCE = f"""
    SELECT user_id, billing_period, billed, paid,
        sum(billed - paid) OVER (PARTITION BY user_id ORDER BY billing_period)::DECIMAL(18,2)
            AS balance
    FROM ({_PERIOD_TOTALS})"""

OPEN_CHARGES = f"""
    WITH RECURSIVE periods AS ({_PERIOD_TOTALS}), charges AS (
        SELECT user_id, billing_period, billed AS charge,
            row_number() OVER (PARTITION BY user_id ORDER BY billing_period) AS turn
        FROM periods
        WHERE billed > 0
    ), credits AS (
        SELECT user_id, 1::BIGINT AS turn,
            greatest(sum(paid) + sum(if(billed < 0, -billed, 0)), 0) AS credit
        FROM periods
        GROUP BY user_id
        UNION ALL
        SELECT user_id, turn + 1, greatest(credit - charge, 0)
        FROM credits JOIN charges USING (user_id, turn)
    )
    SELECT user_id, billing_period, charge, (charge - credit)::DECIMAL(18,2) AS open_amount,
        date_diff('month', {_PERIOD_START},
            (SELECT max({_PERIOD_START}) FROM periods WHERE bills > 0))::INTEGER AS age_months
    FROM charges JOIN credits USING (user_id, turn)
    WHERE charge > credit"""

DAYS_TO_SETTLE = f"""
    WITH paid AS (
        SELECT user_id, billing_period, pay_date,
            sum(payment_sum) OVER (PARTITION BY user_id, billing_period ORDER BY pay_date) AS so_far
        FROM ({DISTINCT_PAYMENTS})
    ), compared AS (
        SELECT user_id, billing_period, pay_date,
            max(pay_date) FILTER (coalesce(so_far, 0) < billed)
                OVER (PARTITION BY user_id, billing_period) AS last_short
        FROM ({_PERIOD_TOTALS}) LEFT JOIN paid USING (user_id, billing_period)
        WHERE billed > 0
    ), charges AS (
        SELECT billing_period,
            min(pay_date) FILTER (last_short IS NULL OR pay_date > last_short)
                - last_day({_PERIOD_START}) AS days
        FROM compared
        GROUP BY user_id, billing_period
    )
    SELECT billing_period, count(*) AS charge_cnt, count(days) AS settled_cnt,
        quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
    FROM charges
    GROUP BY ALL"""

DUPLICATE_POSTINGS = f"""
    SELECT user_id, pay_doc_type, pay_doc_num, count(*) AS posting_cnt,
        min(pay_date) AS first_date, max(pay_date) AS last_date,
        sum(amount)::DECIMAL(18,2) AS posted_sum,
        (sum(amount) - first(amount ORDER BY pay_date DESC, amount))::DECIMAL(18,2) AS excess_sum
    FROM (SELECT *, coalesce(payment_sum, 0) AS amount FROM ({DISTINCT_PAYMENTS}))
    WHERE pay_doc_num IS NOT NULL
    GROUP BY user_id, pay_doc_type, pay_doc_num
    HAVING count(*) > 1"""

ARRIVAL_LAGS = f"""
    WITH arrivals AS (
        SELECT 'billing' AS source, billing_period, created_at::DATE AS arrived
        FROM (SELECT DISTINCT * FROM ({VALID_BILLING}))
        UNION ALL SELECT 'payment', billing_period, pay_date FROM ({DISTINCT_PAYMENTS})
    ), lags AS (
        SELECT source, year({_PERIOD_START})::INTEGER AS billing_year,
            date_diff('month', {_PERIOD_START}, arrived)::INTEGER AS lag_months,
            count(*) AS row_count,
            count(*) FILTER (year(arrived) > year({_PERIOD_START})) AS after_year_end
        FROM arrivals
        GROUP BY ALL
    )
    SELECT *, sum(row_count) OVER (PARTITION BY source, billing_year ORDER BY lag_months)
        / sum(row_count) OVER (PARTITION BY source, billing_year) AS cumulative_share
    FROM lags"""

DAILY_TOTALS = f"""
    SELECT user_id, time_stamp::DATE AS traffic_date, count(*) AS record_cnt,
        count(DISTINCT device_id) AS device_cnt, {_TRAFFIC_AMOUNT}, max(time_stamp) AS last_time_stamp
    FROM ({TRAFFIC_RECORDS})
    GROUP BY ALL"""

USAGE_SESSIONS = f"""
    WITH marked AS (
        SELECT *, time_stamp > lag(time_stamp) OVER (
            PARTITION BY user_id, device_id ORDER BY time_stamp) + INTERVAL 30 MINUTE AS resumes
        FROM ({TRAFFIC_RECORDS})
    ), numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER (
            PARTITION BY user_id, device_id ORDER BY time_stamp) AS session
        FROM marked
    )
    SELECT user_id, device_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
        count(*) AS record_cnt, {_TRAFFIC_AMOUNT}
    FROM numbered
    GROUP BY user_id, device_id, session"""

ADDRESS_INTERVALS = f"""
    WITH sightings AS (
        SELECT device_id, time_stamp, max(device_ip_addr) AS device_ip_addr
        FROM ({VALID_TRAFFIC})
        WHERE device_ip_addr <> ''
        GROUP BY ALL
    ), runs AS (
        SELECT device_id, device_ip_addr, min(time_stamp) AS valid_from, count(*) AS sightings
        FROM (
            SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time_stamp)
                - row_number() OVER (PARTITION BY device_id, device_ip_addr ORDER BY time_stamp)
                AS island
            FROM sightings)
        GROUP BY device_id, device_ip_addr, island
    )
    SELECT device_id, valid_from, device_ip_addr, lead(valid_from) OVER by_time AS valid_to,
        row_number() OVER by_time AS version, sightings
    FROM runs
    WINDOW by_time AS (PARTITION BY device_id ORDER BY valid_from)"""

TRAFFIC_BY_DISTRICT = f"""
    SELECT strftime(time_stamp, '%Y-%m') AS traffic_month, district, count(*) AS record_cnt,
        count(DISTINCT records.user_id) AS user_cnt, {_TRAFFIC_AMOUNT}
    FROM ({TRAFFIC_RECORDS}) records
    ASOF LEFT JOIN (
        SELECT user_id, registered_at, min(district) AS district FROM ({VALID_MASTER}) GROUP BY ALL
    ) moves ON moves.user_id = records.user_id AND time_stamp >= registered_at
    GROUP BY ALL"""

UNBILLED_MONTHS = f"""
    WITH billed AS (
        SELECT DISTINCT user_id, billing_period FROM ({VALID_BILLING})
    ), used AS (
        SELECT user_id, strftime(time_stamp, '%Y-%m') AS traffic_month, count(*) AS record_cnt,
            {_TRAFFIC_AMOUNT}
        FROM ({TRAFFIC_RECORDS})
        GROUP BY ALL
    )
    SELECT used.*,
        max(billing_period) FILTER (billing_period < traffic_month) AS last_billed_period,
        min(billing_period) FILTER (billing_period > traffic_month) AS next_billed_period
    FROM used LEFT JOIN billed USING (user_id)
    GROUP BY ALL
    HAVING count(*) FILTER (billing_period = traffic_month) = 0"""

TOP_USERS_BY_TRAFFIC = f"""
    WITH districts AS (
        SELECT user_id, first(district ORDER BY registered_at DESC, district) AS district
        FROM ({VALID_MASTER})
        GROUP BY ALL
    ), yearly AS (
        SELECT year(time_stamp)::INTEGER AS traffic_year, district, user_id, {_TRAFFIC_AMOUNT}
        FROM ({TRAFFIC_RECORDS}) LEFT JOIN districts USING (user_id)
        GROUP BY ALL
    )
    SELECT traffic_year, district,
        row_number() OVER (peers ORDER BY traffic_amount DESC, user_id)::INTEGER AS place,
        user_id, traffic_amount,
        traffic_amount / nullif(sum(traffic_amount) OVER peers, 0) AS district_share
    FROM yearly
    WINDOW peers AS (PARTITION BY traffic_year, district)
    QUALIFY place <= 10"""

RESOLUTION_TIMES = f"""
    SELECT service, strftime(start_time, '%Y-%m') AS start_month, count(*) AS ticket_cnt,
        count(*) FILTER (end_time IS NULL) AS open_cnt,
        count(*) FILTER (end_time < start_time) AS invalid_cnt, avg(hours) AS mean_hours,
        quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
    FROM (
        SELECT *,
            if(end_time >= start_time, (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9, NULL)
                AS hours
        FROM ({TICKETS}))
    GROUP BY ALL"""

DAILY_BACKLOG = f"""
    WITH valid AS (
        FROM ({TICKETS}) WHERE end_time IS NULL OR end_time >= start_time
    ), events AS (
        SELECT service, start_time AS instant, 1 AS change FROM valid
        UNION ALL SELECT service, end_time, -1 FROM valid WHERE end_time IS NOT NULL
    ), levels AS (
        SELECT *, sum(change) OVER (PARTITION BY service ORDER BY instant)::BIGINT AS pending
        FROM (FROM events UNION ALL SELECT service, instant::DATE, 0 FROM events)
    )
    SELECT service, instant::DATE AS backlog_date, count(*) FILTER (change = 1) AS opened,
        count(*) FILTER (change = -1) AS closed, arg_max(pending, instant) AS backlog,
        max(pending) AS peak_backlog
    FROM levels
    GROUP BY ALL"""

TICKET_BURSTS = f"""
    WITH days AS (
        SELECT service, start_time::DATE AS ticket_date, count(DISTINCT user_id) AS user_cnt
        FROM ({VALID_ISSUE})
        GROUP BY ALL
    ), compared AS (
        SELECT days.*,
            sum(if(days.ticket_date - past.ticket_date > 28, 0, past.user_cnt))
                / least(max(days.ticket_date - past.ticket_date), 28) AS usual_user_cnt
        FROM days
        LEFT JOIN days past ON past.service = days.service AND past.ticket_date < days.ticket_date
        GROUP BY ALL
    )
    SELECT *, 2 * (sqrt(user_cnt) - sqrt(usual_user_cnt)) AS burst_score,
        coalesce(burst_score > 3, false) AS is_outage
    FROM compared"""

TRAFFIC_AROUND_TICKETS = f"""
    SELECT tickets.*,
        coalesce(sum(size) FILTER (time_stamp < start_time), 0)::BIGINT AS bytes_before,
        coalesce(sum(size) FILTER (time_stamp >= start_time AND time_stamp < end_time), 0)::BIGINT
            AS bytes_during,
        coalesce(sum(size) FILTER (time_stamp >= end_time), 0)::BIGINT AS bytes_after
    FROM ({TICKETS}) tickets
    LEFT JOIN ({TRAFFIC_RECORDS}) records ON records.user_id = tickets.user_id
        AND time_stamp >= start_time - INTERVAL 30 DAY AND time_stamp < end_time + INTERVAL 30 DAY
    WHERE end_time >= start_time
    GROUP BY ALL"""

USER_OVERVIEW = f"""
    WITH activity AS (
        SELECT user_id, count(DISTINCT device_id) AS device_cnt,
            first(phone ORDER BY pay_date DESC, phone DESC) FILTER (phone <> '') AS phone
        FROM ({VALID_ROWS})
        GROUP BY user_id
    ), legs AS (
        FROM ({mart.BILLING_LEG}) UNION ALL BY NAME FROM ({mart.PAYMENT_LEG})
        UNION ALL BY NAME FROM ({mart.ISSUE_LEG}) UNION ALL BY NAME FROM ({mart.TRAFFIC_LEG})
    )
    SELECT user_id, legal_type, district, billing_mode, is_vip, phone,
        coalesce(sum(payment_sum), 0)::DECIMAL(18,2) AS payment_sum,
        coalesce(sum(billing_sum), 0)::DECIMAL(18,2) AS billing_sum,
        coalesce(sum(issue_cnt), 0)::BIGINT AS issue_cnt,
        coalesce(sum(traffic_amount), 0)::BIGINT AS traffic_amount, device_cnt
    FROM activity LEFT JOIN ({CURRENT_PROFILES}) USING (user_id) LEFT JOIN legs USING (user_id)
    GROUP BY ALL"""

USERS_WITHOUT_MASTER = f"""
    SELECT user_id, if(user_id IN (SELECT user_id FROM mdm_user), 'unsound', 'absent') AS reason,
        count(*) FILTER (source = 'billing') AS billing_rows,
        count(*) FILTER (source = 'payment') AS payment_rows,
        count(*) FILTER (source = 'issue') AS issue_rows,
        count(*) FILTER (source = 'traffic') AS traffic_rows,
        min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
    FROM ({VALID_ROWS})
    GROUP BY user_id
    HAVING count(*) FILTER (source = 'mdm') = 0"""

SAME_AS_GROUPS = f"""
    WITH RECURSIVE holdings AS (
        SELECT user_id, 'account ' || account AS item FROM ({VALID_PAYMENT})
        UNION SELECT user_id, 'phone ' || phone FROM ({VALID_PAYMENT}) WHERE trim(phone, ' ') <> ''
        UNION SELECT user_id, 'device ' || device_id FROM ({VALID_TRAFFIC})
    ), ties AS (
        SELECT DISTINCT one.user_id, other.user_id AS partner
        FROM holdings one JOIN holdings other USING (item)
    ), reach AS (
        SELECT user_id, partner FROM ties
        UNION
        SELECT reach.user_id, ties.partner FROM reach JOIN ties ON ties.user_id = reach.partner
    )
    SELECT user_id, min(partner) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

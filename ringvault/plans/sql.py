"""DuckDB reference SQL for the expected output of the run plans."""

from ringvault.mart import sql as mart
from ringvault.sources import sql as sources
from ringvault.vault import sql as vault

INVENTORY = f"""
    SELECT table_name, year(load_date)::INTEGER AS load_year, count(*) AS row_count
    FROM ({vault.VAULT_ROWS})
    GROUP BY ALL
    UNION ALL
    SELECT 'fact', billing_year, count(*) FROM ({mart.SEGMENT_REPORT}) GROUP BY billing_year"""

YEARLY_FACT = f"""
    FROM ({mart.SEGMENT_REPORT_AT_YEAR_END})
    WHERE billing_year BETWEEN 2013 AND (SELECT max(year) FROM ({sources.VALID_ROWS}))"""

PAYMENT_ROWS_PER_USER = f"""
    SELECT user_id, year(load_date)::INTEGER AS load_year, count(link) AS link_rows,
        count(user_hashdiff) AS phone_rows, count(payment_hashdiff) AS payment_rows,
        coalesce(sum(payment_sum), 0)::DECIMAL(18,2) AS payment_sum
    FROM (
        FROM ({vault.LINKS}) WHERE link = 'payment'
        UNION ALL BY NAME FROM ({vault.PHONE_HISTORY})
        UNION ALL BY NAME FROM ({vault.PAYMENT_HISTORY}))
    GROUP BY ALL"""

RELOADED_BILLS = f"""
    FROM ({sources.TYPED_BILLING}) WHERE batch_year <> 2016
    UNION ALL
    FROM ({sources.TYPED_RESENT_BILLS}) WHERE batch_year = 2016"""

PAYMENTS_AFTER_RERUN = f"""
    SELECT rerun.* EXCLUDE (pay_pk, payment_hashdiff), first_run.load_date IS NULL AS is_new
    FROM ({vault.PAYMENT_HISTORY_WITH_LATE}) rerun
    LEFT JOIN ({vault.PAYMENT_HISTORY}) first_run
        USING (pay_pk, payment_hashdiff, effective_from)"""

MASTER_AFTER_REFRESH = f"""
    SELECT * EXCLUDE (delivery), make_timestamp(year(registered_at), 1, 1, 0, 0, 0) AS load_date,
        CASE WHEN min(delivery) = 2 THEN 'added' WHEN max(delivery) = 1 THEN 'gone_from_source'
            ELSE 'kept' END AS status
    FROM (
        SELECT *, 1 AS delivery FROM ({sources.VALID_MASTER})
        UNION ALL SELECT *, 2 FROM ({sources.VALID_MASTER_REFRESH}))
    GROUP BY ALL"""

REDELIVERED_CHANGES = f"""
    WITH latest AS (
        FROM ({vault.BILLING_HISTORY})
        QUALIFY load_date = max(load_date) OVER (PARTITION BY billing_pk)
    )
    SELECT user_id, billing_period, service, tariff, resent.billing_sum,
        created_at AS effective_from, count(load_date) = 0 AS new_key
    FROM ({sources.VALID_RESENT_BILLS}) resent
    LEFT JOIN latest USING (user_id, billing_period, service, tariff)
    GROUP BY user_id, billing_period, service, tariff, resent.billing_sum, created_at
    HAVING count(load_date) FILTER (latest.billing_sum IS NOT DISTINCT FROM resent.billing_sum) = 0
    """

RESTATED_FACT = f"""
    SELECT rebuilt.*, published.payment_sum AS payment_sum_before,
        rebuilt.payment_sum <> published.payment_sum AS restated
    FROM ({mart.SEGMENT_REPORT_WITH_LATE_PAYMENTS}) rebuilt
    JOIN ({mart.SEGMENT_REPORT}) published
        USING (billing_year, legal_type, district, billing_mode, registration_year)
    WHERE rebuilt.is_vip IS NOT DISTINCT FROM published.is_vip"""

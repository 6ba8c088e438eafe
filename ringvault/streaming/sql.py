"""Reference DuckDB SQL for the streaming output tables after all staged rows are processed.

Daily totals and settlements are defined alongside the analyses that compute them.
"""

from ringvault.sources.sql import VALID_BILLING
from ringvault.vault.sql import TRAFFIC_HISTORY

STORED_RECORDS = (
    f"SELECT * EXCLUDE (effective_from, traffic_hashdiff) FROM ({TRAFFIC_HISTORY})"
)

LATEST_BILLS = f"""
    SELECT user_id, billing_period, service, tariff,
        first(billing_sum ORDER BY created_at DESC, billing_sum NULLS LAST) AS billing_sum,
        max(created_at) AS created_at, min(created_at) AS first_created_at
    FROM ({VALID_BILLING})
    GROUP BY ALL"""

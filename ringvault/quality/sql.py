"""DuckDB reference SQL for the expected output of the data quality checks."""

from ringvault.sources import sql as sources
from ringvault.sources.catalog import SOURCES
from ringvault.vault.sql import HISTORIES


def _when_missing(column: str) -> str:
    return f"WHEN {sources.key(f'{column}::VARCHAR')} IS NULL THEN ['{column}', 'missing'] "


def _when_unreadable(column: str, parsed_expr: str) -> str:
    return (
        _when_missing(column)
        + f"WHEN {parsed_expr} IS NULL THEN ['{column}', 'unreadable'] "
    )


def _when_out_of_range(column: str, parsed_expr: str, range_check: str) -> str:
    return (
        _when_unreadable(column, parsed_expr)
        + f"WHEN NOT ({range_check}) THEN ['{column}', 'out_of_range'] "
    )


def _when_before_year(column: str, parsed_expr: str, min_year: int) -> str:
    return _when_out_of_range(column, parsed_expr, f"year({parsed_expr}) >= {min_year}")


# Validation checks for each staged table, in column order.
_DEFECT_CASES = {
    "stg_billing": (
        _when_missing("user_id"),
        _when_unreadable("billing_period", sources.PARSE_PERIOD),
        _when_missing("service"),
        _when_missing("tariff"),
        f"""WHEN billing_sum IS NOT NULL AND {sources.PARSE_BILLING_SUM} IS NULL
            THEN ['billing_sum', if(trim(billing_sum, ' ') = '', 'missing', 'unreadable')] """,
        _when_before_year("created_at", sources.PARSE_CREATED_AT, 2013),
    ),
    "stg_issue": (
        _when_unreadable("user_id", sources.PARSE_USER_ID),
        _when_before_year("start_time", "start_time", 2013),
        _when_missing("service"),
    ),
    "mdm_user": (
        *map(_when_missing, ("user_id", "legal_type", "district", "billing_mode")),
        _when_before_year("registered_at", "registered_at", 2010),
    ),
    "stg_payment": (
        *map(_when_missing, ("user_id", "pay_doc_type", "account")),
        _when_unreadable("billing_period", sources.PARSE_PERIOD),
        _when_before_year("pay_date", sources.PARSE_PAY_DATE, 2013),
    ),
    "stg_traffic": (
        _when_missing("user_id"),
        _when_out_of_range("timestamp_ms", "timestamp_ms", sources.TIMESTAMP_IN_RANGE),
        _when_missing("device_id"),
    ),
}

QUARANTINE_CAUSES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, fault[1] AS column_name, fault[2] AS defect,
        count(*) AS row_count
    FROM (SELECT CASE {"".join(when_clauses)} END AS fault FROM {table})
    WHERE fault IS NOT NULL
    GROUP BY fault""" for table, when_clauses in _DEFECT_CASES.items())

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{source.table}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
        count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (
            SELECT count({name}) AS n FROM {source.table} GROUP BY {name})) AS top_count
    FROM {source.table}""" for source in SOURCES for name in source.raw_columns)

# Maps each satellite to its source and the columns used for deduplication.
_SATELLITE_INPUTS = {
    "billing": (
        "billing",
        "user_id, billing_period, service, tariff, billing_sum, created_at",
    ),
    "issue": ("issue", "user_id, service, start_time, end_time, title, description"),
    "mdm": (
        "mdm",
        "user_id, legal_type, district, billing_mode, is_vip, registered_at",
    ),
    "payment": (
        "payment",
        "user_id, pay_doc_type, account, billing_period, pay_doc_num, payment_sum, pay_date",
    ),
    "traffic": (
        "traffic",
        "user_id, device_id, time_stamp, bytes_sent, bytes_received",
    ),
    "user": ("payment", "user_id, phone, pay_date"),
    "device": ("traffic", "device_id, device_ip_addr, time_stamp"),
}

RECONCILIATION = f"WITH sound AS ({sources.VALID_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{satellite}' AS satellite, year::INTEGER AS load_year, sound_rows,
        sound_rows - offers AS repeated_rows, offers - coalesce(kept, 0) AS unchanged_rows,
        coalesce(kept, 0) AS stored_rows
    FROM (
        SELECT year, count(*) AS sound_rows, count(DISTINCT ({dedup_cols})) AS offers
        FROM sound
        WHERE source = '{source}'
        GROUP BY year)
    LEFT JOIN (
        SELECT year(load_date) AS year, count(*) AS kept FROM ({HISTORIES[satellite]}) GROUP BY ALL)
        USING (year)""" for satellite, (source, dedup_cols) in _SATELLITE_INPUTS.items()
)

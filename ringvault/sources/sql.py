"""Reference DuckDB SQL for typed rows, valid rows and business records over the staging tables.

Each package has a module like this one. It defines the expected results of the package's queries,
favouring simplicity over scalability, and the tests compare the Spark jobs against it.
"""


def key(column: str) -> str:
    """Return SQL that trims and uppercases a key, yielding null if it is missing or blank."""
    return f"nullif(upper(trim({column}, ' ')), '')"


def _read(column: str, pattern: str, data_type: str) -> str:
    text = f"trim({column}, ' ')"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"


_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)

PARSE_PERIOD = _read("billing_period", "[0-9]{4}-(0[1-9]|1[0-2])", "VARCHAR")
PARSE_BILLING_SUM = _read("billing_sum", "-?[0-9]+([.][0-9]+)?", "DECIMAL(10,2)")
PARSE_CREATED_AT = _read("created_at", _TIMESTAMP_PATTERN, "TIMESTAMP")
PARSE_PAY_DATE = _read("pay_date", _TIMESTAMP_PATTERN, "TIMESTAMP") + "::DATE"
PARSE_USER_ID = _read("user_id", "[0-9]+", "BIGINT")
TIMESTAMP_IN_RANGE = """timestamp_ms BETWEEN epoch_ms(TIMESTAMP '2013-01-01')
    AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')"""


def _typed_billing(table: str) -> str:
    return f"""
    SELECT *, year(created_at)::INTEGER AS batch_year
    FROM (
        SELECT * REPLACE ({PARSE_BILLING_SUM} AS billing_sum, {PARSE_CREATED_AT} AS created_at)
        FROM (FROM {table} WHERE billing_sum IS NULL OR {PARSE_BILLING_SUM} IS NOT NULL))
    WHERE year(created_at) >= 2013"""


def _valid_billing(table: str) -> str:
    return f"""
    FROM (
        SELECT user_id, {PARSE_PERIOD} AS billing_period, {key("service")} AS service,
            {key("tariff")} AS tariff, billing_sum, created_at
        FROM ({_typed_billing(table)}))
    WHERE COLUMNS(['user_id', 'billing_period', 'service', 'tariff']) IS NOT NULL"""


def _typed_payment(table: str) -> str:
    return f"""
    SELECT *, year(pay_date)::INTEGER AS batch_year
    FROM (SELECT * REPLACE ({PARSE_PAY_DATE} AS pay_date) FROM {table})
    WHERE year(pay_date) >= 2013"""


def _valid_payment(table: str) -> str:
    return f"""
    FROM (
        SELECT user_id, {key("pay_doc_type")} AS pay_doc_type, {key("account")} AS account,
            {PARSE_PERIOD} AS billing_period, pay_doc_num, payment_sum, phone, pay_date
        FROM ({_typed_payment(table)}))
    WHERE COLUMNS(['user_id', 'pay_doc_type', 'account', 'billing_period']) IS NOT NULL"""


def _valid_master(table: str) -> str:
    return f"""
    FROM (
        SELECT user_id, {key("legal_type")} AS legal_type, {key("district")} AS district,
            {key("billing_mode")} AS billing_mode, is_vip, registered_at
        FROM {table}
        WHERE year(registered_at) >= 2010)
    WHERE COLUMNS(['user_id', 'legal_type', 'district', 'billing_mode']) IS NOT NULL"""


def _current_profiles(table: str) -> str:
    return f"""
    FROM ({_valid_master(table)})
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY registered_at DESC, legal_type, district, billing_mode, is_vip NULLS LAST) = 1"""


TYPED_BILLING = _typed_billing("stg_billing")
TYPED_RESENT_BILLS = _typed_billing("stg_billing_resent")
TYPED_PAYMENT = _typed_payment("stg_payment")

TYPED_ISSUE = f"""
    SELECT * REPLACE ({PARSE_USER_ID} AS user_id), year(start_time)::INTEGER AS batch_year
    FROM (FROM stg_issue WHERE user_id IS NULL OR {PARSE_USER_ID} IS NOT NULL)
    WHERE year(start_time) >= 2013"""

TYPED_MASTER = """
    SELECT *, year(registered_at)::INTEGER AS batch_year
    FROM mdm_user
    WHERE year(registered_at) >= 2010"""

TYPED_TRAFFIC = f"""
    SELECT user_id, make_timestamp(timestamp_ms // 1000 * 1000000) AS time_stamp, device_id,
        device_ip_addr, bytes_sent, bytes_received, year(time_stamp)::INTEGER AS batch_year
    FROM stg_traffic
    WHERE {TIMESTAMP_IN_RANGE}"""

VALID_BILLING = _valid_billing("stg_billing")
VALID_RESENT_BILLS = _valid_billing("stg_billing_resent")
VALID_PAYMENT = _valid_payment("stg_payment")
VALID_PAYMENT_WITH_LATE = _valid_payment(
    "(FROM stg_payment UNION ALL FROM stg_payment_late)"
)
VALID_MASTER = _valid_master("mdm_user")
VALID_MASTER_REFRESH = _valid_master("mdm_user_refresh")

VALID_ISSUE = f"""
    FROM (
        SELECT user_id, {key("service")} AS service, start_time, end_time, title, description
        FROM ({TYPED_ISSUE}))
    WHERE user_id IS NOT NULL AND service IS NOT NULL"""

VALID_TRAFFIC = f"""
    FROM (
        SELECT user_id, {key("device_id")} AS device_id, device_ip_addr, bytes_sent,
            bytes_received, time_stamp
        FROM ({TYPED_TRAFFIC}))
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL"""

# Union of the valid rows from all sources, tagged with their source and event year.
VALID_ROWS = f"""
    SELECT 'billing' AS source, year(created_at) AS year, * FROM ({VALID_BILLING})
    UNION ALL BY NAME SELECT 'issue' AS source, year(start_time) AS year, * FROM ({VALID_ISSUE})
    UNION ALL BY NAME SELECT 'mdm' AS source, year(registered_at) AS year, * FROM ({VALID_MASTER})
    UNION ALL BY NAME SELECT 'payment' AS source, year(pay_date) AS year, * FROM ({VALID_PAYMENT})
    UNION ALL BY NAME
    SELECT 'traffic' AS source, year(time_stamp) AS year, * FROM ({VALID_TRAFFIC})"""

CURRENT_PROFILES = _current_profiles("mdm_user")
REFRESHED_PROFILES = _current_profiles("mdm_user_refresh")

CURRENT_BILLS = f"""
    FROM ({VALID_BILLING})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, billing_period, service, tariff
        ORDER BY created_at DESC, billing_sum NULLS LAST) = 1"""

DISTINCT_PAYMENTS = f"SELECT DISTINCT * EXCLUDE (phone) FROM ({VALID_PAYMENT})"

TICKETS = f"""
    SELECT user_id, service, start_time, max(end_time) AS end_time
    FROM ({VALID_ISSUE})
    GROUP BY ALL"""

TRAFFIC_RECORDS = f"""
    SELECT DISTINCT * EXCLUDE (device_ip_addr), bytes_sent + bytes_received AS size
    FROM ({VALID_TRAFFIC})"""

"""DuckDB reference queries for the contents of the layers and the vault after a full load."""

from ringvault.sources import sql as sources

# The business keys of each link, and the source column of each string-keyed hub.
_LINK_KEYS = {
    "billing": "user_id, billing_period, service, tariff",
    "issue": "user_id, service",
    "mdm": "user_id, legal_type, district, billing_mode",
    "payment": "user_id, pay_doc_type, account, billing_period",
    "traffic": "user_id, device_id",
}
_TEXT_KEYS = """billing_period, service, tariff, legal_type, district, billing_mode,
    pay_doc_type, account, device_id AS device"""


def _hash(columns: str) -> str:
    length_prefixed = (
        f"coalesce(strlen({name}::VARCHAR) || ':' || {name}::VARCHAR, '-')"
        for name in columns.split(", ")
    )
    return f"upper(left(sha256(concat({', '.join(length_prefixed)})), 32))"


def _load_date(year_expr: str) -> str:
    return f"make_timestamp({year_expr}, 1, 1, 0, 0, 0) AS load_date"


def _hashed_layer_sql(
    valid_sql: str, link: str, time_col: str, pk: str, **hashdiffs: str
) -> str:
    keys = _LINK_KEYS[link]
    hash_inputs = {f"{key.removesuffix('_id')}_pk": key for key in keys.split(", ")}
    hash_inputs |= {pk: keys} | hashdiffs
    hash_cols = ", ".join(
        f"{_hash(inputs)} AS {name}" for name, inputs in hash_inputs.items()
    )
    return (
        f"SELECT *, {_load_date(f'year({time_col})')}, {hash_cols} FROM ({valid_sql})"
    )


def _satellite_sql(
    valid_sql: str, keys: str, payload: str, time_col: str, pk: str, hashdiff: str
) -> str:
    """Build a recursive query that detects payload changes for each key, year by year.

    The ``held`` column lists the hashdiffs from the latest load that stored rows for the key.
    """
    return f"""
    WITH RECURSIVE offered AS (
        SELECT DISTINCT {keys}, {payload}, {time_col} AS effective_from, {_load_date(f"year({time_col})")},
            {_hash(keys)} AS {pk}, {_hash(payload)} AS {hashdiff}
        FROM ({valid_sql})
    ), loads AS (
        SELECT {pk}, load_date, list(DISTINCT {hashdiff}) AS payloads,
            row_number() OVER (PARTITION BY {pk} ORDER BY load_date) AS step
        FROM offered
        GROUP BY {pk}, load_date
    ), walk AS (
        SELECT {pk}, load_date, step, payloads AS fresh, payloads AS held FROM loads WHERE step = 1
        UNION ALL
        SELECT {pk}, load_date, step, fresh, if(len(fresh) > 0, fresh, held)
        FROM (
            SELECT loads.*, held,
                list_filter(payloads, lambda offer: NOT list_contains(held, offer)) AS fresh
            FROM walk JOIN loads ON loads.{pk} = walk.{pk} AND loads.step = walk.step + 1)
    )
    SELECT offered.*
    FROM offered JOIN walk USING ({pk}, load_date)
    WHERE list_contains(fresh, {hashdiff})"""


def _link_satellite_sql(
    valid_sql: str, link: str, payload: str, time_col: str, pk: str
) -> str:
    return _satellite_sql(
        valid_sql, _LINK_KEYS[link], payload, time_col, pk, f"{link}_hashdiff"
    )


_ISSUE_PAYLOAD = "start_time, end_time, title, description"
_MASTER_PAYLOAD = "is_vip, registered_at"
_PAYMENT_PAYLOAD = "pay_doc_num, payment_sum"
_TRAFFIC_PAYLOAD = "time_stamp, bytes_sent, bytes_received"

HASHED_BILLING = _hashed_layer_sql(
    f"SELECT * RENAME (created_at AS effective_from) FROM ({sources.VALID_BILLING})",
    "billing",
    "effective_from",
    "billing_pk",
    billing_hashdiff="billing_sum",
)
HASHED_ISSUE = _hashed_layer_sql(
    sources.VALID_ISSUE,
    "issue",
    "start_time",
    "issue_pk",
    issue_hashdiff=_ISSUE_PAYLOAD,
)
HASHED_MASTER = _hashed_layer_sql(
    sources.VALID_MASTER, "mdm", "registered_at", "mdm_pk", mdm_hashdiff=_MASTER_PAYLOAD
)
HASHED_PAYMENT = _hashed_layer_sql(
    f"SELECT * RENAME (pay_date AS effective_from) FROM ({sources.VALID_PAYMENT})",
    "payment",
    "effective_from",
    "pay_pk",
    payment_hashdiff=_PAYMENT_PAYLOAD,
    user_hashdiff="phone",
)
HASHED_TRAFFIC = _hashed_layer_sql(
    sources.VALID_TRAFFIC,
    "traffic",
    "time_stamp",
    "traffic_pk",
    traffic_hashdiff=_TRAFFIC_PAYLOAD,
    device_hashdiff="device_ip_addr",
)

BILLING_HISTORY = _link_satellite_sql(
    sources.VALID_BILLING, "billing", "billing_sum", "created_at", "billing_pk"
)
ISSUE_HISTORY = _link_satellite_sql(
    sources.VALID_ISSUE, "issue", _ISSUE_PAYLOAD, "start_time", "issue_pk"
)
MASTER_HISTORY = _link_satellite_sql(
    sources.VALID_MASTER, "mdm", _MASTER_PAYLOAD, "registered_at", "mdm_pk"
)
PAYMENT_HISTORY = _link_satellite_sql(
    sources.VALID_PAYMENT, "payment", _PAYMENT_PAYLOAD, "pay_date", "pay_pk"
)
PAYMENT_HISTORY_WITH_LATE = _link_satellite_sql(
    sources.VALID_PAYMENT_WITH_LATE, "payment", _PAYMENT_PAYLOAD, "pay_date", "pay_pk"
)
TRAFFIC_HISTORY = _link_satellite_sql(
    sources.VALID_TRAFFIC, "traffic", _TRAFFIC_PAYLOAD, "time_stamp", "traffic_pk"
)
PHONE_HISTORY = _satellite_sql(
    sources.VALID_PAYMENT, "user_id", "phone", "pay_date", "user_pk", "user_hashdiff"
)
ADDRESS_HISTORY = _satellite_sql(
    sources.VALID_TRAFFIC,
    "device_id",
    "device_ip_addr",
    "time_stamp",
    "device_pk",
    "device_hashdiff",
)
HISTORIES = {
    "billing": BILLING_HISTORY,
    "issue": ISSUE_HISTORY,
    "mdm": MASTER_HISTORY,
    "payment": PAYMENT_HISTORY,
    "traffic": TRAFFIC_HISTORY,
    "user": PHONE_HISTORY,
    "device": ADDRESS_HISTORY,
}

USER_HUB = f"""
    SELECT user_id, {_load_date("year")}, source AS record_source, {_hash("user_id")} AS user_pk
    FROM ({sources.VALID_ROWS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY year, source) = 1"""

TEXT_HUBS = f"""
    SELECT hub, business_key, {_load_date("year")}, source AS record_source,
        {_hash("business_key")} AS hub_pk
    FROM ({sources.VALID_ROWS}) UNPIVOT (business_key FOR hub IN ({_TEXT_KEYS}))
    QUALIFY row_number() OVER (PARTITION BY hub, business_key ORDER BY year, source) = 1"""

_LINK_ROWS = " UNION ALL BY NAME ".join(f"""
    SELECT source AS link, {keys}, {_load_date("min(year)")}, {_hash(keys)} AS link_pk
    FROM sound
    WHERE source = '{link}'
    GROUP BY source, {keys}""" for link, keys in _LINK_KEYS.items())
LINKS = f"""
    WITH sound AS ({sources.VALID_ROWS})
    SELECT * EXCLUDE (load_date, link_pk), load_date, link_pk, {_hash("user_id")} AS user_pk
    FROM ({_LINK_ROWS})"""

# Every row of every vault table, with its table_name, load_date and, if it has one, user_id.
VAULT_ROWS = " UNION ALL BY NAME ".join(
    [
        f"SELECT 'hub_user' AS table_name, user_id, load_date FROM ({USER_HUB})",
        f"SELECT 'hub_' || hub AS table_name, load_date FROM ({TEXT_HUBS})",
        f"SELECT 'link_' || link AS table_name, user_id, load_date FROM ({LINKS})",
        *(
            f"SELECT 'sat_{name}' AS table_name, COLUMNS('user_id|load_date') FROM ({history})"
            for name, history in HISTORIES.items()
        ),
    ]
)

COMPACT_ADDRESS_HISTORY = f"""
    SELECT device_id, device_ip_addr, load_date, min(effective_from) AS effective_from,
        max(effective_from) AS last_seen, count(*) AS rows_merged
    FROM ({ADDRESS_HISTORY})
    GROUP BY ALL"""

CURRENT_PHONES = f"""
    SELECT user_id, phone, load_date, min(effective_from) AS first_seen,
        max(effective_from) AS last_seen, count(*) AS day_cnt
    FROM (FROM ({PHONE_HISTORY}) QUALIFY load_date = max(load_date) OVER (PARTITION BY user_id))
    GROUP BY ALL"""

POINT_IN_TIME = f"""
    WITH loads AS (
        SELECT 'master' AS kind, user_id, load_date FROM ({MASTER_HISTORY})
        UNION SELECT 'payment', user_id, load_date FROM ({PAYMENT_HISTORY})
        UNION SELECT 'phone', user_id, load_date FROM ({PHONE_HISTORY})
    ), years AS (
        SELECT DISTINCT year(load_date)::INTEGER AS snapshot_year FROM loads
    )
    SELECT user_id, snapshot_year,
        max(load_date) FILTER (kind = 'master') AS master_load_date,
        max(load_date) FILTER (kind = 'payment') AS payment_load_date,
        max(load_date) FILTER (kind = 'phone') AS phone_load_date
    FROM loads JOIN years ON year(load_date) <= snapshot_year
    GROUP BY ALL"""

PROFILE_HISTORY = f"""
    WITH registrations AS (
        SELECT *, {_hash("legal_type, district, billing_mode, is_vip")} AS profile
        FROM ({sources.VALID_MASTER})
        QUALIFY row_number() OVER (
            PARTITION BY user_id, registered_at
            ORDER BY legal_type, district, billing_mode, is_vip NULLS LAST) = 1
    ), changes AS (
        FROM registrations
        QUALIFY profile IS DISTINCT FROM
            lag(profile) OVER (PARTITION BY user_id ORDER BY registered_at)
    )
    SELECT user_id, row_number() OVER by_time AS version, legal_type, district, billing_mode,
        is_vip, registered_at AS valid_from, lead(registered_at) OVER by_time AS valid_to
    FROM changes
    WINDOW by_time AS (PARTITION BY user_id ORDER BY registered_at)"""

MERGED_PROFILES = f"""
    WITH earlier AS ({sources.CURRENT_PROFILES}), later AS ({sources.REFRESHED_PROFILES})
    SELECT *, 'unchanged' AS change FROM (FROM later INTERSECT FROM earlier)
    UNION ALL
    SELECT *, if(user_id IN (SELECT user_id FROM earlier), 'updated', 'inserted')
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (user_id)"""

ERASURE_REPORT = f"""
    WITH erased AS (
        SELECT user_id FROM mdm_user EXCEPT SELECT user_id FROM mdm_user_refresh
    ), names AS (
        SELECT unnest(['link_' || link, 'sat_' || link]) AS table_name
        FROM (SELECT unnest({list(_LINK_KEYS)}) AS link)
        UNION ALL SELECT unnest(['hub_user', 'sat_user'])
    )
    SELECT table_name, count(load_date) AS rows_before, count(erased.user_id) AS rows_removed,
        rows_before - rows_removed AS rows_after
    FROM names
    LEFT JOIN ({VAULT_ROWS}) vault USING (table_name)
    LEFT JOIN erased ON erased.user_id = vault.user_id
    GROUP BY table_name"""

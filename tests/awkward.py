"""Generate small synthetic staging tables with frequent edge cases and deliberately invalid values.

Values are drawn from small pools to produce duplicate keys, tied versions and recurring payloads.
Timestamps fall on day, month and year boundaries and in a daylight saving time gap.
"""

import random

from tests.samples import (
    make_bill,
    parse_datetime,
    make_payment,
    make_profile,
    make_traffic_record,
    make_ticket,
)

_USERS = (0, 1, 2, 3, 4, 5, 2**40)
_TIMES = (
    "2014-01-01 00:00:00",
    "2014-12-31 23:59:59",
    "2015-06-15 12:00:00",
    "2016-01-01 00:00:00",
    "2016-02-29 23:59:59",
    "2016-09-16 00:30:00",
    "2016-10-16 00:00:00",
    "2016-10-16 00:30:00",
    "2016-10-16 00:30:01",
    "2016-11-15 00:30:00",
    "2017-10-15 00:00:00",
)
_SUBSECOND_TIMES = (*_TIMES, "2016-10-16 00:30:00.000001", "2016-10-16 00:30:00.999")
_PERIODS = (
    "2011-12",
    "2012-12",
    "2016-09",
    "2016-10",
    " 2016-10 ",
    "2016-12",
    "2017-01",
)
_TEXTS = (None, "", " ", "a", "A", "a||b", "-", "1:a", "^^", "я\n", "￮", "🙂")

_BAD_KEYS = (None, "", "  ")
_BAD_PERIODS = (*_BAD_KEYS, "2016-13", "2016-1", "2016-10\n", "2016-10-01", "٢٠١٦-10")
_BAD_AMOUNTS = ("", "1e3", "+5", ".5", "5.", "3,5", "\t5", "99999999.995", "NaN")
_BAD_IDS = (*_BAD_KEYS, "guest", "-1", "1.0", "9223372036854775808")
_BAD_EPOCH_MILLIS = (
    None,
    0,
    -1,
    1_356_998_399_999,
    253_402_300_800_000,
    2**63 - 1,
    -(2**63),
)
_BAD_TIMES = (
    *_BAD_KEYS,
    "2017-02-29",
    "2016-01-01 24:00:00",
    "2016-01-01 10:00",
    "2016-01-01 10:00:00Z",
    "2012-12-31 23:59:59",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    table_specs = {
        "stg_billing": (_random_bill, 450),
        "stg_billing_resent": (_random_bill, 120),
        "stg_payment": (_random_payment, 600),
        "stg_payment_late": (_random_payment, 80),
        "stg_traffic": (_random_traffic_record, 400),
        "stg_issue": (_random_ticket, 200),
        "mdm_user": (_random_profile, 30),
        "mdm_user_refresh": (_random_profile, 6),
    }
    return {
        table: _generate_rows(rng, row_factory, size)
        for table, (row_factory, size) in table_specs.items()
    }


def _generate_rows(rng, row_factory, size):
    rows = []
    for _ in range(size):
        row, bad_values = row_factory(rng.choice)
        for column, values in bad_values.items():
            if rng.random() < 0.05:
                row[column] = rng.choice(values)
        rows += [row] * rng.choice((1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _random_bill(pick):
    timestamp = pick(_TIMES)
    row = make_bill(
        pick((timestamp, timestamp.replace(" ", "T"), f" {timestamp[:10]} ")),
        pick((None, "0", "-0.001", "12.345", " 012.35 ", "-12.345", "900")),
        user_id=pick(_USERS[1:]),
        billing_period=pick(_PERIODS),
        service=pick(("tv", " TV", "tv||é")),
        tariff=pick(("é||x", "É||X ", "x")),
    )
    bad_keys = {"user_id": [None], "service": _BAD_KEYS, "tariff": _BAD_KEYS}
    bad_strings = {
        "billing_period": _BAD_PERIODS,
        "billing_sum": _BAD_AMOUNTS,
        "created_at": _BAD_TIMES,
    }
    return row, bad_keys | bad_strings


def _random_payment(pick):
    user_id = pick(_USERS)
    row = make_payment(
        pick(_TIMES),
        pick((None, "12.35", "-5", "100")),
        user_id=user_id,
        pay_doc_type=pick(("card", "Card ", "\tcard")),
        pay_doc_num=pick((None, 1, 1, 2)),
        account=f"{pick('kK')}{user_id // 2}",
        phone=pick((None, "", " ", f"555-01{user_id}", f"555-01{user_id} ")),
        billing_period=pick(_PERIODS[2:] + ("2017-02",)),
    )
    bad_keys = {"user_id": [None], "pay_doc_type": _BAD_KEYS, "account": _BAD_KEYS}
    return row, bad_keys | {"billing_period": _BAD_PERIODS, "pay_date": _BAD_TIMES}


def _random_traffic_record(pick):
    user_id = pick(_USERS)
    row = make_traffic_record(
        pick((*_SUBSECOND_TIMES, "9999-12-31 23:59:59.999")),
        user_id=user_id,
        device_id=pick((f"k{user_id // 4}", f" K{user_id // 4}", f"own{user_id}")),
        device_ip_addr=pick(
            (None, "", "192.0.2.1", "192.0.2.1", "2001:db8::a", "2001:DB8::A")
        ),
        bytes_sent=pick((None, -1, 0, 2**33)),
        bytes_received=pick((None, 1, 1, 7)),
    )
    return row, {
        "user_id": [None],
        "device_id": _BAD_KEYS,
        "timestamp_ms": _BAD_EPOCH_MILLIS,
    }


def _random_ticket(pick):
    row = make_ticket(
        pick(_SUBSECOND_TIMES),
        pick((None, None, *_SUBSECOND_TIMES[3:])),
        user_id=pick(("{}", " 00{} ")).format(pick(_USERS)),
        title=pick(_TEXTS),
        description=pick(_TEXTS),
        service=pick(("tv", "Tv ", "web")),
    )
    bad_start_times = (None, parse_datetime("2012-12-31 23:59:59.999999"))
    return row, {
        "user_id": _BAD_IDS,
        "service": _BAD_KEYS,
        "start_time": bad_start_times,
    }


def _random_profile(pick):
    row = make_profile(
        pick(("2010-01-01", *_SUBSECOND_TIMES[-6:])),
        user_id=pick(_USERS[:-1]),
        legal_type=pick(("person", "firm")),
        district=pick(("north", " North", "юг")),
        billing_mode=pick(("prepaid", "prepaid", "postpaid")),
        is_vip=pick((None, False, True)),
    )
    bad_keys = dict.fromkeys(("legal_type", "district", "billing_mode"), _BAD_KEYS)
    return row, bad_keys | {
        "registered_at": (None, parse_datetime("2009-12-31 23:59:59"))
    }

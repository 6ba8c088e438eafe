"""Test raw text parsing and source validation. The invalid values are synthetic."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringvault.functions import text
from ringvault.functions.hashing import hash_of
from ringvault.sources.catalog import BILLING, ISSUE, MDM, PAYMENT, SOURCES, TRAFFIC
from ringvault.sources.layout import SchemaMismatch
from ringvault.sources.source import UNDATED_YEAR
from ringvault.sources.staging import Staging
from tests.compare import collect_rows
from tests.samples import (
    make_arrow_table,
    make_bill,
    parse_datetime,
    make_payment,
    make_profile,
    make_traffic_record,
    make_ticket,
    write_rows,
)

PARSE_CASES = {
    text.AMOUNT: {
        "12.345": Decimal("12.35"),
        " -12.345 ": Decimal("-12.35"),
        "0" * 50 + "1": Decimal("1.00"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e3", "+1", ".5", "5.", "1,5", "5\n", "５", "", None]
        ),
    },
    text.TIME: {
        "2016-02-29": parse_datetime("2016-02-29"),
        " 2016-10-16T00:30:00 ": parse_datetime("2016-10-16 00:30"),
        "9999-12-31 23:59:59": parse_datetime("9999-12-31 23:59:59"),
        **dict.fromkeys(
            ["2017-02-29", "2016-1-1", "2016-01-01 23:59:60", "2016-01-01 10:00:00.5"]
        ),
    },
    text.PERIOD: {
        " 2016-12": "2016-12",
        **dict.fromkeys(["2016-00", "2016-13", "2016-1", "16-01"]),
    },
    text.ID: {
        " 007 ": 7,
        "0" * 30 + "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "-1", "1.0", "\t1", "guest"]),
    },
}


@pytest.mark.parametrize(
    "form", PARSE_CASES, ids=lambda text_format: text_format.data_type
)
def test_parses_only_the_declared_format(spark, form):
    raw_df = spark.createDataFrame(pa.table({"raw": list(PARSE_CASES[form])}))
    parse_expr = f"if({form.readable('raw')}, {form.value('raw')}, NULL) AS value"
    assert dict(collect_rows(raw_df.selectExpr("raw", parse_expr))) == PARSE_CASES[form]


def test_normalize_key_only_uppercases_and_trims_spaces(spark):
    expected = {" Straße ": "STRASSE", "é  я": "É  Я", "\ti ": "\tI "}
    keys_df = spark.createDataFrame(pa.table({"raw": list(expected)}))
    assert (
        dict(
            collect_rows(
                keys_df.selectExpr("raw", f"{text.normalize_key('raw')} AS key")
            )
        )
        == expected
    )


def test_hashes_do_not_collide_on_ambiguous_concatenations(spark):
    parts = [None, "", "-", "a", "a|", "|a", "1:a", "0:", "a1:a", "^^"]
    pairs = pa.Table.from_pylist([{"x": x, "y": y} for x in parts for y in parts])
    hashes = collect_rows(
        spark.createDataFrame(pairs).select(hash_of("x", "y").alias("hash"))
    )
    assert len(set(hashes)) == len(parts) ** 2
    assert {len(value) for (value,) in hashes} == {16}


def test_year_filter_includes_last_millisecond_of_year(stage):
    staging = stage(
        stg_traffic=[
            make_traffic_record("2014-12-31 23:59:59.999"),
            make_traffic_record("2015-01-01"),
        ]
    )
    valid_df = staging.sound(TRAFFIC, range(2014, 2015))
    assert collect_rows(valid_df, "time_stamp") == [
        (parse_datetime("2014-12-31 23:59:59"),)
    ]


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_every_row_is_either_valid_or_rejected(spark, awkward, source):
    raw_df = Staging(spark, awkward).raw(source)
    accepted = collect_rows(
        source.classified(raw_df).filter("defect IS NULL"), *raw_df.columns
    )
    rejected = collect_rows(source.rejects(raw_df), *raw_df.columns)
    assert Counter(accepted + rejected) == Counter(collect_rows(raw_df))
    assert source.sound(raw_df).count() == len(accepted)


def test_rejects_include_only_requested_year_and_undated_rows(stage):
    staging = stage(
        stg_billing=[
            make_bill("2014-05-01", "n/a", service=" "),
            make_bill("2014-05-01", ""),
            make_bill("2014-05-01", None),
            make_bill("2013-05-01", "n/a"),
            make_bill("2015-05-01", "n/a"),
            make_bill("2015-02-30"),
            make_bill("2012-12-31"),
        ]
    )
    rejected_df = BILLING.rejects(staging.raw(BILLING), range(2014, 2015))
    assert collect_rows(rejected_df, "batch_year", "column_name", "defect") == [
        (UNDATED_YEAR, "created_at", "out_of_range"),
        (UNDATED_YEAR, "created_at", "unreadable"),
        (2014, "billing_sum", "missing"),
        (2014, "service", "missing"),
    ]


def test_delivery_with_wrong_columns_raises_schema_mismatch(spark, tmp_path):
    invalid_columns = {
        "user_id": ["1"],
        "billing_period": ["2013-01"],
        "amount": ["10"],
    }
    pq.write_table(pa.table(invalid_columns), tmp_path / "stg_billing.parquet")
    with pytest.raises(
        SchemaMismatch, match="user_id is string, not .*billing_sum is absent"
    ):
        Staging(spark, str(tmp_path)).delivery(BILLING)


@pytest.mark.parametrize(
    ("source", "row", "column"),
    [
        (BILLING, make_bill(), "billing_sum"),
        (BILLING, make_bill(), "user_id"),
        (PAYMENT, make_payment(), "payment_sum"),
        (ISSUE, make_ticket(), "end_time"),
        (MDM, make_profile(is_vip=True), "is_vip"),
    ],
)
def test_schema_mismatch_names_later_file_with_missing_column(
    spark, tmp_path, source, row, column
):
    folder = tmp_path / f"{source.table}.parquet"
    staging = Staging(spark, str(tmp_path))
    write_rows(folder / "a.parquet", source, [row])
    write_rows(folder / "b.parquet", source, [row | {column: None}])
    assert staging.delivery(source).rows.count() == 2

    write_rows(
        folder / "c +1.parquet",
        source,
        make_arrow_table(source, [row]).drop_columns(column),
    )
    with pytest.raises(SchemaMismatch, match=rf"c \+1.parquet: {column} is absent"):
        staging.delivery(source)


def test_schema_mismatch_names_later_file_with_wrong_column_type(spark, tmp_path):
    folder = tmp_path / "stg_billing.parquet"
    bills = make_arrow_table(BILLING, [make_bill()])
    write_rows(folder / "a.parquet", BILLING, bills)
    write_rows(folder / "b.parquet", BILLING, bills.set_column(0, "user_id", [["1"]]))
    with pytest.raises(SchemaMismatch, match="b.parquet"):
        Staging(spark, str(tmp_path)).delivery(BILLING)


@pytest.mark.parametrize(
    ("source", "row", "names"),
    [
        (BILLING, make_bill(), {"billing_sum": "sum"}),
        (PAYMENT, make_payment(), {"payment_sum": "sum"}),
        (TRAFFIC, make_traffic_record(), {"timestamp_ms": "timestamp"}),
    ],
)
def test_delivery_accepts_source_column_aliases(stage, source, row, names):
    table = make_arrow_table(source, [row])
    canonical, aliased = (
        stage(**{source.table: variant})
        for variant in (table, table.rename_columns(names))
    )
    assert (
        collect_rows(aliased.delivery(source).sound())
        == collect_rows(canonical.sound(source))
        != []
    )

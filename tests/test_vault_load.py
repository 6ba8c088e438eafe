"""Check that incremental, resumed and repeated loads all produce the same vault."""

import os
from datetime import date

import pytest

from ringvault.mart.legs import billing_leg
from ringvault.operators import changes, skew
from ringvault.sources.catalog import (
    BILLING,
    ISSUE,
    MDM,
    PAYMENT,
    RESENT_BILLS,
    TRAFFIC,
)
from ringvault.sources.staging import Staging
from ringvault.storage.warehouse import Warehouse
from ringvault.vault import layers
from ringvault.vault.load import UnfinishedLoad, load_vault, get_next_load_year
from ringvault.vault.model import (
    HUB_USER,
    SAT_BILLING,
    SAT_ISSUE,
    SAT_MDM,
    get_target_tables,
)
from ringvault.vault.views import StoredVault
from tests.compare import collect_tables, list_data_files, collect_rows
from tests.samples import (
    make_bill,
    make_profile,
    make_traffic_record,
    make_ticket,
    write_rows,
)
from tests.stops import stop_at

PAYMENT_TABLES = [
    layers.quarantine_table(PAYMENT),
    layers.typed_table(PAYMENT),
    layers.hashed_table(PAYMENT),
    *get_target_tables(PAYMENT),
]


@pytest.fixture(scope="module")
def payments(spark, awkward):
    return Staging(spark, awkward).deliveries(PAYMENT)


@pytest.fixture(scope="module")
def loaded_in_one_pass(spark, payments):
    warehouse = Warehouse.in_scratch(spark)
    load_vault(warehouse, payments)
    return collect_tables(warehouse, PAYMENT_TABLES)


def test_load_populates_every_table_of_its_source(loaded_in_one_pass):
    assert all(loaded_in_one_pass.values())
    for table in get_target_tables(PAYMENT):
        rows = loaded_in_one_pass[table.name]
        assert {
            (source, load_date.month, load_date.day) for *_, source, load_date in rows
        } == {("payment", 1, 1)}


def test_incremental_loads_with_rerun_match_full_load(
    warehouse, payments, loaded_in_one_pass
):
    load_vault(warehouse, payments, range(2013, 2015))
    files_2014 = list_data_files(warehouse, "*=2014*")
    for year in (2015, 2016, 2017):
        load_vault(warehouse, payments, year)
    load_vault(warehouse, payments, 2016, rerun=True)
    assert collect_tables(warehouse, PAYMENT_TABLES) == loaded_in_one_pass
    assert list_data_files(warehouse, "*=2014*") == files_2014


@pytest.mark.parametrize(
    "table", ["hashed_payment", "hub_account", "link_payment", "sat_user"]
)
def test_restart_completes_interrupted_load(
    spark, warehouse, payments, loaded_in_one_pass, table
):
    with stop_at(warehouse, table):
        load_vault(warehouse, payments)
    load_vault(Warehouse(spark, warehouse.root), payments)
    assert collect_tables(warehouse, PAYMENT_TABLES) == loaded_in_one_pass


def test_load_requires_previous_year_to_be_complete(warehouse, stage):
    registrations = [make_profile(f"{year}-06-01") for year in (2010, 2011, 2012)]
    mdm_deliveries = stage(mdm_user=registrations).deliveries(MDM)
    with pytest.raises(UnfinishedLoad, match="load 2010 before 2011"):
        load_vault(warehouse, mdm_deliveries, 2011)

    load_vault(warehouse, mdm_deliveries, 2010)
    files_2010 = list_data_files(warehouse, "*=2010*")
    with stop_at(warehouse, "link_mdm"):
        load_vault(warehouse, mdm_deliveries, 2011)
    assert warehouse.read(SAT_MDM.table).count() == 1
    with pytest.raises(UnfinishedLoad, match="load 2011 before 2012"):
        load_vault(warehouse, mdm_deliveries, 2012)

    load_vault(warehouse, mdm_deliveries)
    assert warehouse.read(SAT_MDM.table).count() == 3
    assert get_next_load_year(warehouse, MDM) == 2013
    assert list_data_files(warehouse, "*=2010*") == files_2010


def test_far_future_timestamp_does_not_mark_earlier_years_as_loaded(warehouse, stage):
    load_vault(
        warehouse,
        stage(stg_issue=[make_ticket(), make_ticket("9999-01-01")]).deliveries(ISSUE),
    )
    assert warehouse.read(SAT_ISSUE.table).count() == 2
    assert get_next_load_year(warehouse, ISSUE) == 2014


def test_shared_hub_keeps_first_loaded_record_per_key(warehouse, stage):
    staging = stage(
        stg_issue=[make_ticket(user_id=" 001"), make_ticket(user_id="2")],
        stg_billing=[make_bill(user_id=1), make_bill("2014-01-01", user_id=2)],
        mdm_user=[make_profile(user_id=1), make_profile(user_id=3)],
    )
    load_vault(warehouse, staging.deliveries(ISSUE, BILLING))
    load_vault(warehouse, staging.deliveries(MDM))
    assert collect_rows(
        warehouse.read(HUB_USER.table), "user_id", "record_source", "load_date"
    ) == [
        (1, "billing", date(2013, 1, 1)),
        (2, "issue", date(2013, 1, 1)),
        (3, "mdm", date(2010, 1, 1)),
    ]


def test_delivery_without_valid_rows_clears_only_its_year_partition(warehouse, stage):
    staging = stage(
        stg_billing=[make_bill("2015-12-31"), make_bill("2016-01-01")],
        stg_billing_resent=[make_bill("2015-06-01"), make_bill("2016-06-01", "n/a")],
    )
    layers.load_typed(warehouse, staging.delivery(BILLING))
    files_2015 = list_data_files(warehouse, "batch_year=2015")
    layers.load_typed(warehouse, staging.delivery(BILLING, RESENT_BILLS), 2016)

    assert collect_rows(warehouse.read(layers.typed_table(BILLING)), "batch_year") == [
        (2015,)
    ]
    assert list_data_files(warehouse, "batch_year=2015") == files_2015
    quarantine_df = warehouse.read(layers.quarantine_table(BILLING, RESENT_BILLS))
    assert collect_rows(quarantine_df, "billing_sum", "defect") == [
        ("n/a", "unreadable")
    ]


def test_load_rejects_multiple_deliveries_of_same_source(warehouse, payments):
    with pytest.raises(ValueError, match="two deliveries of payment"):
        load_vault(warehouse, payments * 2)


def read_stored_bills(warehouse):
    bills_df = warehouse.read(SAT_BILLING.table).selectExpr(
        "year(load_date)", "billing_sum"
    )
    return collect_rows(bills_df)


@pytest.mark.parametrize(
    "regular", [[], [make_bill("2013-02-01")]], ids=["alone", "after a gap"]
)
def test_out_of_order_year_does_not_block_earlier_years_and_is_reprocessed(
    warehouse, stage, regular
):
    out_of_order_bill = make_bill("2016-01-01", "7")
    load_vault(
        warehouse, stage(stg_billing=[*regular, out_of_order_bill]).deliveries(BILLING)
    )
    deliveries_2014 = stage(stg_billing=[make_bill("2014-01-01", "7")]).deliveries(
        BILLING
    )
    load_vault(warehouse, deliveries_2014, 2014)
    load_vault(warehouse, deliveries_2014)
    assert read_stored_bills(warehouse) == [(2013, 10)] * len(regular) + [(2014, 7)]
    assert warehouse.read(layers.typed_table(BILLING), [2016]).count() == 1


def test_rerun_marks_later_years_for_reload_without_restaging(warehouse, stage):
    load_vault(
        warehouse,
        stage(stg_billing=[make_bill(), make_bill("2014-02-01")]).deliveries(BILLING),
    )
    corrected_deliveries = stage(stg_billing=[make_bill(billing_sum="99")]).deliveries(
        BILLING
    )
    load_vault(warehouse, corrected_deliveries, 2013, rerun=True)
    assert get_next_load_year(warehouse, BILLING) == 2014
    with pytest.raises(UnfinishedLoad, match="load 2014 before 2015"):
        load_vault(warehouse, corrected_deliveries, 2015)

    load_vault(warehouse, corrected_deliveries)
    assert collect_rows(billing_leg(StoredVault(warehouse)), "billing_sum") == [(10,)]
    assert get_next_load_year(warehouse, BILLING) == 2015


def test_yearly_load_reads_only_new_staged_files_and_its_landed_partition(
    spark, warehouse, tmp_path
):
    def corrupt_file(file):
        """Overwrite a file with zeros, preserving its size and timestamps."""
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    folder = tmp_path / "stg_billing.parquet"
    staging = Staging(spark, str(tmp_path))
    old_bills = [
        make_bill(f"{year}-02-01", amount)
        for year in (2013, 2014, 2015)
        for amount in ("1", "n/a")
    ]
    write_rows(folder / "old.parquet", BILLING, old_bills)
    load_vault(warehouse, staging.deliveries(BILLING), 2013)
    write_rows(folder / "new.parquet", BILLING, [make_bill("2014-03-01", "2")])
    updated_deliveries = staging.deliveries(BILLING)
    for file in (
        folder / "old.parquet",
        *list_data_files(warehouse, "batch_year=201[35]"),
    ):
        corrupt_file(file)

    load_vault(warehouse, updated_deliveries, 2014)
    assert read_stored_bills(warehouse) == [(2013, 1), (2014, 2)]
    assert warehouse.read(layers.quarantine_table(BILLING), [2014]).count() == 1


def test_undated_rejects_persist_across_deliveries_without_duplication(
    warehouse, stage
):
    deliveries_2013 = stage(
        stg_billing=[make_bill(), make_bill("never"), make_bill("never")]
    ).deliveries(BILLING)
    load_vault(warehouse, deliveries_2013, 2013)
    deliveries_2014 = stage(
        stg_billing=[make_bill("2014-01-01"), make_bill("soon")]
    ).deliveries(BILLING)
    for _ in range(2):
        load_vault(warehouse, deliveries_2014, 2014, rerun=True)
        quarantine_df = warehouse.read(layers.quarantine_table(BILLING))
        assert collect_rows(quarantine_df, "created_at") == [
            ("never",),
            ("never",),
            ("soon",),
        ]


def test_incremental_load_with_hot_device_key_matches_default_plan(
    spark, warehouse, stage, monkeypatch
):
    addresses_by_year = {2013: "ab", 2014: "bc", 2015: "ac"}
    hot_device_records = [
        make_traffic_record(f"{year}-03-{day:02}", device_ip_addr=addresses[day % 2])
        for year, addresses in addresses_by_year.items()
        for day in range(1, 29)
    ]
    traffic = stage(
        stg_traffic=[*hot_device_records, make_traffic_record(device_id="d2")]
    ).deliveries(TRAFFIC)
    baseline = Warehouse.in_scratch(spark)
    load_vault(baseline, traffic)

    join_calls = []
    changed_by_joins = changes._changed_by_joins
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(
        changes,
        "_changed_by_joins",
        lambda *args: join_calls.append(args) or changed_by_joins(*args),
    )
    for year in addresses_by_year:
        load_vault(warehouse, traffic, year)
    assert len(join_calls) == len(addresses_by_year)
    assert collect_tables(warehouse, get_target_tables(TRAFFIC)) == collect_tables(
        baseline, get_target_tables(TRAFFIC)
    )

"""Test the warehouse lifecycle end to end on a dataset small enough to verify by hand."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringvault import cli
from ringvault.mart.development import development
from ringvault.quality.audit import audit
from ringvault.sources.catalog import BILLING, RESENT_BILLS, SOURCES
from ringvault.storage.warehouse import Warehouse
from ringvault.vault import model
from ringvault.vault.load import load_vault
from ringvault.vault.repair import repair
from ringvault.vault.views import StoredVault, VirtualVault
from tests.compare import collect_tables, list_data_files, collect_rows
from tests.samples import (
    make_bill,
    make_payment,
    make_profile,
    make_traffic_record,
    make_ticket,
)
from tests.stops import stop_at

pytestmark = pytest.mark.slow

# User 1 has one master record, user 2 has two and user 3 has none.
TABLES = {
    "mdm_user": [
        make_profile(user_id=1),
        make_profile("2011-01-01", user_id=2, district="west"),
        make_profile("2014-01-01", user_id=2, district="east"),
    ],
    "stg_billing": [
        make_bill("2013-02-01", "10"),
        make_bill("2014-03-01", "12"),
        make_bill("2014-02-01", "20", user_id=2, billing_period="2014-01"),
        make_bill("2013-02-01", "30", user_id=3),
    ],
    "stg_payment": [
        make_payment("2013-02-05", "7"),
        make_payment("2014-02-05", "5", user_id=2),
    ],
    "stg_traffic": [
        make_traffic_record("2013-01-10"),
        make_traffic_record("2013-01-11"),
        make_traffic_record("2014-01-10", user_id=2),
    ],
    "stg_issue": [
        make_ticket(),
        make_ticket(end="2013-01-16"),
        make_ticket(user_id=" 01", service=""),
        make_ticket(user_id="guest"),
    ],
    "stg_payment_late": [
        make_payment("2014-04-01", "4", pay_doc_num=2),
        make_payment("2013-02-05", "7"),
    ]
    * 2,
    "stg_billing_resent": [
        make_bill("2014-03-01", "12"),
        make_bill("2014-04-01", "10"),
    ],
}
EXPECTED_REPORT = [
    (2013, "NORTH", 7, 12, 2, 6),
    (2014, "EAST", 0, 20, 0, 3),
    (2014, "WEST", 0, 20, 0, 3),
]


@pytest.fixture(scope="module")
def staging(stage):
    return stage(**TABLES)


@pytest.fixture(scope="module")
def backfilled(staging, tmp_path_factory):
    root = tmp_path_factory.mktemp("backfilled")
    assert (
        cli.main(["backfill", f"--warehouse={root}", f"--staging={staging.folder}"])
        == 0
    )
    return root


@pytest.fixture
def built(spark, backfilled, tmp_path):
    return Warehouse(spark, shutil.copytree(backfilled, tmp_path / "copy"))


def run_cli(warehouse, *args, staging=None):
    staging_args = [f"--staging={staging.folder}"] if staging else []
    return cli.main([*args, *staging_args, f"--warehouse={warehouse.root}"])


def get_audit_failures(warehouse, entities):
    return collect_rows(
        audit(warehouse, entities).filter("duplicate_rows + orphan_rows > 0")
    )


@pytest.mark.parametrize("view", [development])
def test_stored_and_virtual_vault_reports_match(built, staging, view):
    assert collect_rows(view(StoredVault(built))) == collect_rows(
        view(VirtualVault(staging))
    )


def test_publish_rejects_partially_loaded_vault(built, staging, capsys):
    with stop_at(built, "typed_billing"):
        load_vault(built, staging.deliveries(BILLING), 2014, rerun=True)
    assert run_cli(built, "publish", "--years=2013") == 1
    assert "refused: billing: finish the load of 2014" in capsys.readouterr().err


def test_catch_up_without_new_data_writes_nothing(built, staging):
    files_before = list_data_files(built)
    run_cli(built, "catch-up", staging=staging)
    assert list_data_files(built) == files_before


def test_redelivery_adds_a_load_used_in_later_change_detection(built, staging, stage):
    def read_billing_history():
        return collect_rows(
            built.read(model.SAT_BILLING.table), "load_date", "billing_sum"
        )

    expected = [*read_billing_history(), (date(2014, 7, 1), 10)]
    for _ in range(2):
        run_cli(
            built, "redeliver", "billing", RESENT_BILLS, "2014-07-01", staging=staging
        )
        assert read_billing_history() == expected

    bills = [
        *TABLES["stg_billing"],
        make_bill("2015-01-01", "10"),
        make_bill("2015-01-02", "12"),
    ]
    run_cli(
        built,
        "load",
        "billing",
        "--years=2013-2015",
        "--rerun",
        staging=stage(stg_billing=bills),
    )
    assert read_billing_history() == [*expected, (date(2015, 1, 1), 12)]


def test_check_command_passes_healthy_vault_and_reports_integrity_violations(
    built, capsys
):
    assert run_cli(built, "check") == 0

    for entity in (model.HUB_TARIFF, model.SAT_PAYMENT):
        built.replace(entity.table, built.read(entity.table).limit(0), ["2013-01-01"])
    built.append(model.SAT_ISSUE.table, built.read(model.SAT_ISSUE.table))
    assert run_cli(built, "check") == 1
    findings = capsys.readouterr().out
    assert len(findings.splitlines()) == 3
    assert (
        "'link_billing', 'row_count': 3, 'duplicate_rows': 0, 'orphan_rows': 3"
        in findings
    )
    assert (
        "'sat_issue', 'row_count': 4, 'duplicate_rows': 2, 'orphan_rows': 0" in findings
    )
    assert "'payment', 'load_year': 2013, 'sound_rows': 1" in findings


def test_repair_restores_vault_after_interruption_and_is_idempotent(built):
    expected_tables = collect_tables(built, model.VAULT_TABLES)
    unaffected_files = list_data_files(built, "load_date=2010*")
    for entity in (model.HUB_TARIFF, model.LINK_TRAFFIC):
        built.replace(entity.table, built.read(entity.table).limit(0), ["2013-01-01"])
    duplicate_df = built.read(model.HUB_USER.table).filter("user_id = 3")
    built.append(
        model.HUB_USER.table, duplicate_df.withColumn("load_date", F.lit("2014-01-01"))
    )
    with stop_at(built, "link_traffic"):
        repair(built)

    assert collect_rows(
        repair(built), "table_name", "user_id", "rows_before", "load_date"
    ) == [
        ("hub_user", 3, 2, date(2013, 1, 1)),
        ("link_traffic", 1, 0, date(2013, 1, 1)),
    ]
    assert collect_tables(built, model.VAULT_TABLES) == expected_tables
    files_after_repair = list_data_files(built)
    assert repair(
        built
    ).isEmpty() and unaffected_files < files_after_repair == list_data_files(built)


def test_status_command_shows_next_load_year_and_stored_partitions(built, capsys):
    run_cli(built, "status")
    assert {"billing: 2015 is due", "fact\t2014\t2"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_query_command_saves_result(spark, staging, tmp_path):
    output = tmp_path / "result"
    cli.main(
        [
            "query",
            "users_without_master",
            f"--staging={staging.folder}",
            f"--output={output}",
        ]
    )
    assert collect_rows(spark.read.parquet(str(output)), "user_id", "reason") == [
        (3, "absent")
    ]


@pytest.mark.parametrize(
    "name", ["user_overview", "users_without_master", "bill_reverts_missed"]
)
def test_query_results_match_between_warehouse_and_staging(spark, built, staging, name):
    query = cli.QUERIES[name]
    assert collect_rows(query(spark, built.root)) == collect_rows(
        query(spark, staging.folder)
    )


def test_sql_command_queries_stored_tables(spark, built, tmp_path):
    output = tmp_path / "result"
    statement = (
        "SELECT district, billing_sum FROM fact JOIN dim_district USING (district_id)"
    )
    run_cli(built, "sql", statement, f"--output={output}")
    assert collect_rows(spark.read.parquet(str(output))) == [
        ("EAST", 20),
        ("NORTH", 12),
        ("WEST", 20),
    ]

"""Tests for ingestion: named deliveries are stored once and are the only input that loads need."""

import pytest

from ringvault import cli
from ringvault.sources.catalog import BILLING
from ringvault.vault.landing import retained_table
from ringvault.vault.load import get_next_load_year
from ringvault.vault.model import SAT_BILLING
from tests.compare import collect_rows
from tests.samples import make_bill, write_rows


@pytest.fixture
def offer(warehouse, tmp_path_factory):
    def ingest_delivery(name, *files):
        folder = tmp_path_factory.mktemp("delivery")
        for file_index, rows in enumerate(files):
            write_rows(folder / f"{file_index}.parquet", BILLING, rows)
        return cli.main(
            ["take-in", "billing", name, str(folder), f"--warehouse={warehouse.root}"]
        )

    return ingest_delivery


def test_late_arriving_delivery_marks_completed_year_for_reload(warehouse, offer):
    def load_billing():
        cli.main(["load", "billing", f"--warehouse={warehouse.root}"])
        return collect_rows(warehouse.read(SAT_BILLING.table), "billing_sum")

    assert cli.main(["run-year", "2013", f"--warehouse={warehouse.root}"]) == 1
    offer("01", [make_bill(), make_bill("2014-01-01", "12")])
    assert load_billing() == [(10,), (12,)]
    offer("02", [make_bill("2013-06-01", "11")])
    assert get_next_load_year(warehouse, BILLING) == 2013
    assert load_billing() == [(10,), (11,), (12,)]
    assert get_next_load_year(warehouse, BILLING) == 2015


def test_rejects_path_traversal_in_delivery_name():
    with pytest.raises(ValueError, match="name"):
        retained_table(BILLING, "a/../../hub_user")

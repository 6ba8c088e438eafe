"""Fault injection helpers that simulate a job crash on a specific table write."""

from contextlib import contextmanager

import pytest

from ringvault.storage.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


@contextmanager
def stop_at(warehouse: Warehouse, table_name: str):
    """Inject a failure on writes to the named table and assert that the enclosed job raises it."""

    def inject_failure(write):
        def write_or_raise(table, *args):
            if table.name == table_name:
                raise SimulatedCrash(f"stopped at {table_name}")
            write(table, *args)

        return write_or_raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse, "append", inject_failure(warehouse.append))
        patch.setattr(warehouse, "_overwrite", inject_failure(warehouse._overwrite))
        with pytest.raises(Exception, match=f"stopped at {table_name}"):
            yield

"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ringvault.operators.frames import union_all
from ringvault.session import Item, map_concurrently
from ringvault.storage.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_intermediates: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_checkpoint_dir(spark)}/ringvault-{label}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized to Parquet and read back as ``rows``.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics.
    When used as a context manager, it deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, label: str) -> None:
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, label)
        if cleanup := _intermediates.get():
            cleanup.callback(self.discard)
        rows.write.parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        HadoopFileSystem(self._spark, self._folder).remove(self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize_result(compute: Callable[[], DataFrame], label: str) -> ScratchTable:
    """Materialize ``compute()``, then delete the scratch tables it created on this thread."""
    with ExitStack() as cleanup:
        token = _intermediates.set(cleanup)
        try:
            result_df = compute()
        finally:
            _intermediates.reset(token)
        return ScratchTable(result_df, label)


def union_concurrent_results(
    spark: SparkSession, summarise: Callable[[Item], DataFrame], items: Iterable[Item]
) -> DataFrame:
    """Compute each item's summary as a separate, concurrent job and union the results.

    Adaptive query execution replans after every stage, so a single union of many multi-stage
    plans would spend most of its time in query planning.
    """
    return union_all(
        map_concurrently(
            spark, lambda item: ScratchTable(summarise(item), "summary").rows, items
        )
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringvault-"))
    return sc.getCheckpointDir()

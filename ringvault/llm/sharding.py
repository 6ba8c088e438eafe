"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008): sample how many rows each
input partition sends to each receiver, permute each partition to select those rows, exchange them
in a single shuffle, and permute each receiver's rows. Every permutation of the corpus is equally
likely.

Each shard is split into consecutive partitions (*cells*), so no task holds a whole shard. The full
matrix is never materialised: each task derives its own row from the seed. Partitioning does not
depend on row values, so hot keys and duplicates cannot cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.llm.rows import pack_row, unpack_row
from ringvault.storage.scratch import ScratchTable

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_POSITION_BITS = 33


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows and add ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Shard row counts differ by at most one, with larger shards first. Every row gets its own slot,
    including duplicate, null and empty ones, and empty input produces empty output. The input is
    first materialised with its partition ids and row positions, so task retries are
    deterministic. The same seed and input partitions produce the same order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    rows = ScratchTable(
        pack_row(docs, sender=F.spark_partition_id(), position=position), "rows"
    ).rows

    # Collects one count per task of the previous job, which is no more than Spark already tracks.
    counts = dict(rows.groupBy("sender").count().collect())
    sender_sizes = np.array(
        [counts.get(sender, 0) for sender in range(max(counts, default=0) + 1)]
    )
    num_tasks = max(len(counts), int(spark.conf.get("spark.sql.shuffle.partitions")))
    cells_per_shard = math.ceil(num_tasks / num_shards)
    cell_sizes = np.array(
        [
            _even_split(size, cells_per_shard)
            for size in _even_split(sender_sizes.sum(), num_shards)
        ]
    )
    matrix = CommunicationMatrix(sender_sizes, cell_sizes.ravel(), seed)
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()

    routed = rows.withColumn("to", _assign_shard_slots(matrix, first_slots)).select(
        "*", "to.*"
    )
    repartitioned = routed.repartitionById(cell_sizes.size, "cell")
    shuffle_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "sender", "position"), "sender", "position"
    )
    sharded = repartitioned.select(
        "row",
        F.floor(F.col("cell") / cells_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + F.row_number().over(shuffle_window) - 1).alias("slot"),
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Number of rows that a uniform shuffle moves from each sender to each receiver."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, sender: int) -> np.ndarray:
        """Return the number of rows that ``sender`` sends to each receiver.

        Bisects the sender range, sampling the lower half's row counts at each step. Each sample
        is seeded by the range being split, so all tasks that repeat it get the same result.
        """
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = sample_hypergeometric(
                rng, counts, self.sent[low:middle].sum()
            )
            if sender < middle:
                high, counts = middle, lower_counts
            else:
                low, counts = middle, counts - lower_counts
        return counts

    def receivers(self, sender: int) -> np.ndarray:
        """Return the local permutation: the receiver of each of the sender's rows, by position."""
        receiver_ids = np.repeat(
            np.arange(len(self.received), dtype=np.int32), self.row(sender)
        )
        return np.random.default_rng([self.seed, sender, sender + 1]).permutation(
            receiver_ids
        )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count for each category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This version first
    selects each item independently, then corrects the small surplus or shortfall by removing or
    adding random items. Both steps treat all items equally, so the distribution is exact.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    shortfall = sample_size - sampled.sum()
    pool = counts - sampled if shortfall > 0 else sampled
    indices = rng.choice(pool.sum(), abs(shortfall), replace=False)
    categories = np.searchsorted(pool.cumsum(), indices, side="right")
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


def _even_split(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def _assign_shard_slots(matrix: CommunicationMatrix, first_slots: np.ndarray) -> Column:
    @F.arrow_udf("cell int, first_slot long")
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_sender, receivers = None, None
        for batch in batches:
            senders, positions = (column.to_numpy() for column in batch)
            cells = np.empty(len(senders), np.int32)
            for sender in dict.fromkeys(senders.tolist()):
                if sender != current_sender:
                    current_sender = sender
                    receivers = matrix.receivers(sender)
                sender_mask = senders == sender
                cells[sender_mask] = receivers[positions[sender_mask]]
            yield pa.StructArray.from_arrays(
                [cells, first_slots[cells]], ["cell", "first_slot"]
            )

    return assign_cells("sender", "position")

"""Mixing sources to target weights by hash thresholds, in built-in functions only.

A source is taken whole as often as its target allows. The rest of the target is filled with the
documents whose hash lies below a threshold, which histograms of tokens by source and hash bucket
give. Texts are never sorted, and a large source costs no more per row than a small one. The hash
does not depend on the budget, so a smaller mix is contained in every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.llm.rows import pack_row, unpack_row, text_or_empty
from ringvault.llm.thresholds import budget_thresholds
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable


def count_words(text: Column) -> Column:
    """The number of runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """The weight given for each source; ``others`` for the rest and for the null source."""
    pairs = chain.from_iterable(
        (name, float(weight)) for name, weight in weights.items()
    )
    return F.coalesce(F.create_map(*map(F.lit, pairs))[F.col("source")], F.lit(others))


def repeating_weights(*weights: float) -> Column:
    """The weights in turn, over the sources in code point order with the null source last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[rank % len(weights)]


@dataclass(frozen=True)
class Mix:
    """Nested mixes of one corpus, one per budget. ``tier`` is the position of the budget.

    ``quotas`` has a row per source and tier: ``source_size``, ``target``, the whole ``epochs``
    and the ``threshold`` up to which a document is taken once more.
    """

    docs: DataFrame
    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def ledger(self, tier: int = 0) -> DataFrame:
        """For every row, taken or not: its ``size``, its ``copies`` and its source's figures."""
        return self._with_copies(self.sizes, tier).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self, tier: int = 0) -> DataFrame:
        """The mixed corpus: every row unchanged, as many times as it is taken."""
        rows = pack_row(self.docs, source=F.col("source"), key=_hash_key(self.seed))
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return unpack_row(self._with_copies(rows, tier).select("row", repeats))

    def _with_copies(self, rows: DataFrame, tier: int) -> DataFrame:
        quotas = self.quotas.filter(F.col("tier") == tier)
        copies = F.col("epochs") + (F.col("key") <= F.col("threshold")).cast("int")
        return skew_aware_join(rows, quotas, ["source"]).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    count_tokens: Callable[[Column], Column] = count_words,
    seed: int = 0,
) -> Mix:
    """Share each budget, a multiple of the corpus' tokens, among the values of ``source``.

    ``weight`` is evaluated on one row per source. No target exceeds ``max_epochs`` times its
    source; the excess is shared among the others by weight. The tokens taken from a source miss
    its target by at most half a document.

    Null is a source like any other. A source without weight or tokens gives nothing. Null and
    empty texts have size 0 and are drawn like the rest. Rows equal in id and text are drawn
    together, as one document. The same rows and seed give the same mix however they are
    partitioned, and no rows give an empty one.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        count_tokens(text_or_empty()).cast("long").alias("size"),
        _hash_key(seed).alias("key"),
    )
    sizes = ScratchTable(sizes, "sizes").rows
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight.cast("double"))

    group = F.col("source").alias("group")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    with (
        ScratchTable(
            _compute_token_targets(sources, budgets, max_epochs), "targets"
        ) as targets,
        budget_thresholds(
            sizes.select(group, "key", F.col("size").alias("amount")),
            targets.filter(rest > 0).select(group, "tier", rest.alias("budget")),
        ) as cuts,
    ):
        cuts = cuts.withColumnRenamed("group", "source")
        quotas = skew_aware_join(targets, cuts, ["source", "tier"], "left")
        return Mix(
            docs,
            sizes,
            ScratchTable(quotas.fillna({"threshold": -1}), "quotas").rows,
            seed,
        )


def _hash_key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1)


def _compute_token_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Fill all sources at the pace of their weights until the budget is spent.

    Sources reach their caps in the order of cap over weight. Supposing that those before some
    source are full gives a level for the others, and the true level is the highest of these.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    tier = Window.partitionBy("tier")
    in_order = tier.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    through = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget_left = F.col("share") * F.sum(size).over(tier) - (
        F.sum(cap).over(through) - cap
    )
    weight_left = F.sum(weight).over(tier) - (F.sum(weight).over(through) - weight)

    shares = F.posexplode(F.lit([float(budget) for budget in budgets])).alias(
        "tier", "share"
    )
    levels = sources.select("*", shares).withColumn(
        "level",
        F.when(weight > 0, F.try_divide(budget_left, weight_left)).otherwise(0.0),
    )
    target = F.least(cap, weight * F.max("level").over(tier))
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    targets = levels.select("source", "tier", size, target.alias("target"))
    return targets.withColumn("epochs", epochs)

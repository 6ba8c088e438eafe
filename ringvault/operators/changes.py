"""Single-pass change detection across any number of consecutive loads.

A change-only history skips a row if its payload appears in the most recent earlier load that
inserted rows for its key. Each load therefore depends on the previous one, which would normally
require one job per load. However, whether a payload is inserted depends only on its *pattern*
(the set of loads that contain it) and on the other patterns for its key. A key has at most
2^loads patterns regardless of its row or payload count, so loads are replayed on patterns alone.

Patterns for non-skewed keys are computed with window functions in a single shuffle. Hot keys use
aggregations and joins, which need several shuffles but never put all of a key's rows in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringvault.operators.frames import union_all
from ringvault.operators.joins import skew_aware_join
from ringvault.operators.skew import Transform, apply_per_key

_REPLAY_STATE = "struct<held array<array<date>>, skips array<struct<loads array<date>, load_date date>>>"


def changed_rows(
    incoming_df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    history: DataFrame | None = None,
    sample: DataFrame | None = None,
    then: Transform | None = None,
) -> DataFrame:
    """Return the distinct incoming rows to insert, applying loads in ``load_date`` order.

    ``history`` contains rows from loads that precede all incoming loads. Comparisons are null-safe.
    Pass ``sample`` (see ``sample_rows``) if it is cheaper to compute than sampling ``incoming_df``.
    ``then`` is an optional per-key transform applied to the changes in the same size-bounded tasks.
    """
    post_process = then or (lambda df: df)
    history_df = incoming_df.limit(0) if history is None else history
    combined_df = union_all(
        [incoming_df, history_df.selectExpr(*keys, *payload, "load_date AS stored_on")]
    )
    return apply_per_key(
        combined_df,
        keys,
        lambda non_skewed_df: post_process(
            _changed_by_windows(non_skewed_df, keys, payload)
        ),
        lambda skewed_df: post_process(_changed_by_joins(skewed_df, keys, payload)),
        sample,
    )


def _changed_by_windows(
    sightings: DataFrame, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    payload_window = Window.partitionBy(*keys, *payload)
    key_window = Window.partitionBy(*keys).orderBy(*payload)
    full_key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load_pattern = _load_pattern(
        F.collect_set("load_date").over(payload_window),
        F.max("stored_on").over(payload_window),
    )
    # Replay loads only on each key's first row; the next window copies the result to the rest.
    patterns = F.when(
        F.row_number().over(key_window) == 1,
        F.collect_set("loads").over(full_key_window),
    )
    replay_result = F.when(
        F.exists("patterns", _is_recurring), _replay_loads(F.col("patterns"))
    )
    skipped_loads = F.first(replay_result, ignorenulls=True).over(full_key_window)
    return (
        sightings.distinct()
        .withColumn("loads", load_pattern)
        .withColumn("patterns", patterns)
        .withColumn(
            "skipped", F.array_contains(skipped_loads, F.struct("loads", "load_date"))
        )
        .filter("stored_on IS NULL AND skipped IS NOT TRUE")
        .drop("stored_on", "loads", "patterns", "skipped")
    )


def _changed_by_joins(
    sightings: DataFrame, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    payloads_df = sightings.groupBy(*keys, *payload).agg(
        _load_pattern(F.collect_set("load_date"), F.max("stored_on")).alias("loads")
    )
    skipped_loads_df = (
        payloads_df.groupBy(*keys)
        .agg(F.collect_set("loads").alias("patterns"))
        .select(*keys, F.inline(_replay_loads(F.col("patterns"))))
    )
    unchanged_df = skew_aware_join(
        payloads_df.filter(_is_recurring(F.col("loads"))),
        skipped_loads_df,
        [*keys, "loads"],
    )
    incoming_df = sightings.filter(F.isnull("stored_on")).drop("stored_on").distinct()
    return skew_aware_join(
        incoming_df, unchanged_df, [*keys, *payload, "load_date"], "left_anti"
    )


def _load_pattern(incoming_dates: Column, last_stored_date: Column) -> Column:
    """Return a payload's sorted incoming load dates, preceded by its last stored date, if any."""
    return F.sort_array(
        F.when(last_stored_date.isNull(), incoming_dates).otherwise(
            F.concat(incoming_dates, F.array(last_stored_date))
        )
    )


def _is_recurring(pattern: Column) -> Column:
    return F.size(pattern) > 1


def _replay_loads(patterns: Column) -> Column:
    """Replay one key's loads in order and return the (pattern, load date) pairs to skip."""

    def apply_load(state: Column, load_date: Column) -> Column:
        incoming_patterns = F.filter(
            patterns, lambda pattern: F.array_contains(pattern, load_date)
        )
        new_patterns = F.array_except(incoming_patterns, state["held"])
        skipped_loads = F.transform(
            F.array_intersect(incoming_patterns, state["held"]),
            lambda pattern: F.struct(
                pattern.alias("loads"), load_date.alias("load_date")
            ),
        )
        return F.struct(
            F.when(F.size(new_patterns) > 0, new_patterns)
            .otherwise(state["held"])
            .alias("held"),
            F.concat(state["skips"], skipped_loads).alias("skips"),
        )

    sorted_load_dates = F.sort_array(F.array_distinct(F.flatten(patterns)))
    initial_state = F.struct(F.array(), F.array()).cast(_REPLAY_STATE)
    return F.aggregate(sorted_load_dates, initial_state, apply_load)["skips"]

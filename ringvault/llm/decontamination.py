"""Finding benchmark items inside documents by SimHash, in built-in functions only.

A window of each item length starts at every word of a document. Its fingerprint is looked up in a
multi-index of the items of that length, which returns all within a Hamming radius. Each such
candidate is then verified by the exact weighted Jaccard similarity of its word shingles, in which
a shingle weighs less the more items have it.

Most windows hold too few shingles of the benchmark to be verified for any item at all. These are
ruled out before they are fingerprinted, which saves time and changes no result.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.arrays import let, value_counts
from ringvault.llm.rows import (
    lookup_join,
    pack_row,
    text_key,
    unpack_row,
    text_or_empty,
)
from ringvault.llm.simhash import HammingIndex, WindowHasher
from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable

# Windows are fingerprinted together in passages of about this many starts.
_WINDOW_STARTS_PER_PASSAGE = 256


@dataclass(frozen=True)
class LeakRule:
    """What counts as a leak. With ``skip_hopeless`` off, every window is fingerprinted."""

    shingle_words: int = 4
    similarity: float = 0.5
    index: HammingIndex = HammingIndex()
    skip_hopeless: bool = True


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated`` and its ``leaks``, the most similar first.

    A leak is an item's best window: ``similarity``, ``item_id``, ``start`` (in words from 0) and
    ``length``. Words are runs of letters and digits in lower case, so neither case, punctuation
    nor layout hides an item. A window may run past the end of its text; what it lacks then counts
    as shingles of no item. A copy is always found, and an edited one if its fingerprint stays
    within the radius.

    Null and empty texts are clean, and repeated rows share one verdict. Items with the same words
    count as the one with the smallest id, and items shorter than a shingle match nothing. Other
    columns are ignored. No documents give no rows, and no items leave all documents clean.
    """
    leaks = _compute_leaks(docs, benchmark, rule or LeakRule())
    leak = F.struct("similarity", "item_id", "start", "length")
    per_text = leaks.groupBy("text_key").agg(
        F.sort_array(F.collect_list(leak), False).alias("all")
    )
    rows = docs.select("doc_id", text_key().alias("text_key"))
    return skew_aware_join(rows, per_text, ["text_key"], "left").select(
        "doc_id",
        F.isnotnull("all").alias("contaminated"),
        F.coalesce("all", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """The rows that ``find_leaks`` calls clean, unchanged."""
    leaks = _compute_leaks(docs, benchmark, rule or LeakRule()).select("text_key")
    rows = pack_row(docs, text_key=text_key())
    return unpack_row(lookup_join(rows, leaks, ["text_key"], "left_anti"))


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """A stored row for each distinct text and item that leaks into it."""
    docs = docs.select(text_key().alias("text_key"), "text")
    with ExitStack() as scratch:

        def stored(rows: DataFrame, purpose: str) -> DataFrame:
            return scratch.enter_context(ScratchTable(rows, purpose))

        items = stored(_prepare_benchmark_items(benchmark, rule), "items")
        shingles = stored(_weighted_shingles(items, rule), "item-shingles")
        least_known = _min_known_shingles(shingles, rule)
        hasher = WindowHasher(
            _WINDOW_STARTS_PER_PASSAGE + 2 * max(least_known, default=0)
        )
        own = hasher.fingerprint(
            hasher.totals(F.col("words")), F.lit(0), F.col("length")
        )
        prints = stored(
            items.select("item", "length", own.alias("item_print")), "item-prints"
        )

        starts = stored(
            _find_window_starts(docs, shingles, least_known, rule), "window-starts"
        )
        passages = stored(_extract_passages(docs, starts), "passages")
        candidates = _find_candidates(
            _fingerprint_windows(passages, hasher), prints, rule.index
        )
        verified = _verify_candidates(candidates, passages, shingles, rule)
        best = verified.groupBy("text_key", "item", "length").agg(
            F.max("similarity").alias("similarity"),
            F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start"),
        )
        named = skew_aware_join(best, items.select("item", "item_id"), ["item"])
        return ScratchTable(named, "leaks").rows


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _shingle_positions(start: Column, stop: Column, rule: LeakRule) -> Column:
    """Where the shingles of ``words[start:stop]`` begin; null if there are none."""
    last = F.least(stop, F.size("words")) - rule.shingle_words
    return F.when(start <= last, F.sequence(start, last))


def _shingle_hash(position: Column, rule: LeakRule) -> Column:
    return F.xxhash64(
        *(F.col("words")[position + n] for n in range(rule.shingle_words))
    )


def _explode_shingle_counts(start: Column, rule: LeakRule) -> Column:
    """Generates each distinct shingle of the ``length`` words from ``start``, and its count."""
    positions = _shingle_positions(start, start + F.col("length"), rule)
    return F.inline(
        value_counts(
            F.transform(positions, lambda position: _shingle_hash(position, rule))
        )
    )


def _prepare_benchmark_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    items = benchmark.select("item_id", _word_hashes()).groupBy("words")
    items = items.agg(F.min("item_id").alias("item_id")).withColumns(
        {"item": F.xxhash64("words"), "length": F.size("words")}
    )
    return items.filter(F.col("length") >= rule.shingle_words)


def _weighted_shingles(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Each item's shingles with their ``weight``: 1 if no other item has them, else less."""
    own = _explode_shingle_counts(F.lit(0), rule).alias("shingle", "in_item")
    counted = items.select("item", "length", own)
    n_items = F.lit(max(items.count(), 1))
    rarity = F.log1p(n_items / F.count("*")) / F.log1p(n_items)
    weights = counted.groupBy("shingle").agg(rarity.alias("weight"))
    weighted = skew_aware_join(counted, weights, ["shingle"])
    whole = F.sum(F.col("weight") * F.col("in_item")).alias("item_weight")
    return weighted.join(weighted.groupBy("item").agg(whole), "item")


def _min_known_shingles(shingles: DataFrame, rule: LeakRule) -> dict[int, int]:
    """Per item length, how many of a window's shingles must occur somewhere in the benchmark.

    The others weigh 1 and only add to the union. With k known of n, the similarity is therefore
    at most k / n and at most k / (item weight + n - k). The longest item bounds the result's size.
    """
    n = F.col("length") - rule.shingle_words + 1
    share = rule.similarity
    least = F.greatest(share * n, share * (n + F.min("item_weight")) / (1 + share))
    rounded = F.greatest(F.ceil(least - 1e-6), F.lit(1))
    return dict(shingles.groupBy("length").agg(rounded).collect())


def _find_window_starts(
    docs: DataFrame, shingles: DataFrame, least_known: dict[int, int], rule: LeakRule
) -> DataFrame:
    """Per passage ``low`` to ``high`` of a text, the ``runs`` of starts of one window length."""
    known = (
        docs.select("text_key", _word_hashes())
        .withColumn(
            "position", F.explode(_shingle_positions(F.lit(0), F.size("words"), rule))
        )
        .select(
            "text_key",
            "position",
            _shingle_hash(F.col("position"), rule).alias("shingle"),
        )
    )
    if rule.skip_hopeless:
        known = lookup_join(
            known, shingles.select("shingle").distinct(), ["shingle"], "left_semi"
        )
    texts = known.groupBy("text_key").agg(
        F.sort_array(F.collect_set("position")).alias("known")
    )
    texts = texts.filter(F.size("known") >= min(least_known.values(), default=1))

    # Each window is listed once, under the first known shingle in it.
    lengths = F.lit(list(least_known)).cast("array<int>")
    needs = F.lit(list(least_known.values())).cast("array<int>")
    tried = texts.select("*", F.posexplode("known").alias("at", "last")).select(
        "*", F.inline(F.arrays_zip(lengths, needs)).alias("length", "need")
    )
    at, length = F.col("at"), F.col("length")
    reaching = F.get("known", at + F.col("need") - 1) + rule.shingle_words - length
    first = F.greatest(reaching, F.get("known", at - 1) + 1, F.lit(0))
    runs = tried.filter(reaching <= F.col("last")).withColumn("first", first)
    return runs.groupBy(
        "text_key", F.floor(F.col("last") / _WINDOW_STARTS_PER_PASSAGE).alias("passage")
    ).agg(
        F.min("first").alias("low"),
        F.max(F.col("last") + length).alias("high"),
        F.collect_list(F.struct("first", "last", "length")).alias("runs"),
    )


def _extract_passages(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """Add the passage's ``words``, splitting each distinct text once."""
    wanted = lookup_join(docs, starts.select("text_key"), ["text_key"], "left_semi")
    texts = wanted.dropDuplicates(["text_key"]).select("text_key", _word_hashes())
    words = F.slice("words", F.col("low") + 1, F.col("high") - F.col("low"))
    return texts.join(starts, "text_key").withColumn("words", words)


def _fingerprint_windows(passages: DataFrame, hasher: WindowHasher) -> DataFrame:
    def window(totals: Column, start: Column, length: Column) -> Column:
        offset = start - F.col("low")
        stop = F.least(offset + length, F.size("words"))
        bits = let(stop, lambda end: hasher.fingerprint(totals, offset, end))
        return F.struct(
            start.alias("start"), length.alias("length"), bits.alias("print")
        )

    def all_windows(totals: Column) -> Column:
        def of_run(run: Column) -> Column:
            starts = F.sequence(run["first"], run["last"])
            return F.transform(
                starts, lambda start: window(totals, start, run["length"])
            )

        return F.flatten(F.transform("runs", of_run))

    windows = let(hasher.totals(F.col("words")), all_windows)
    return passages.select("text_key", "passage", F.inline(windows))


def _find_candidates(
    windows: DataFrame, prints: DataFrame, index: HammingIndex
) -> DataFrame:
    """Every window and item of the same length whose fingerprints are within the radius."""
    length = F.col("length")
    ours = F.col("print")
    theirs = F.col("item_print")
    filed = prints.select(
        "item", theirs, F.explode(index.entries(length, theirs)).alias("key")
    )
    probes = windows.withColumn("key", F.explode(index.probes(length, ours)))
    near = lookup_join(probes, filed, ["key"]).filter(index.within_radius(ours, theirs))
    return near.select("text_key", "passage", "start", "length", "item").distinct()


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, shingles: DataFrame, rule: LeakRule
) -> DataFrame:
    """The candidates whose weighted Jaccard ``similarity``, repeats counted, meets the rule."""
    candidate = ["text_key", "passage", "start", "length", "item"]
    own = _explode_shingle_counts(F.col("start") - F.col("low"), rule).alias(
        "shingle", "in_window"
    )
    found = candidates.join(passages, ["text_key", "passage"]).select(*candidate, own)
    found = lookup_join(
        found, shingles.select("shingle", "weight").distinct(), ["shingle"]
    )
    in_items = shingles.select("item", "shingle", "in_item", "item_weight")
    found = lookup_join(found, in_items, ["item", "shingle"], "left")

    weight = F.col("weight")
    unknown = F.col("length") - rule.shingle_words + 1 - F.sum("in_window")
    common = F.sum(weight * F.least("in_window", F.coalesce("in_item", F.lit(0))))
    union = unknown + F.sum(weight * F.col("in_window")) + F.max("item_weight") - common
    scored = found.groupBy(*candidate).agg(
        F.round(common / union, 9).alias("similarity")
    )
    return scored.filter(F.col("similarity") >= rule.similarity)

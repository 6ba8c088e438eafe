"""MinHash sketches of shingle sets, and pairwise comparison within size-bounded groups (*tiles*)."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_128_digest

from ringvault.llm.hashed_text import distinct, ngram_hashes
from ringvault.llm.tasks import Batches, map_batches, map_column

# Number of tokens in a MinHash signature, each TOKEN_BYTES long.
TOKENS = 128
TOKEN_BYTES = 2
_BLOCK_SIZE = 1024
_BATCH_ROWS = 10_000


def sketch(text: Column, shingle_words: int, seed: int) -> Column:
    """Return ``n_shingles``, a 128-bit shingle set hash ``set_key``, and a MinHash ``signature``."""
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=(TOKENS, 1), dtype=np.uint32
    )
    multipliers |= 1

    def compute_minhash(shingles: np.ndarray) -> bytes:
        odd_hashes = shingles.astype(np.uint32) | 1
        min_hashes = np.full(TOKENS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _BLOCK_SIZE):
            np.minimum(
                min_hashes,
                (multipliers * odd_hashes[start : start + _BLOCK_SIZE]).min(axis=1),
                out=min_hashes,
            )
        return (min_hashes >> 1).astype(np.uint16).tobytes()

    def sketch_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "n_shingles": pa.int64(),
            "set_key": pa.binary(),
            "signature": pa.binary(),
        }
        sets = _shingle_sets(texts, shingle_words)
        rows = [
            (len(shingles), xxh3_128_digest(shingles), compute_minhash(shingles))
            for shingles in sets
        ]
        return pa.array(rows, pa.struct(fields))

    return map_column(
        text, sketch_batch, "n_shingles long, set_key binary, signature binary"
    )


def find_candidate_members(tiles: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``tile`` and ``member`` of each row that needs an exact shingle set comparison.

    A row qualifies if another row in its tile has at least ``min_matches`` matching signature
    tokens, a different ``label``, and no shared entry in ``leaves`` before the current ``node``.
    The last condition ensures that each pair is checked in only one leaf.
    """

    def find_candidates(batches: Batches) -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_to_numpy, batch.columns), strict=True)
        )
        for tile, (nodes, members, labels, signatures, leaves) in _group_by_tile(rows):
            tokens = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, TOKENS)
            is_candidate = np.array(
                [(tokens == sig).sum(axis=1) >= min_matches for sig in tokens]
            )
            is_candidate &= np.not_equal.outer(labels, labels)
            if is_candidate.any():
                is_candidate &= (
                    intersection_sizes([ids[ids < nodes[0]] for ids in leaves]) == 0
                )
                yield from (
                    (tile, members[i]) for i in np.flatnonzero(is_candidate.any(axis=1))
                )

    tile_rows = tiles.select("tile", "node", "member", "label", "signature", "leaves")
    tile_rows = tile_rows.repartition("tile").sortWithinPartitions("tile")
    return _generate_pairs(tile_rows, find_candidates).toDF("tile", "member")


def find_exact_links(
    tiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Link the members of each tile by the exact Jaccard similarity of their shingle sets.

    Expects ``tile``, ``rank``, ``member`` and ``text`` columns. Instead of emitting all similar
    pairs, each ``member`` emits at most one edge per tile, pointing to the ``root`` of its
    connected component: the member with the lowest rank.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        sets = _shingle_sets(batch["text"], shingle_words)
        return zip(
            _to_numpy(batch["tile"]), _to_numpy(batch["member"]), sets, strict=True
        )

    def find_links(batches: Batches) -> Iterator[tuple[int, int]]:
        for _, (members, sets) in _group_by_tile(
            row for batch in batches for row in shingle_batch(batch)
        ):
            sizes = [len(shingles) for shingles in sets]
            overlaps = intersection_sizes(sets)
            is_similar = denominator * overlaps >= numerator * (
                np.add.outer(sizes, sizes) - overlaps
            )
            roots = enumerate(_find_component_roots(is_similar))
            yield from ((members[i], members[root]) for i, root in roots if root != i)

    tile_rows = tiles.repartition("tile").sortWithinPartitions("tile", "rank", "member")
    return _generate_pairs(tile_rows.select("tile", "member", "text"), find_links).toDF(
        "member", "root"
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying blocks of the incidence matrix.

    Only off-diagonal entries are meaningful.
    """
    values = np.concatenate(sets)
    order = values.argsort()
    values = values[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, _BLOCK_SIZE):
        start, stop = np.searchsorted(columns, [offset, offset + _BLOCK_SIZE])
        block = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        block[set_ids[start:stop], columns[start:stop] - offset] = 1
        counts += (block @ block.T).astype(np.int64)
    return counts


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    return map(distinct, ngram_hashes(texts, pc.ascii_lower, shingle_words))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1).clip(max=roots)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _group_by_tile(rows: Iterable[tuple]) -> Iterator[tuple[int, list[tuple]]]:
    """Group consecutive rows by their first field, yielding that tile id and the other columns."""
    for tile, group in groupby(rows, itemgetter(0)):
        yield tile, list(zip(*group, strict=True))[1:]


def _generate_pairs(
    rows: DataFrame, find_pairs: Callable[[Batches], Iterator[tuple[int, int]]]
) -> DataFrame:
    def batch_pairs(batches: Batches) -> Batches:
        pairs = find_pairs(batches)
        while chunk := list(islice(pairs, _BATCH_ROWS)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), names=["one", "other"]
            )

    return map_batches(rows, batch_pairs, "one long, other long")

"""SimHash fingerprints of word windows, and an index for lookups within a Hamming radius."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringvault.llm.arrays import let, prefix_scan

BITS = 64


@dataclass(frozen=True)
class WindowHasher:
    """Computes the SimHash of any window in a passage of up to ``longest`` words in constant time.

    A fingerprint bit is set if it is set in more than half of the window's word hashes (Charikar,
    2002). The 64 bit counts are differences of prefix sums, with several counters packed per long.
    """

    longest: int

    @property
    def _width(self) -> int:
        """Bits per counter, including room for the carry and sign bits."""
        return 16 if self.longest < 1 << 14 else 32

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, BITS, self._width))

    def totals(self, word_hashes: Column) -> Column:
        """Return, for each lane of bits, prefix sums of the set-bit counts starting from 0."""

        def sum_lane(shift: Column) -> Column:
            bits = F.transform(
                word_hashes,
                lambda word_hash: F.call_function(
                    "shiftright", word_hash, shift
                ).bitwiseAND(self._ones),
            )
            return prefix_scan(F.array_prepend(bits, F.lit(0).cast("long")))

        return F.transform(F.sequence(F.lit(self._width - 1), F.lit(0)), sum_lane)

    def fingerprint(self, prefix_sums: Column, start: Column, stop: Column) -> Column:
        carry_bit = self._width - 2

        def compute_majority_bits(bias: Column) -> Column:
            def merge_lane(acc: Column, lane: Column) -> Column:
                carries = F.shiftright(lane[stop] - lane[start] + bias, carry_bit)
                return F.shiftleft(acc, 1).bitwiseOR(carries.bitwiseAND(self._ones))

            return F.aggregate(prefix_sums, F.lit(0).cast("long"), merge_lane)

        # Adding this bias sets a counter's carry bit exactly when it exceeds half the window size.
        return let(
            ((1 << carry_bit) - 1 - F.shiftright(stop - start, 1)) * self._ones,
            compute_majority_bits,
        )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) implemented as equi-join keys.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // blocks`` bits in
    at least one block. Each fingerprint is indexed under every such variant of each block, so at
    least one of a query's unmodified blocks is guaranteed to match.
    """

    radius: int = 14
    blocks: int = 5

    def entries(self, scope: Column, fingerprint: Column) -> Column:
        """Return the index keys for a fingerprint. They only match queries with the same scope."""

        def build_variant_keys(bits: range) -> Column:
            distances = range(self.radius // self.blocks + 1)
            masks = [
                _bit_mask(flipped)
                for d in distances
                for flipped in combinations(bits, d)
            ]
            return F.transform(
                F.lit(masks),
                lambda mask: _block_key(scope, fingerprint.bitwiseXOR(mask), bits),
            )

        return F.concat(*map(build_variant_keys, self._bits()))

    def probes(self, scope: Column, fingerprint: Column) -> Column:
        return F.array(*(_block_key(scope, fingerprint, bits) for bits in self._bits()))

    def within_radius(self, left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= self.radius

    def _bits(self) -> list[range]:
        return [range(block, BITS, self.blocks) for block in range(self.blocks)]


def _bit_mask(bits: tuple[int, ...] | range) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(BITS // 8), signed=True
    )


def _block_key(scope: Column, fingerprint: Column, bits: range) -> Column:
    return F.xxhash64(scope, F.lit(bits.start), fingerprint.bitwiseAND(_bit_mask(bits)))

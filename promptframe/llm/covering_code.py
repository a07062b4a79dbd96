"""A Hamming-distance self-join that uses anchor points as join keys.

The anchors are the codewords of a covering code: every word is within the covering radius of one,
its home anchor. If two words differ in at most ``d`` bits, each is within the radius plus ``d`` of
the other's home anchor, so probing all anchors within that distance finds the pair. See Afrati et
al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

import json
import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.frames import spread, disable_broadcast

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
# Shuffling and sorting one row costs roughly this many comparisons within an anchor bucket.
COMPARISONS_PER_VISIT = 50


@dataclass(frozen=True)
class HammingCode:
    """The perfect code of radius one on words of ``2 ** parity_bits - 1`` bits.

    Fingerprints are first XOR-folded to that length. Folding never increases a distance, so no pair
    is missed. A longer code has smaller anchor buckets but needs more probes: at distance 2, five
    parity bits give 2^26 anchors with 156 probes, and six give 2^57 with 652.
    """

    parity_bits: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.parity_bits <= 6:
            raise ValueError("A code for 64-bit fingerprints has 2 to 6 parity bits")

    @classmethod
    def cheapest(cls, num_fingerprints: int, max_distance: int) -> "HammingCode":
        """Return the cheaper of the two longest codes. Both find the same pairs.

        At distance 2 the longer code is cheaper above about ten billion distinct fingerprints, where
        the comparisons in the shorter code's larger buckets outweigh the probes that it saves.
        """
        return min(
            cls(5), cls(6), key=lambda code: code._cost(num_fingerprints, max_distance)
        )

    @property
    def length(self) -> int:
        return 2**self.parity_bits - 1

    def _cost(self, num_fingerprints: int, max_distance: int) -> float:
        distances = range(COVERING_RADIUS + max_distance + 1)
        num_probes = sum(
            math.comb(self.length, num_flips) for num_flips in distances
        ) / (self.length + 1)
        bucket_size = num_fingerprints / 2 ** (self.length - self.parity_bits)
        return num_probes * (COMPARISONS_PER_VISIT + bucket_size)

    def fold(self, fingerprint: Column) -> Column:
        """Split the fingerprint into segments of the code length and XOR them together."""
        shifts = range(0, FINGERPRINT_BITS, self.length)
        segments = (F.shiftrightunsigned(fingerprint, shift) for shift in shifts)
        return reduce(lambda a, b: a.bitwiseXOR(b), segments).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits, which is zero for anchors."""

        def compute_parity(bit: int) -> Column:
            parity_mask = _to_bitmask(
                pos for pos in range(1, self.length + 1) if pos >> bit & 1
            )
            return F.shiftleft(F.bit_count(word.bitwiseAND(parity_mask)) % 2, bit)

        return reduce(operator.add, map(compute_parity, range(self.parity_bits)))

    def anchors_within(self, df: DataFrame, radius: int) -> DataFrame:
        """Explode each row into one per ``anchor`` within ``radius`` of its folded ``fingerprint``."""
        flip_masks: list[list[int]] = [[] for _ in range(self.length + 1)]
        for num_flips in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), num_flips):
                flip_masks[reduce(operator.xor, positions, 0)].append(
                    _to_bitmask(positions)
                )
        masks_by_syndrome = F.from_json(
            F.lit(json.dumps(flip_masks)), "array<array<long>>"
        )
        word = F.col("word")
        return (
            df.withColumn("word", self.fold(F.col("fingerprint")))
            .withColumn("flip", F.explode(masks_by_syndrome[self.syndrome(word)]))
            .select(*df.columns, word.bitwiseXOR(F.col("flip")).alias("anchor"))
        )


def find_hamming_pairs(
    df: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Find pairs of ``(node, fingerprint)`` rows that differ in at most ``max_distance`` bits.

    Returns each pair once, as ``(node, other_node)``. The fingerprints must be distinct, so that
    duplicates cannot skew an anchor bucket.
    """
    df = spread(df.select("node", "fingerprint"), "fingerprint")
    home_anchors_df = code.anchors_within(df, COVERING_RADIUS)
    index_df = home_anchors_df.toDF("other_node", "other_fingerprint", "anchor")
    nearby_anchors_df = code.anchors_within(
        home_anchors_df.withColumnRenamed("anchor", "home"),
        COVERING_RADIUS + max_distance,
    )
    # A pair matches at both home anchors. Comparing only at the higher one halves the shuffle.
    probe_df = nearby_anchors_df.filter("anchor >= home").select(
        "anchor", "node", "fingerprint", F.expr("anchor > home").alias("is_away")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint")))
    # Spark's size estimate ignores the explode, so it would treat the probe side as the smaller one.
    return (
        disable_broadcast(probe_df)
        .join(index_df, "anchor")
        .filter(
            (distance <= max_distance)
            & F.expr("is_away OR fingerprint < other_fingerprint")
        )
        .select("node", "other_node")
    )


def _to_bitmask(positions: Iterable[int]) -> int:
    return sum(1 << (pos - 1) for pos in positions)

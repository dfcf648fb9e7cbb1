"""Digests and similarity joins for sets of hashes.

Sets are stored as one row per set id and hash ``fp``, so no set has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.operators.joins import tiled_join
from framelake.storage.scratch import materialize

# Hashes of equal frequency are split into this many ordered slices. Prefixes end on a slice boundary.
_NUM_SLICES = 32
# Tolerance that stops floating-point error from rejecting values exactly on an inclusive bound.
_EPSILON = 1e-6


def compute_set_digests(
    members: DataFrame, set_id_col: str, member_cols: Sequence[str] = ("fp",)
) -> DataFrame:
    """Compute an order-independent ``digest`` per set: its size followed by a 128-bit hash."""
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), *member_cols)) for seed in (1, 2)]
    return members.groupBy(set_id_col).agg(
        F.array(F.count("*"), *hash_parts).alias("digest")
    )


def find_shared_members(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the hashes shared by each pair of sets whose similarity may reach ``min_jaccard``.

    ``members`` must be materialized, with ``id``, ``fp`` and an arbitrary ``value``. Each result
    row has the pair (``left_id`` < ``right_id``), the sum of the set sizes as ``n_both``, and each
    side's value. All shared hashes of a candidate pair are returned, with no false negatives.
    """
    index = PrefixIndex(members, min_jaccard)
    return index.shared(index.pairs_among(index.entries))


class PrefixIndex:
    """Inverted index of sets by their rarest hashes; sufficiently similar sets share at least one.

    Implements prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins
    for near duplicate detection", 2008). Frequent hashes, such as stock footage, sort last, so
    they do not generate candidate pairs on their own.

    ``entries`` has ``fp``, the set's ``id`` and ``size``, ``rest`` (the number of hashes from this
    position onward) and ``party`` (a group label, initially the id). Entries with the same
    ``party`` are never paired.
    """

    def __init__(self, members: DataFrame, min_jaccard: float):
        frequencies = members.groupBy("fp").agg(F.count("*").alias("frequency"))
        frequency_rank = F.expr(
            f"frequency * {_NUM_SLICES} + pmod(xxhash64(fp), {_NUM_SLICES})"
        )
        ranked = materialize(
            members.join(frequencies, "fp").withColumn("rarity", frequency_rank)
        )
        set_window = Window.partitionBy("id")
        slices = (
            ranked.groupBy("id", "rarity")
            .count()
            .select(
                "id",
                "rarity",
                F.sum("count").over(set_window).alias("size"),
                F.sum("count").over(set_window.orderBy(F.desc("rarity"))).alias("rest"),
            )
        )
        prefix_slices = slices.filter(f"rest + {_EPSILON} >= size * {min_jaccard}D")
        self._common = ranked.filter("frequency > 1")
        self._min_overlap = min_jaccard
        prefixes = self._common.join(prefix_slices, ["id", "rarity"])
        self.entries = materialize(
            prefixes.selectExpr("fp", "id", "size", "rest", "id AS party")
        )

    def pairs_among(self, entries: DataFrame) -> DataFrame:
        """Return candidate set pairs from a self-join of the materialized ``entries``."""
        return self._ordered_pairs(entries, entries).distinct()

    def pairs_between(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return candidate set pairs with one entry from ``left`` and one from ``right``."""
        return (
            self._ordered_pairs(left, right)
            .union(self._ordered_pairs(right, left))
            .distinct()
        )

    def shared(self, pairs: DataFrame) -> DataFrame:
        """Return the hashes shared by each pair, with the schema of ``find_shared_members``."""
        smaller = self._common.selectExpr(
            "id AS small_id", "fp", "value AS small_value"
        )
        larger = self._common.selectExpr("id AS large_id", "fp", "value AS large_value")
        return (
            tiled_join(materialize(pairs), smaller, ["small_id"])
            .join(larger, ["large_id", "fp"])
            .selectExpr(
                "least(small_id, large_id) AS left_id",
                "greatest(small_id, large_id) AS right_id",
                "n_both",
                "if(small_id < large_id, small_value, large_value) AS left_value",
                "if(small_id < large_id, large_value, small_value) AS right_value",
            )
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``left_id`` and ``right_id`` of the pairs that meet the Jaccard threshold."""
        intersection_sizes = (
            self.shared(pairs).groupBy("left_id", "right_id", "n_both").count()
        )
        jaccard = F.expr("count / (n_both - count)")
        return intersection_sizes.filter(jaccard >= self._min_overlap).select(
            "left_id", "right_id"
        )

    def _ordered_pairs(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return the pairs that share a hash and pass the positional filter, smaller set first."""
        # To meet the threshold, the intersection must be at least this fraction of the summed sizes.
        min_fraction = f"{self._min_overlap / (1 + self._min_overlap)}D"
        small, large = (
            df.selectExpr(
                "fp", *(f"{name} AS {side}_{name}" for name in df.drop("fp").columns)
            )
            for side, df in (("small", smaller), ("large", larger))
        )
        small = small.filter(
            f"small_rest + {_EPSILON} >= 2 * small_size * {min_fraction}"
        )
        return (
            tiled_join(small, large, ["fp"])
            .filter("small_party != large_party")
            .filter(
                "small_size < large_size OR (small_size = large_size AND small_id < large_id)"
            )
            .withColumn("n_both", F.expr("small_size + large_size"))
            .filter(
                f"least(small_rest, large_rest) + {_EPSILON} >= n_both * {min_fraction}"
            )
            .select("small_id", "large_id", "n_both")
        )

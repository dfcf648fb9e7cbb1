"""Remove near-duplicate lines using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, 2008) with built-in functions only. Each line's words are
sorted by ascending frequency. Two similar lines must share a word near the start of both (prefix
and positional filters) and be of similar size (length filter). Two more exact filters keep false
positives out of the shuffle: parity bitmaps (Sandes, Teodoro and Melo, 2020) and, for long lines,
a slightly extended prefix in which several words must be shared (Wang, Li and Feng, 2012).
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.columns import optimization_barrier
from framelake.operators.joins import bloom_prefilter
from framelake.operators.ordered import first_per_key, top_k_per_key
from framelake.storage.scratch import materialize

# Columns that identify a line and define its sort order.
_LINE_KEY = ("doc_id", "line_no")

# Lines with at least this many distinct words get a second 64-bit bitmap. The required prefix
# overlap also grows by one word for each multiple of this size.
_LONG_LINE = 64

# Number of earliest lines per prefix word considered in the first verification pass.
_HEADS = 4

_OTHER_WHITESPACE = "\t\v\f\r"

# Lower bound on the size of the symmetric difference between two lines' word sets.
_UPPER_PARITY_XOR = "nvl(a.upper_parity ^ b.upper_parity, 0L)"
_BITMAP_DISTANCE = f"bit_count({_UPPER_PARITY_XOR}) + bit_count(a.parity ^ b.parity ^ {_UPPER_PARITY_XOR})"


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match if their word sets have a Jaccard similarity of at least ``min_percent``.

    A word's frequency is the number of distinct lines that contain it across all documents.
    Frequencies are stored in ``2**counter_bits`` hashed counters to bound the data sent to tasks.
    The number of counters only affects performance: the join is exact for any word ordering.
    """

    min_percent: int = 80
    counter_bits: int = 20

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap required for sets of these sizes to match."""
        threshold = self.min_percent
        return f"(({size} + {other_size}) * {threshold}L + {99 + threshold}) div {100 + threshold}"


def remove_repeated_lines(
    docs: DataFrame,
    method: LineSimilarity = LineSimilarity(),
    tally: str = "n_removed_lines",
) -> DataFrame:
    """Remove lines from each ``text`` that match an earlier line in any document.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then position. An earlier
    line counts as a match even if it is also removed. Words are split on ASCII whitespace and
    compared without normalization. Blank lines are always kept.

    Returns all input rows and columns, plus the number of removed lines in the column named by
    ``tally``, replacing any existing column of that name. Null text stays null, and text with every
    line removed becomes empty. Rows with the same id are treated as copies of one document and
    keep the same line numbers.
    """
    novel_lines = find_novel_lines(docs, method).groupBy(
        F.struct("doc_id").alias("key")
    )
    novel_lines = novel_lines.agg(F.collect_set("line_no").alias("novel"))
    docs = docs.drop(tally)
    required_cols = ("doc_id", "text")
    renamed = docs.toDF(
        *(
            name if name in required_cols else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    removed_sql = r"""filter(
        array_except(sequence(0, array_size(lines) - 1), nvl(novel, array())),
        n -> lines[n] RLIKE r'\S')"""
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return (
        renamed.withColumn("key", F.struct("doc_id"))
        .join(novel_lines.hint("shuffle_hash"), "key", "left")
        .withColumn("lines", optimization_barrier(F.split("text", "\n")))
        .withColumn("removed", F.expr(removed_sql))
        .withColumn(
            "text",
            F.expr(rf"if(size(removed) > 0, array_join({retained_sql}, '\n'), text)"),
        )
        .selectExpr(*renamed.columns, "nvl(array_size(removed), 0)")
        .toDF(*docs.columns, tally)
    )


def find_novel_lines(
    docs: DataFrame, method: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line with no earlier match.

    One earlier match is enough, which avoids an all-pairs join within clusters of similar lines.
    An aggregation first removes exact duplicates. A semi-join, which stops at the first potential
    match, then finds a small set of candidate lines. Each is verified against one of the earliest
    lines sharing its prefix words, and only unresolved lines are compared with all their potential
    matches. Every join shuffles both sides, so adaptive query execution can split partitions
    skewed by a hot word or line.
    """
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "wording")
    )
    lines = lines.select(F.struct(*_LINE_KEY).alias("line"), "wording")
    # Words with equal hashes stay separate entries, so collisions add candidates but never drop any.
    hashed = lines.select(
        "line",
        F.expr("xxhash64(wording) AS digest"),
        F.expr("crc32(wording) AS check_sum"),
        F.transform(_distinct_words("wording"), lambda word: F.hash(word)).alias(
            "words"
        ),
    )
    distinct_lines = first_per_key(hashed, ["digest", "check_sum"], ["line"])
    distinct_lines = materialize(distinct_lines.select("line", "words"))
    entries = _prefix_entries(distinct_lines, method)
    is_different_line = "NOT (a.doc_id <=> b.doc_id AND a.line_no = b.line_no)"
    candidates = _join_prefix_entries(
        entries, entries, method, is_different_line, "left_semi"
    )
    candidates = materialize(
        candidates.withColumn("line", F.struct(*_LINE_KEY)).drop(*_LINE_KEY)
    )

    line_texts = bloom_prefilter(lines, candidates, ["line"]).join(
        candidates, "line", "left_semi"
    )
    line_texts = materialize(first_per_key(line_texts, ["line"], ["wording"]))
    earliest_entries = materialize(
        top_k_per_key(candidates, ["word"], ["line"], _HEADS).drop("place")
    )
    initial_pairs = first_per_key(
        _find_candidate_pairs(candidates, earliest_entries, method),
        ["line"],
        ["unlike", "other_line"],
    )
    initial_matches = materialize(_verify_pairs(initial_pairs, line_texts, method))

    unresolved = candidates.join(initial_matches, "line", "left_anti")
    duplicates = initial_matches.union(
        _verify_pairs(
            _find_candidate_pairs(unresolved, candidates, method), line_texts, method
        )
    )
    return materialize(
        distinct_lines.select("line")
        .join(duplicates, "line", "left_anti")
        .select("line.*")
    )


def _distinct_words(text_col: str) -> Column:
    """Return a line's distinct words, skipping regex replacement in the common spaces-only case."""
    line = F.col(text_col)
    is_space_delimited = reduce(
        and_, (~line.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = F.when(is_space_delimited, line).otherwise(
        F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    )
    return F.array_except(F.split(normalized, " "), F.array(F.lit("")))


def _word_frequency_table(lines: DataFrame, counter_bits: int) -> Column:
    """Return an array of log-scaled word counts, one per hashed counter, as a scalar subquery."""
    n_counters = 1 << counter_bits
    words = lines.selectExpr("explode(words) AS word")
    counts = words.groupBy(F.expr(f"word & {n_counters - 1} AS counter")).count()
    # Pack eight counters into each bigint. The union zero-fills slots that no word hashes to.
    packed = (
        counts.selectExpr(
            "counter div 8 AS place",
            "shiftleft(bigint(2 * log2(count)), 8 * (counter % 8)) AS levels",
        )
        .union(
            lines.sparkSession.range(0, n_counters // 8, 1, 1).selectExpr("id", "0L")
        )
        .groupBy("place")
        .agg(F.bit_or("levels").alias("levels"))
    )
    unpacked_sql = ", ".join(
        f"tinyint(shiftright(p.levels, {8 * i}) & 127)" for i in range(8)
    )
    sorted_sql = "sort_array(collect_list(struct(place, levels)))"
    return packed.selectExpr(
        f"flatten(transform({sorted_sql}, p -> array({unpacked_sql})))"
    ).scalar()


def _prefix_entries(lines: DataFrame, method: LineSimilarity) -> DataFrame:
    """Explode each line's rarest words with their ``position`` and the line's size and bitmaps."""
    # The table is referenced once in a simple projection, so it is inlined, not copied into each row.
    log_frequency = f"coalesce(rarity[w & {(1 << method.counter_bits) - 1}], 0Y)"
    ranks = (
        f"sort_array(transform(words, w -> shiftleft(bigint({log_frequency}), 32) + w))"
    )
    size = "size(words)"
    prefix_length = f"{size} - ({size} * {method.min_percent}L + 99) div 100 + {_min_prefix_overlap(size)}"
    parity = "aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, w))"
    upper_parity = (
        "aggregate(words, 0L, (bits, w) -> if(w < 0, bits ^ shiftleft(1L, w), bits))"
    )
    sketches = lines.withColumn(
        "rarity", _word_frequency_table(lines, method.counter_bits)
    ).selectExpr(
        "line.*",
        f"{size} AS size",
        f"{parity} AS parity",
        f"if({size} < {_LONG_LINE}, NULL, {upper_parity}) AS upper_parity",
        f"slice({ranks}, 1, int({prefix_length})) AS prefix",
    )
    # With an inner explode, Catalyst would add a filter that evaluates each prefix two more times.
    entries = sketches.select(
        "*", F.posexplode_outer("prefix").alias("position", "rank")
    )
    word_hash = F.expr("int(shiftright(shiftleft(rank, 32), 32))")
    return (
        entries.filter("position >= 0")
        .withColumn("word", word_hash)
        .drop("prefix", "rank")
    )


def _min_prefix_overlap(size: str) -> str:
    """Return SQL for the number of prefix words that must be shared with a line of this size."""
    return f"(1 + {size} div {_LONG_LINE})"


def _join_prefix_entries(
    a: DataFrame, b: DataFrame, method: LineSimilarity, line_condition: str, how: str
) -> DataFrame:
    """Join prefix entries with all filters applied. True matches pass on their first shared words."""
    threshold = method.min_percent
    min_overlap = method.overlap("a.size", "b.size")
    # The first parity check is implied by the other filters, but prunes most pairs at the lowest cost.
    join_condition = f"""
        a.word = b.word
        AND bit_count(a.parity ^ b.parity) <= a.size * {100 - threshold}L div {threshold}
        AND 100L * least(a.size, b.size) >= {threshold}L * greatest(a.size, b.size)
        AND least(a.size - a.position, b.size - b.position)
            + {_min_prefix_overlap("least(a.size, b.size)")} > {min_overlap}
        AND {_BITMAP_DISTANCE} <= a.size + b.size - 2 * ({min_overlap})
        AND {line_condition}"""
    return a.alias("a").join(b.alias("b"), F.expr(join_condition), how)


def _find_candidate_pairs(
    entries: DataFrame, other_entries: DataFrame, method: LineSimilarity
) -> DataFrame:
    """Pair each ``line`` with earlier lines that pass all filters; ``unlike`` is the bitmap distance."""
    min_overlap = f"{_min_prefix_overlap('least(a.size, b.size)')} AS needed"
    pairs = _join_prefix_entries(
        entries, other_entries, method, "a.line > b.line", "inner"
    )
    pairs = pairs.selectExpr(
        "a.line", "b.line AS other_line", f"{_BITMAP_DISTANCE} AS unlike", min_overlap
    )
    return (
        pairs.groupBy(*pairs.columns)
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, method: LineSimilarity
) -> DataFrame:
    """Return the later ``line`` of each pair whose full word sets meet the similarity threshold."""
    joined = pairs.join(line_texts, "line")
    joined = joined.join(line_texts.toDF("other_line", "other_wording"), "other_line")
    joined = joined.select(
        "line",
        _distinct_words("wording").alias("a"),
        _distinct_words("other_wording").alias("b"),
    )
    min_overlap = method.overlap("size(a)", "size(b)")
    return joined.filter(f"size(array_intersect(a, b)) >= {min_overlap}").select("line")

"""Find all word pairs at edit distance 1 by breadth-first traversal of a trie stored as an edge table.

A search state consists of a ``word``, the ``position`` consumed so far, a trie ``node`` and the number of ``edits``
used. Each level joins the frontier of states to the outgoing edges at that depth. A state that reaches the end of a
word with one edit is a match. Four optimisations reduce the frontier size and level count without missing any pair:

- One half of a word must match exactly. Words therefore traverse a forward and a backward trie, starting at their
  midpoint and skipping the levels with the highest fan-out (Mihov and Schulz, 2004).
- Each pair is found from one side only: by deleting from the longer word, or by substituting the smaller character.
- A suffix that is unique to one word is compressed into a single edge.
- Depths at which no node branches are skipped; edges span them.

A node has at most one edge per character, so fan-out per state stays low however many words share its prefix.
"""

from pyspark.sql import DataFrame

from earlywarn.functions.sql import (
    to_select_exprs,
    derive_columns,
    literal,
    to_agg_columns,
)
from earlywarn.operators.ranking import SLICE_ID, assign_range_slices
from earlywarn.operators.reshape import union_all
from earlywarn.sources.storage import materialize, create_scratch_folder, write_table

# A trie key is a direction marker, the word in that direction, and a terminator that never occurs in a word.
_FORWARD, _BACKWARD, _END = "'>'", "'<'", "' '"


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each distinct pair of ``word`` and ``other`` that differ by one inserted, deleted or substituted code point.

    ``words`` must be a materialized table of distinct words without spaces, each with a count ``n``. The result
    includes the counts of both words.
    """
    half_length = "length(word) DIV 2"
    forward = f"concat({_FORWARD}, word, {_END}), int(1 + {half_length})"
    backward = f"concat({_BACKWARD}, reverse(word), {_END}), int(1 + length(word) - {half_length})"
    trie_keys = _with_common_prefix_lengths(
        words.selectExpr("n", f"stack(2, {forward}, {backward}) AS (word, exact)")
    )
    # Safe to collect: each additional depth needs a longer word, so there are fewer than sqrt(2 * total characters).
    depths = sorted(
        {
            0,
            *(
                depth
                for (depth,) in trie_keys.select("with_previous").distinct().collect()
            ),
        }
    )
    edges = _partition_by_depth(_build_trie_edges(trie_keys, depths))
    initial_states = _partition_by_depth(_initial_states(trie_keys, depths))

    levels, frontier = [], []
    first_depth = initial_states.selectExpr("coalesce(min(depth), 0)").first()[0]
    for depth in depths[depths.index(first_depth) :]:
        states = union_all(
            [initial_states.filter(f"depth = {depth}").drop("depth"), *frontier]
        )
        levels.append(
            materialize(_advance(states, edges.filter(f"depth = {depth}")), "frontier")
        )
        frontier = [levels[-1].filter("other_n IS NULL").drop("other_n")]
    return _to_word_pairs(union_all(levels).filter("other_n IS NOT NULL"))


def _with_common_prefix_lengths(trie_keys: DataFrame) -> DataFrame:
    """Add each key's longest common prefix length with its sorted predecessor (``with_previous``) and any key (``with_any``)."""
    sliced = materialize(assign_range_slices(trie_keys, ["word"]), "spellings")
    slice_bounds = sliced.groupBy(SLICE_ID).agg(
        *to_agg_columns({"first": "min(word)", "last": "max(word)"})
    )
    adjacent_keys_expr = f"array(lag(last) OVER (ORDER BY {SLICE_ID}), lead(first) OVER (ORDER BY {SLICE_ID})) AS words"
    boundary_keys = slice_bounds.selectExpr(SLICE_ID, adjacent_keys_expr).selectExpr(
        SLICE_ID, "explode(array_compact(words)) AS word"
    )
    window = f"OVER (PARTITION BY {SLICE_ID} ORDER BY word)"
    with_neighbours = derive_columns(
        union_all([sliced, boundary_keys]),
        {"previous": f"lag(word) {window}", "next": f"lead(word) {window}"},
    )

    def prefix_length_expr(other: str) -> str:
        candidate_length = "shared + shiftleft(1, bit)"
        binary_search_step = f"(shared, bit) -> if(left(word, {candidate_length}) = left({other}, {candidate_length}), {candidate_length}, shared)"
        return (
            f"aggregate(sequence(int(log2(length(word))), 0), 0, {binary_search_step})"
        )

    prefix_lengths = {
        "with_previous": prefix_length_expr("previous"),
        "with_any": f"greatest(with_previous, {prefix_length_expr('next')})",
    }
    return materialize(
        with_neighbours.filter("exact IS NOT NULL").selectExpr(
            *trie_keys.columns, *to_select_exprs(prefix_lengths)
        ),
        "spellings",
    )


def _build_trie_edges(trie_keys: DataFrame, depths: list[int]) -> DataFrame:
    """Emit each edge once, from the first word that uses it. A word's final edge carries its count as ``other_n``."""
    first_level, last_level = (
        f"int(array_position({literal(depths)}, {depth_col}))"
        for depth_col in ("with_previous", "with_any")
    )
    return trie_keys.selectExpr(
        "*", f"explode(sequence({first_level}, {last_level})) AS level"
    ).selectExpr(
        f"element_at({literal(depths)}, level) AS depth",
        "left(word, depth) AS node",
        f"substr(if(depth = with_any, word, left(word, get({literal(depths)}, level))), depth + 1) AS label",
        "if(depth = with_any, n, NULL) AS other_n",
    )


def _initial_states(trie_keys: DataFrame, depths: list[int]) -> DataFrame:
    """Start each key at the deepest level within its exact-match half, skipping keys that share that half with no other."""
    depth_expr = (
        f"array_max(filter({literal(depths)}, level -> level <= exact)) AS depth"
    )
    state_exprs = (
        "word",
        "n",
        "depth AS position",
        "left(word, depth) AS node",
        "0 AS edits",
    )
    return trie_keys.filter("with_any >= exact").selectExpr(depth_expr, *state_exprs)


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every edge that matches exactly or with the one allowed edit.

    Uses a shuffle hash join so that adaptive query execution can split the skewed partitions of hot nodes.
    """
    segment, extended_segment = (
        f"substr(word, position + 1, length(label) + {extra})" for extra in (0, 1)
    )
    is_substitution = f"label > {segment} AND levenshtein(label, {segment}, 1) = 1"
    is_deletion = f"levenshtein(label, {extended_segment}, 1) = 1"
    joined = states.join(edges.hint("shuffle_hash"), "node").filter(
        f"edits = 0 OR label = {segment}"
    )
    skip_counts = f"""
        CASE
            WHEN label = {segment} THEN array(0)
            WHEN {is_substitution} THEN if({is_deletion}, array(0, 1), array(0))
            WHEN {is_deletion} THEN array(1)
        END"""
    next_states = joined.selectExpr(
        "*", f"explode({skip_counts}) AS skipped"
    ).selectExpr(
        "word",
        "n",
        "position + length(label) + skipped AS position",
        "concat(node, label) AS node",
        f"if(label = {segment}, edits, 1) AS edits",
        "other_n",
    )
    return next_states.filter(
        "if(other_n IS NULL, position < length(word), position = length(word) AND edits = 1)"
    )


def _to_word_pairs(terminal_states: DataFrame) -> DataFrame:
    """Decode terminal states into pairs, deduplicating across tries: the forward match is kept if the first halves agree."""

    def decode_key(key_col: str) -> str:
        unwrapped = f"substr({key_col}, 2, length({key_col}) - 2)"
        return (
            f"if(startswith({key_col}, {_FORWARD}), {unwrapped}, reverse({unwrapped}))"
        )

    direction = f"startswith(node, {_FORWARD}) AS forward"
    pairs = terminal_states.selectExpr(
        f"{decode_key('word')} AS word",
        "n",
        f"{decode_key('node')} AS other",
        "other_n",
        direction,
    )
    return pairs.filter(
        "forward = startswith(other, left(word, int(length(word) DIV 2)))"
    ).drop("forward")


def _partition_by_depth(df: DataFrame) -> DataFrame:
    """Write a scratch table partitioned by ``depth`` so that each level scans only its own partition."""
    return write_table(
        df.hint("rebalance", "depth"),
        f"{create_scratch_folder(df.sparkSession, 'trie')}/rows",
        "depth",
    )

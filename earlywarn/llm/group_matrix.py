"""Exact set-similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

1. Similar sets are grouped by a representative token. Groups have a bounded size, and the members of each
   group are compared with one another when it is built.
2. Each group's token union is stored. The inverted index of these unions is the matrix. Groups with the same
   representative token have similar unions, so several are indexed together as one target.
3. A set's overlap with a union is an upper bound on its overlap with any member. The matrix is probed with just
   enough of the set's rarest tokens to find every target that could meet the threshold. Only tokens are shuffled.
4. The probe tokens missing from a target bound each set's overlap with it. Only sets that can still meet the
   threshold are sent to the target as queries.
5. A task buffers the target's groups and streams the queries past them. A group's members are compared only with
   queries that overlap enough with that group's own union.

Hot tokens and targets are split into tiles, which bounds the task size in both joins.

Grouping affects only performance. A cluster of millions of near duplicates would fill many groups that are all
candidates for each other, so when only connectivity is needed, it is first linked within random groups. Each
resulting component becomes one matrix column, and a column is never searched for its own members.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlywarn.llm.components import connected_components, compute_star_edges
from earlywarn.llm.tiles import TILE_COLUMNS, JoinSide, add_tile_columns
from earlywarn.llm.token_groups import (
    GROUP_COLUMNS,
    EMPTY_EDGES,
    TokenGroup,
    SimilarityEdges,
)
from earlywarn.llm.workers import BATCH_BYTES, map_batches
from earlywarn.operators.skew import (
    broadcast_or_salted_join,
    prepare_build_side,
    salted_lookup_join,
)
from earlywarn.sources.storage import materialize

MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 250_000

# Approximate number of target groups a task buffers, and of query groups it matches against them.
TARGET_GROUPS = 16
QUERY_GROUPS = 128

# Tile size for the token join: the number of a token's probes, and of its matrix cells, joined in one task.
TOKEN_TILE = 512

# Number of a set's smallest tokens considered when choosing its representative token.
SKETCH_TOKENS = 9

_KEY_SCHEMA = "group bigint, column bigint, target bigint"
_EDGE_SCHEMA = "node array<bigint>, other array<bigint>, jaccard array<double>"
_EXPLODE_EDGES = "inline(arrays_zip(node, other, jaccard))"
_PAYLOAD_STRUCT = "struct(nodes, sizes, tokens, offsets, cells)"


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Self-join a materialized table of distinct sets: unique ``node``, ``size``, sorted ``tokens`` and ``sketch``.

    Unless ``every_link`` is set, only enough edges to preserve the connected components are returned, without
    ``jaccard`` values.
    """

    threshold: Fraction
    every_link: bool = False
    group_members: int = MAX_GROUP_MEMBERS

    def links(self, sets: DataFrame) -> DataFrame:
        """Return edges between ``node`` and ``other`` with their ``jaccard`` similarity."""
        representative_tokens = materialize(
            _select_representative_tokens(sets), "typical"
        )
        labelled = representative_tokens.selectExpr(
            "node", "size", "typical[0] AS label", "false AS connected"
        )
        skewed = representative_tokens.where(
            F.col("holders")
            > F.least(F.lit(self.group_members), MAX_GROUP_TOKENS / F.col("size"))
        )
        if self.every_link or skewed.isEmpty():
            return self._through_matrix(sets, labelled)

        multi_labelled = skewed.selectExpr(
            "node", "size", "explode(typical) AS label", "false AS connected"
        )
        component_edges = connected_components(
            self._groups(sets, multi_labelled).selectExpr(_EXPLODE_EDGES)
        )
        components = materialize(
            component_edges.union(component_edges.select("root", "root").distinct()),
            "families",
        )
        relabelled = broadcast_or_salted_join(labelled, components, "node").selectExpr(
            "node",
            "size",
            "coalesce(root, label) AS label",
            "root IS NOT NULL AS connected",
        )
        return self._through_matrix(sets, relabelled).union(
            component_edges.withColumn("jaccard", F.lit(None))
        )

    def _through_matrix(self, sets: DataFrame, labelled: DataFrame) -> DataFrame:
        groups = materialize(self._groups(sets, labelled), "groups")
        shared_tokens = materialize(_find_shared_tokens(groups), "shared")
        pruned_groups = materialize(
            self._outward_parts(groups, shared_tokens), "outward"
        )
        queries = materialize(
            self._qualifying_queries(
                pruned_groups, _find_matching_probes(pruned_groups, shared_tokens)
            ),
            "queries",
        )
        return groups.selectExpr(_EXPLODE_EDGES).union(
            self._opened(pruned_groups, queries).selectExpr(_EXPLODE_EDGES)
        )

    def _qualifying_queries(
        self, pruned_groups: DataFrame, probe_matches: DataFrame
    ) -> DataFrame:
        """For each group and target, return the members whose overlap bound meets the threshold, if any."""
        payloads = pruned_groups.selectExpr(
            "group",
            "column",
            f"{_PAYLOAD_STRUCT} AS content",
            "probes",
            "bigint(NULL) AS target",
        )
        combined = payloads.unionByName(probe_matches, allowMissingColumns=True)
        ordered = combined.repartition("group").sortWithinPartitions(
            "group", F.asc_nulls_first("target")
        )
        return _map_rows(ordered, self._select, f"{_KEY_SCHEMA}, {GROUP_COLUMNS}")

    def _opened(self, pruned_groups: DataFrame, queries: DataFrame) -> DataFrame:
        """Compare queries with the members of their targets and return the resulting edges."""
        columns = ["target", "group", "column", f"{_PAYLOAD_STRUCT} AS content"]
        buffered_side, streamed_side = add_tile_columns(
            "target",
            JoinSide(
                pruned_groups.selectExpr(*columns, "false AS is_query"),
                "group",
                TARGET_GROUPS,
            ),
            JoinSide(
                queries.selectExpr(*columns, "true AS is_query"), "group", QUERY_GROUPS
            ),
        )
        queried_targets = prepare_build_side(
            materialize(queries.select("target").distinct(), "targets")
        )
        partition_keys = ["target", *TILE_COLUMNS]
        combined = buffered_side.join(
            queried_targets, "target", "left_semi"
        ).unionByName(streamed_side)
        ordered = combined.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, "is_query"
        )
        return _map_rows(
            ordered.select(*partition_keys, "is_query", "column", "content"),
            self._search,
            _EDGE_SCHEMA,
        )

    def _groups(self, sets: DataFrame, labelled: DataFrame) -> DataFrame:
        """Return one row per group with its internal edges. Labels too large for one group are split by hash."""
        num_parts = F.ceil(
            F.greatest(
                F.count("*") / self.group_members, F.sum("size") / MAX_GROUP_TOKENS
            )
        )
        oversized_labels = materialize(
            labelled.groupBy("label").agg(num_parts.alias("parts")).where("parts > 1"),
            "labels",
        )
        assignments = broadcast_or_salted_join(
            labelled, oversized_labels, "label"
        ).selectExpr(
            "node",
            "label",
            "connected",
            "pmod(xxhash64(node, label), coalesce(parts, 1)) AS part",
        )
        partition_keys = ["label", "connected", "part"]
        members = sets.select("node", "tokens").join(
            prepare_build_side(materialize(assignments, "places")), "node"
        )
        target_expr = f"xxhash64(label, connected, if(connected, 0, part div {TARGET_GROUPS})) AS target"
        ordered = members.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, "node"
        )
        schema = f"{_KEY_SCHEMA}, {GROUP_COLUMNS}, {_EDGE_SCHEMA}"
        return _map_rows(
            ordered.selectExpr(*partition_keys, target_expr, "node", "tokens"),
            self._form,
            schema,
        )

    def _outward_parts(self, groups: DataFrame, shared_tokens: DataFrame) -> DataFrame:
        """Prune each group to the tokens it shares with other matrix columns, and add its ``probes``."""
        cells = salted_lookup_join(
            groups.selectExpr("explode(tokens) AS token", "group"),
            shared_tokens,
            "token",
        )
        per_group = cells.where("holders IS NOT NULL").groupBy("group")
        token_lists = per_group.agg(
            F.expr("sort_array(collect_list(struct(token, holders))) AS shared")
        )
        joined = groups.join(token_lists.hint("shuffle_hash"), "group").selectExpr(
            "struct(group, column, target)",
            _PAYLOAD_STRUCT,
            "shared.token",
            "shared.holders",
        )
        return _map_rows(
            joined,
            self._reduce,
            f"{_KEY_SCHEMA}, {GROUP_COLUMNS}, probes array<bigint>",
        )

    def _form(self, rows: Iterable[tuple]) -> Iterator[dict]:
        python_rows = (
            (*(value.as_py() for value in row[:-1]), row[-1].values.to_numpy())
            for row in rows
        )
        for (label, connected, _, target), members in groupby(
            python_rows, itemgetter(0, 1, 2, 3)
        ):
            *_, nodes, sets = zip(*members)
            group = TokenGroup.of(nodes, sets)
            edges = EMPTY_EDGES if connected else group.inner_links(self.threshold)
            keys = {
                "group": nodes[0],
                "column": label if connected else nodes[0],
                "target": target,
            }
            yield keys | vars(group) | self._reported(edges)

    def _reduce(self, rows: Iterable[tuple]) -> Iterator[dict]:
        for keys, payload, shared_tokens, group_counts in rows:
            shared_tokens = shared_tokens.values.to_numpy()
            group_counts = group_counts.values.to_numpy()
            group = TokenGroup.from_record(payload).outward(
                shared_tokens, self.threshold
            )
            if len(group.nodes):
                probes = group.probes(
                    group_counts[np.searchsorted(shared_tokens, group.tokens)],
                    self.threshold,
                )
                yield keys.as_py() | {"probes": probes} | vars(group)

    def _select(self, rows: Iterable[tuple]) -> Iterator[dict]:
        """Yield the qualifying queries per target. Each group's payload row must precede its probe matches."""
        for group_id, group_rows in groupby(rows, lambda row: row[0].as_py()):
            _, column, payload, probes, _ = next(group_rows)
            group = TokenGroup.from_record(payload)
            probes = probes.values.to_numpy()
            for *_, matched_probes, target in group_rows:
                missing_probes = np.setdiff1d(
                    probes, matched_probes.values.to_numpy(), assume_unique=True
                )
                queries = group.qualifying(missing_probes, self.threshold)
                if len(queries.nodes):
                    yield {
                        "group": group_id,
                        "column": column.as_py(),
                        "target": target.as_py(),
                    } | vars(queries)

    def _search(self, rows: Iterable[tuple]) -> Iterator[dict]:
        """Match each tile's queries against its target groups. The target groups must precede the queries."""
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            buffered_groups = []
            for *_, is_query, column, payload in tile:
                group = TokenGroup.from_record(payload)
                if is_query.as_py():
                    matches = (
                        group.search(other, self.threshold)
                        for other_column, other in buffered_groups
                        if other_column != column
                    )
                    yield from (
                        self._reported(edges) for edges in matches if len(edges.node)
                    )
                else:
                    buffered_groups.append((column, group))

    def _reported(self, edges: SimilarityEdges) -> dict:
        return (
            edges
            if self.every_link
            else SimilarityEdges(
                *compute_star_edges(edges.node, edges.other), EMPTY_EDGES.jaccard
            )
        )._asdict()


def _find_shared_tokens(groups: DataFrame) -> DataFrame:
    """Return the tokens that occur in more than one matrix column, with their group counts as ``holders``."""
    matrix = groups.selectExpr("explode(tokens) AS token", "column")
    token_stats = matrix.groupBy("token").agg(
        F.expr("min(column) < max(column) AS shared"), F.count("*").alias("holders")
    )
    return token_stats.where("shared").drop("shared")


def _find_matching_probes(
    pruned_groups: DataFrame, shared_tokens: DataFrame
) -> DataFrame:
    """For each ``group`` and ``target``, return the group's ``probes`` found in another column of the target, if any."""
    cells = pruned_groups.selectExpr(
        "explode(tokens) AS token", "target", "column"
    ).groupBy("token", "target")
    matrix = cells.agg(
        F.expr("if(min(column) = max(column), min(column), NULL) AS only_column")
    )
    probes, matrix = add_tile_columns(
        "token",
        JoinSide(
            pruned_groups.selectExpr("explode(probes) AS token", "group", "column"),
            "group",
            TOKEN_TILE,
        ),
        JoinSide(
            matrix,
            "target",
            TOKEN_TILE,
            counts=shared_tokens.where(F.col("holders") > TOKEN_TILE),
        ),
    )
    matches = probes.join(matrix.hint("merge"), ["token", *TILE_COLUMNS]).where(
        "NOT only_column <=> column"
    )
    return matches.groupBy("group", "target").agg(
        F.collect_list("token").alias("probes")
    )


def _select_representative_tokens(sets: DataFrame) -> DataFrame:
    """Return each set's median sketch-token frequency (``holders``) and its two smallest tokens of similar frequency.

    Using the median stops a set's unique edits, or boilerplate shared with unrelated sets, from deciding its group.
    """
    sketch_tokens = sets.selectExpr("node", "size", "explode(sketch) AS token")
    counts = (
        sketch_tokens.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    with_counts = broadcast_or_salted_join(
        sketch_tokens, materialize(counts, "sketches"), "token"
    ).fillna(1, "holders")
    ranked = with_counts.groupBy("node", "size").agg(
        F.expr("sort_array(collect_list(struct(holders, token))) AS ranked")
    )
    near_median_expr = "filter(ranked, one -> 2 * one.holders > holders AND one.holders <= 2 * holders)"
    return ranked.withColumn(
        "holders", F.expr("ranked[int(size(ranked) / 2)].holders")
    ).selectExpr(
        "node",
        "size",
        "holders",
        f"slice(sort_array({near_median_expr}.token), 1, 2) AS typical",
    )


def _map_rows(
    rows: DataFrame, func: Callable[[Iterable[tuple]], Iterator[dict]], schema: str
) -> DataFrame:
    """Map rows (tuples of Arrow scalars) to records of NumPy arrays with ``func``, without copying the input arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in func(
            chain.from_iterable(zip(*batch.columns) for batch in batches)
        ):
            buffer.append(record)
            buffered_bytes += sum(
                getattr(value, "nbytes", 0) + 100 for value in record.values()
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(rows, process_batches, schema)

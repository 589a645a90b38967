"""Build a Merkle manifest for a dataset: one root digest, plus an inclusion proof (witness) for each row.

Each shard's leaves form a tree, and the shard roots (subroots) form a top-level tree. Every tree is split into aligned
blocks, each hashed by one task with a ``TreeAppender``. The block roots become the next tier's input, recursively,
until one root remains. A top-down pass then extends each block's witnesses with the witness of the block's root.

Only digests are shuffled, and no task holds more than one block in memory, regardless of shard size or count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlywarn.llm.documents import doc_id
from earlywarn.llm.witnesses import WITNESS_TYPE, TreeAppender
from earlywarn.llm.workers import prepare_workers
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.skew import salted_lookup_join
from earlywarn.sources.storage import materialize

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

LEAVES_PER_BLOCK = 1024

# ``position`` is the node's index within its tier of ``tree``; ``size`` is the number of nodes in that tier.
_NODE_SCHEMA = "tree string, position bigint, size bigint, digest string"


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = HASHED_FIELDS,
    shard_by: str = "lang",
    arity: int = 2,
    block_leaves: int = LEAVES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``shard``, ``position`` in the shard, ``leaf``, ``subroot``, ``root`` and ``witness``.

    Leaves are sorted by ID within each shard. Consecutive groups of ``arity`` nodes are hashed until one node remains;
    a partial final group is hashed too, even if it has only one node. Subroots are sorted bytewise by shard name and
    combined into the root in the same way.

    Null shards and IDs sort first. Ties on ID are broken by leaf digest, and each duplicate row gets its own leaf.
    Empty input produces an empty manifest. Text is only hashed, regardless of length, and other columns are ignored.
    """
    if not 2 <= arity <= block_leaves:
        raise ValueError(
            f"the arity must be from 2 to the {block_leaves} leaves of a block"
        )
    prepare_workers(documents.sparkSession)
    blocks = _SubtreeBlocks(arity, _tree_height(block_leaves + 1, arity) - 1)

    def build_shard_proofs(subroots: DataFrame) -> DataFrame:
        shards = _assign_positions(
            subroots.selectExpr("'' AS tree", "tree AS shard", "digest"), ["shard"]
        )
        proofs = blocks.witnessed(shards, _to_root_entries)
        return proofs.selectExpr(
            "shard AS tree", "0L AS position", "digest AS subroot", "root", "witness"
        )

    tree_key = F.coalesce(
        F.concat(F.lit("="), _cast_to_string(shard_by)), F.lit("")
    ).alias("tree")
    leaves = materialize(
        documents.select(tree_key, doc_id(), leaf_digest(fields).alias("digest")),
        "leaves",
    )
    return blocks.witnessed(
        _assign_positions(leaves, ["doc_id", "digest"]), build_shard_proofs
    ).selectExpr(
        "doc_id",
        "if(tree = '', NULL, substr(tree, 2)) AS shard",
        "position",
        "digest AS leaf",
        "subroot",
        "root",
        "witness",
    )


def verify_documents(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = HASHED_FIELDS
) -> DataFrame:
    """Verify rows against a stored manifest built with the same ``fields``.

    Returns each row's manifest entry, the ``folded_root`` recomputed from its current content and that entry's
    witness, and ``verified``, which is true if that equals the stored root. Rows are matched by content hash, falling
    back to the smallest leaf digest with the same ID. Unmatched rows get a null entry and fail verification. Duplicate
    rows get the same result, empty input returns no rows, text is only hashed, and other columns are ignored.
    """
    digests = materialize(
        documents.select(doc_id(), leaf_digest(fields).alias("claimed")), "claims"
    )
    by_content = manifest.selectExpr("leaf AS claimed", "true AS is_listed").distinct()
    by_id = manifest.groupBy("doc_id").agg(F.min("leaf").alias("leaf_of_id"))
    joined = salted_lookup_join(
        materialize(salted_lookup_join(digests, by_content, "claimed"), "claims"),
        by_id,
        "doc_id",
    )
    resolved = materialize(
        joined.selectExpr(
            "doc_id", "claimed", "if(is_listed, claimed, leaf_of_id) AS leaf"
        ),
        "claims",
    )

    entries = get_latest_rows(
        manifest.drop("doc_id"),
        ["leaf"],
        RecencyWindow(rows=1, time="position", ties=("shard",)),
    )
    folded = salted_lookup_join(resolved, entries, "leaf").withColumn(
        "folded_root", fold(F.col("claimed"), F.col("witness"))
    )
    return folded.selectExpr(
        *manifest.columns, "folded_root", "(folded_root = root) IS TRUE AS verified"
    )


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = map(_cast_to_string, fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
        )
        for v in values
    )
    return F.sha2(F.concat(*encoded), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def merkle_proof_digest(witness: Column) -> Column:
    """Hash all sibling digests in a witness, ordered from leaf to root and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(witness, lambda step: F.concat(step["before"], step["after"])),
            "",
        ),
        256,
    )


@dataclass(frozen=True)
class _SubtreeBlocks:
    """Builds Merkle trees in aligned blocks of ``arity ** levels`` nodes."""

    arity: int
    levels: int

    @property
    def width(self) -> int:
        return self.arity**self.levels

    def witnessed(
        self, nodes: DataFrame, build_root_proofs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add each node's ``witness``.

        ``build_root_proofs`` supplies the witnesses of the tree roots, plus any columns to propagate to descendants.
        """
        blocks = nodes.withColumn(
            "block", F.expr(f"position DIV {self.width}")
        ).groupBy("tree", "block")
        roots = materialize(
            blocks.applyInArrow(lambda block: self._root(block), _NODE_SCHEMA), "roots"
        )
        parents = (
            build_root_proofs(roots)
            if roots.filter("size > 1").isEmpty()
            else self.witnessed(roots, build_root_proofs)
        )
        inherited_schema = parents.drop(*roots.columns).schema
        return blocks.cogroup(parents.groupBy("tree", "position")).applyInArrow(
            lambda block, parent: self._extended(
                block, parent.select(inherited_schema.names)
            ),
            StructType([*nodes.schema, *inherited_schema]),
        )

    def _root(self, block: pa.Table) -> pa.Table:
        (first_row,) = block.slice(0, 1).to_pylist()
        root = {
            "tree": first_row["tree"],
            "position": first_row["block"],
            "size": -(-first_row["size"] // self.width),
        }
        return pa.Table.from_pylist(
            [root | {"digest": self._appended(block.sort_by("position")).seal()}]
        )

    def _extended(self, block: pa.Table, parent: pa.Table) -> pa.Table:
        """Extend a block's witnesses with its parent's witness, and copy the parent's other columns to each row.

        Recomputing the block's subtree is cheaper than storing and shuffling its partial witnesses.
        """
        block = block.drop_columns("block").sort_by("position")
        appender = self._appended(block)
        appender.seal()
        for name, (value,) in zip(parent.column_names, parent.columns):
            column = (
                appender.witnesses(value.values)
                if name == "witness"
                else pa.repeat(value, len(block))
            )
            block = block.append_column(name, column)
        return block

    def _appended(self, block: pa.Table) -> TreeAppender:
        """Load a block's digests into a ``TreeAppender``.

        In a multi-block tree, even a partial block uses the full height, so all block roots are at the same level.
        """
        appender = TreeAppender(
            self.arity,
            min(self.levels, _tree_height(block["size"][0].as_py(), self.arity)),
        )
        for digest in block["digest"].to_pylist():
            appender.append(digest)
        return appender


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    ranked = with_running_totals(nodes, ["tree"], order_by, {"rank": "1"})
    return materialize(
        ranked.selectExpr(
            *nodes.columns, "rank - 1 AS position", "rank_overall AS size"
        ),
        "nodes",
    )


def _to_root_entries(roots: DataFrame) -> DataFrame:
    return roots.selectExpr(
        "tree",
        "position",
        "digest AS root",
        f"CAST(array() AS {WITNESS_TYPE}) AS witness",
    )


def _tree_height(num_leaves: int, arity: int) -> int:
    return next(height for height in range(64) if arity**height >= num_leaves)


def _cast_to_string(name: str) -> Column:
    return F.col(f"`{name}`").cast("string")

from collections import Counter
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F

from earlywarn.llm.__main__ import main
from earlywarn.llm.manifest import (
    HASHED_FIELDS,
    build_manifest,
    fold,
    verify_documents,
    merkle_proof_digest,
)
from earlywarn.sources.storage import materialize
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows, stored

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level and return its root and each leaf's proof (sibling hashes)."""
    nodes = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes = [digest(*group) for group in sibling_groups]
        leaves_per_node = leaves_per_node * arity
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return the expected (id, shard, position, leaf hash, shard root, root, Merkle proof) for each row."""
    shard_names = sorted(
        {row[2] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    shards = [[row for row in sorted_rows if row[2] == name] for name in shard_names]
    trees = [
        build_reference_merkle_tree(list(map(leaf_of, shard)), arity)
        for shard in shards
    ]
    root, shard_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (
            row[0],
            row[2],
            position,
            leaf_of(row),
            subroot,
            root,
            tuple(leaf_proofs[position] + shard_proof),
        )
        for shard, (subroot, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for position, row in enumerate(shard)
    ]


def collect_manifest_entries(manifest_df) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.witness))) for row in manifest_df.collect()
    )


def make_mixed_shard_rows() -> list[tuple]:
    """Return edge-case rows plus shards with tricky-to-sort names and varied sizes (1, block, block + 1, skewed)."""
    sizes = {"": 1, "=": 2, "Z": 4, "a": 5, "￿": 9, "🙂": 16, "en": 65}
    rows = [
        (100 * n - size, "web", name, n, f"text {n}")
        for name, size in sizes.items()
        for n in range(size)
    ]
    return rows + [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.mark.parametrize(("arity", "block_leaves"), [(2, 4), (3, 10)])
def test_blockwise_manifest_matches_reference_merkle_tree(
    spark, many_slices, arity, block_leaves
):
    manifest_df = build_manifest(
        documents(spark, make_mixed_shard_rows(), SCHEMA),
        arity=arity,
        block_leaves=block_leaves,
    )
    assert collect_manifest_entries(manifest_df) == Counter(
        build_reference_manifest(make_mixed_shard_rows(), arity)
    )
    assert manifest_df.filter(
        fold(F.col("leaf"), F.col("witness")) != F.col("root")
    ).isEmpty()


def test_build_manifest_handles_single_row_and_empty_input(spark):
    row = (1, "web", "en", 1, "a")
    single_row_df = build_manifest(documents(spark, [row], SCHEMA)).select(
        "leaf", "root", merkle_proof_digest(F.col("witness"))
    )
    assert single_row_df.collect() == [
        (digest("1:13:web2:en1:11:a"), leaf_of(row), digest())
    ]
    empty_manifest_df = materialize(
        build_manifest(documents(spark, [], SCHEMA)), "test"
    )
    assert empty_manifest_df.isEmpty()
    assert collect_multiset(
        verify_documents(documents(spark, [row], SCHEMA), empty_manifest_df),
        "root",
        "verified",
    ) == {(None, False): 1}


def test_only_modified_and_unlisted_rows_fail_verification(spark):
    rows = make_mixed_shard_rows()
    manifest_df = materialize(build_manifest(documents(spark, rows, SCHEMA)), "test")
    # Simulate tampering: modified text, a null replaced with an empty string, and a row not in the manifest.
    tampered_rows = [
        (*rows[5][:4], "another text"),
        (9_000, None, None, None, ""),
        (123_456, "web", "en", 1, "a"),
    ]
    results = verify_documents(
        documents(spark, rows[3:] + tampered_rows, SCHEMA), manifest_df
    ).collect()
    assert Counter(row.leaf for row in results if row.verified) == Counter(
        map(leaf_of, rows[3:])
    )
    failed = {row.doc_id: row for row in results if not row.verified}
    assert failed.keys() == {row[0] for row in tampered_rows}
    assert failed[rows[5][0]].leaf == leaf_of(rows[5]) and failed[
        9_000
    ].folded_root not in (None, failed[9_000].root)
    assert failed[123_456].folded_root is None
    assert verify_documents(documents(spark, [], SCHEMA), manifest_df).isEmpty()


def test_persisted_manifest_verifies_source_table(spark, data_folder, tmp_path):
    main(["dataset_manifest", data_folder, f"{tmp_path}/manifest"])
    main(["manifest_audit", data_folder, f"{tmp_path}/audit", f"{tmp_path}/manifest"])
    rows = stored(data_folder, "documents", *HASHED_FIELDS)
    assert collect_manifest_entries(
        spark.read.parquet(f"{tmp_path}/manifest/result")
    ) == Counter(build_reference_manifest(rows))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/audit/result"), "verified"
    ) == {(True,): len(rows)}

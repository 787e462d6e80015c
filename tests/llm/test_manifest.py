from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from flowtally.llm.manifest import (
    MerkleAccumulator,
    build_manifest,
    root_from_witness,
    verify_rows,
    witness_digest,
)
from flowtally.sources.scratch import scratch_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def compute_merkle_proofs(nodes):
    """Return the Merkle root and the sibling hashes that prove each node's inclusion."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            proof += nodes[position ^ 1 : (position ^ 1) + 1]
        nodes = [digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
        positions = [position // 2 for position in positions]
    return nodes[0], proofs


def brute_force_manifest(rows):
    """Yield each row's ID, leaf hash, subroot, root and Merkle proof digest."""
    rows_by_lang = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        compute_merkle_proofs(list(map(leaf_of, rows_by_lang[lang]))) for lang in langs
    ]
    root, subroot_proofs = compute_merkle_proofs([subroot for subroot, _ in subtrees])
    for lang, (subroot, leaf_proofs), subroot_proof in zip(
        langs, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(rows_by_lang[lang], leaf_proofs):
            yield row[0], leaf_of(row), subroot, root, digest(
                *leaf_proof, *subroot_proof
            )


def documents(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))


def make_edge_case_rows():
    rng = Random(33)
    lang_counts = {"en": 70, "de": 16, "fr": 17, None: 5, "": 1, "😀": 4, "￿": 2}
    rows = [
        (
            rng.randrange(-50, 900),
            rng.choice(["a", None]),
            lang,
            rng.choice([7, None]),
            text,
        )
        for lang, count in lang_counts.items()
        for text in rng.choices(EDGE_CASE_TEXTS, k=count)
    ]
    long_text_row = (1, "a", "en", 0, "é" * 10**6)
    return [*rows, *rows[:3], (None,) * 5, (None, "a", None, 1, "x"), long_text_row]


@pytest.mark.parametrize("size", [*range(1, 20), 63, 64, 65])
def test_incremental_witnesses_match_full_merkle_tree(size):
    leaves = [digest(str(n)) for n in range(size)]
    witnesses = [[] for _ in range(size)]
    accumulator = MerkleAccumulator()
    for count, (leaf, witness) in enumerate(zip(leaves, witnesses), 1):
        accumulator.append(leaf, witness)
        assert len(witnesses[0]) == count.bit_length() - 1
    root = accumulator.close()
    proofs = [list(filter(None, map("".join, witness))) for witness in witnesses]
    assert (root, proofs) == compute_merkle_proofs(leaves)


@pytest.mark.parametrize(
    "rows, block_height",
    [
        (make_edge_case_rows(), 2),
        (make_edge_case_rows(), 12),
        (make_edge_case_rows()[:1], 12),
    ],
    ids=["many tiers", "one block", "lone leaf"],
)
@pytest.mark.usefixtures("large_cluster_plans")
def test_manifest_matches_brute_force(spark, rows, block_height):
    manifest_df = build_manifest(
        documents(spark, rows), block_height=block_height, carry=["rank"]
    )
    root_matches = root_from_witness("leaf", "witness") == col("root")
    proof_digest = witness_digest("witness")
    assert_rows_equal(
        manifest_df.select(
            "doc_id", "leaf", "subroot", "root", proof_digest, root_matches, "rank"
        ),
        [(*row, True, "extra") for row in brute_force_manifest(rows)],
    )


def test_only_unchanged_rows_verify_against_forged_manifest(spark):
    rows = [(doc_id, "a", "en", 4, "text") for doc_id in range(5)]
    manifest_df = scratch_table(build_manifest(documents(spark, rows)))
    tampered_row = (0, "a", "en", 4, "test")
    forged_df = manifest_df.replace(leaf_of(rows[0]), leaf_of(tampered_row), "leaf")
    input_df = documents(
        spark, [tampered_row, rows[1], rows[1], (9, None, None, None, None)]
    )
    result_df = verify_rows(input_df, forged_df, manifest_df.first().root, "verdict")
    assert result_df.columns == input_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "verdict"),
        [(0, False), (1, True), (1, True), (9, False)],
    )


def test_empty_input_produces_empty_manifest(spark):
    assert_rows_equal(build_manifest(documents(spark, [])), [])

"""Build a Merkle manifest of a dataset: one root hash, and a witness (inclusion proof) per row.

Rows are hashed into leaves. The leaves of each group, ordered by id, form a binary tree, and the
groups' subroots form another. A node is the SHA-256 of its children's hexadecimal digests, and the
last node of a level may have a single child.

Witnesses are built incrementally. Leaves are appended to an accumulator whose pending subtrees
track the partial witnesses of their leaves, and each completed sibling adds a step to them. Tasks
do this for aligned blocks of leaves, and the block roots are then appended in the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from flowtally.functions.columns import named
from flowtally.llm.tasks import ship_package, temp_column_name
from flowtally.operators.joins import join_skewed
from flowtally.operators.ordering import with_running_aggregate
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The (left, right) sibling digests of a node on the path to the root; "" for a missing sibling.
ProofStep = tuple[str, str]

_WITNESS_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"
_ARROW_WITNESS = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))


def _digest(child_digests: str) -> str:
    return sha256(child_digests.encode()).hexdigest()


@dataclass(frozen=True)
class _Subtree:
    height: int
    digest: str
    witnesses: list[list[ProofStep]]

    def extend_witnesses(self, step: ProofStep) -> None:
        for witness in self.witnesses:
            witness.append(step)


class MerkleAccumulator:
    """Builds a Merkle tree incrementally, keeping at most one unpaired subtree per height."""

    def __init__(self):
        self._open: list[_Subtree] = []

    def append(self, leaf: str, witness: list[ProofStep] | None = None) -> None:
        """Append a leaf. If given, `witness` is extended in place as its proof steps are computed."""
        self._push(_Subtree(0, leaf, [] if witness is None else [witness]))

    def close(self, min_height: int = 0) -> str:
        """Complete all witnesses and return the root, extending the tree to at least `min_height`."""
        while len(self._open) > 1 or self._open[0].height < min_height:
            unpaired = self._open.pop()
            unpaired.extend_witnesses(("", ""))
            self._push(
                _Subtree(
                    unpaired.height + 1, _digest(unpaired.digest), unpaired.witnesses
                )
            )
        return self._open[0].digest

    def _push(self, right: _Subtree) -> None:
        while self._open and self._open[-1].height == right.height:
            left = self._open.pop()
            left.extend_witnesses(("", right.digest))
            right.extend_witnesses((left.digest, ""))
            parent = _digest(left.digest + right.digest)
            right = _Subtree(right.height + 1, parent, left.witnesses + right.witnesses)
        self._open.append(right)


def leaf_digest(*fields: str | Column) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def root_from_witness(leaf: str | Column, witness: str | Column) -> Column:
    """Recompute the root from a leaf and its witness. A valid leaf yields the manifest's root."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


def witness_digest(witness: str | Column) -> Column:
    """Return the SHA-256 of a witness's sibling digests, in leaf-to-root order."""
    siblings = transform(witness, lambda step: concat(step.before, step.after))
    return sha2(array_join(siblings, ""), 256)


def _compute_block_root(
    nodes: pa.Table, block_height: int, witnesses: Sequence[list[ProofStep] | None]
) -> str:
    """Compute the root of a sorted block, extending `witnesses` in place.

    Only the first block can hold an entire tree, so only its root may be below `block_height`.
    """
    accumulator = MerkleAccumulator()
    for node, witness in zip(nodes["node"].to_pylist(), witnesses):
        accumulator.append(node, witness)
    return accumulator.close(block_height if nodes["block"][0].as_py() else 0)


def _with_witnesses(
    nodes: DataFrame,
    last_position: int,
    block_height: int,
    finalize_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `witness`, `subroot` and `root` to materialized rows with `tree`, `position` and `node`.

    `finalize_roots` adds the same columns to the tree roots. Block roots are computed bottom-up and
    witnesses top-down, so leaf witnesses are never materialized or shuffled.
    """

    def compute_root_row(block: pa.Table) -> pa.Table:
        root = _compute_block_root(
            block.sort_by("position"), block_height, [None] * len(block)
        )
        return pa.table(
            {"tree": block["tree"][:1], "position": block["block"][:1], "node": [root]}
        )

    def add_block_witnesses(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, witnesses = block.sort_by("position"), [[] for _ in range(len(block))]
        _compute_block_root(block, block_height, witnesses)
        parent_steps = [
            (step["before"], step["after"]) for step in parent["witness"][0].as_py()
        ]
        full_witnesses = pa.array(
            [witness + parent_steps for witness in witnesses], _ARROW_WITNESS
        )
        block = block.drop_columns("block").append_column("witness", full_witnesses)
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.repeat(parent[name][0], len(block)))
        return block

    blocks = nodes.withColumn("block", shiftright("position", block_height))
    roots = scratch_table(
        blocks.select("tree", "block", "position", "node")
        .groupBy("tree", "block")
        .applyInArrow(compute_root_row, nodes.select("tree", "position", "node").schema)
    )
    last_block = last_position >> block_height
    parents = (
        _with_witnesses(roots, last_block, block_height, finalize_roots)
        if last_block
        else finalize_roots(roots)
    )
    proof_schema = parents.select("witness", "subroot", "root").schema.toNullable()
    return (
        blocks.groupBy("tree", "block")
        .cogroup(parents.groupBy("tree", "position"))
        .applyInArrow(add_block_witnesses, StructType([*nodes.schema, *proof_schema]))
    )


def _trees(
    nodes: DataFrame,
    order: list[str],
    block_height: int,
    finalize_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each materialized node a `position` in its tree, then apply `_with_witnesses`."""
    numbered = with_running_aggregate(
        nodes, "position", "sum", "1", order=order, within=["tree"]
    )
    indexed, metrics = scratch_table_with_metrics(
        numbered.withColumn("position", col("position") - 1), last="max(position)"
    )
    return _with_witnesses(indexed, metrics["last"] or 0, block_height, finalize_roots)


def build_manifest(
    documents: DataFrame,
    *,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    carry: Sequence[str | Column] = (),
    block_height: int = 12,
) -> DataFrame:
    """Return each row's `doc_id`, `position` in its group, `leaf`, `witness`, `subroot` and `root`.

    A leaf is the `leaf_digest` of the full values of `fields`. Columns or expressions in `carry`
    are appended to the result, and all others are ignored. Null ids and the null group sort first,
    ties on id are broken by leaf, and duplicate rows each get a position. A group's only leaf is
    also its subroot, and a single subroot is also the root. Empty input has no root and returns
    no rows.

    A task holds one block of 2 ** `block_height` rows at a time, regardless of group size.
    """
    if block_height < 1:
        raise ValueError("block_height must be at least 1")
    ship_package(documents.sparkSession)

    def finalize_root(root_node: DataFrame) -> DataFrame:
        empty_witness = f"CAST(array() AS {_WITNESS_SCHEMA}) AS witness"
        return root_node.selectExpr(
            "*", empty_witness, "node AS subroot", "node AS root"
        )

    def combine_subroots(group_roots: DataFrame) -> DataFrame:
        subroots = group_roots.selectExpr("0 AS tree", "tree AS name", "node")
        return _trees(
            scratch_table(subroots), ["name"], block_height, finalize_root
        ).selectExpr(
            "name AS tree", "0L AS position", "witness", "node AS subroot", "root"
        )

    leaf_cols = named(
        tree=col(group), node=leaf_digest(*fields), row=struct("doc_id", *carry)
    )
    leaves = scratch_table(documents.select(*leaf_cols))
    passthrough_cols = [
        col("row")[name].alias(name) for name in leaves.select("row.*").columns[1:]
    ]
    return _trees(
        leaves, ["row.doc_id", "node"], block_height, combine_subroots
    ).select(
        "row.doc_id",
        "position",
        *named(leaf="node"),
        "witness",
        "subroot",
        "root",
        *passthrough_cols,
    )


def verify_rows(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    output: str = "verified",
    *,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Flag whether a stored manifest proves that each row's current content is included in `root`.

    Only the root needs to be trusted. Any column named `output` is replaced.
    """
    join_key = temp_column_name(documents)
    valid_leaves = manifest.where(root_from_witness("leaf", "witness") == root)
    valid_leaves = scratch_table(
        valid_leaves.selectExpr(
            f"leaf AS {join_key}", f"true AS {join_key}_found"
        ).distinct()
    )
    return (
        join_skewed(
            documents.withColumn(join_key, leaf_digest(*fields)), valid_leaves, join_key
        )
        .withColumn(output, col(f"{join_key}_found").isNotNull())
        .drop(join_key, f"{join_key}_found")
    )

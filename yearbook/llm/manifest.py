"""Merkle manifests for datasets: a single root digest and an inclusion proof for every row.

Each group of rows, such as a language, has its own tree, whose root is called a *subroot*. The subroots are the leaves
of the top-level tree. A node's digest is the SHA-256 of its children's concatenated hex digests.

A leaf's rank, written in base `fan_out`, encodes its path from the root. Within a *block* of a few thousand leaves,
nodes are aggregated one digit at a time, and each parent stores its children as nested structs. Block roots are
aggregated the same way. Proofs are built by unnesting the blocks, so no joins are needed, texts are read once and
never shuffled, and no task holds more than one block of a group at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.sql_text import quote
from yearbook.operators.ordering import number_rows_in_groups
from yearbook.operators.skew import salted_join
from yearbook.storage.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
BLOCK_LEVELS = 4

_PROOF_TYPE = "array<struct<position: int, siblings: array<string>>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return a row's digest. Each field is serialized as `<byte length>:<text>`, or `-` if null."""

    def serialize_field(field: Column | str) -> Column:
        text = (F.col(quote(field)) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(serialize_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    note: Column | None = None,
    fan_out: int = FAN_OUT,
    block_levels: int = BLOCK_LEVELS,
    id_col: str = "doc_id",
    group_col: str = "lang",
) -> DataFrame:
    """Return the id, `leaf`, `subroot`, `root` and `proof` of each input row, plus `note` if provided.

    Leaves are sorted by id within each group, and subroots by group, ascending with nulls first. At each level, up
    to `fan_out` consecutive nodes are combined into a parent until one node remains. A proof lists each node's
    `position` under its parent and its `siblings`, from leaf to root. `block_levels` affects only the execution plan.

    Null is a valid group and a valid id. Rows with the same id are ordered by leaf digest, and each duplicate row
    gets its own leaf. Empty text is distinct from null, and long text is hashed in full. Columns outside `fields`
    are ignored regardless of their names, and empty input produces empty output.
    """
    if fan_out < 2 or block_levels < 1:
        raise ValueError(
            "A node needs room for two children, and a block at least one level."
        )
    extra_cols = [] if note is None else [note.alias("note")]
    key_cols = [F.col(quote(group_col)).alias("tree"), F.col(quote(id_col)).alias("id")]
    leaves = materialize(
        docs.select(*key_cols, leaf_digest(fields).alias("digest"), *extra_cols)
    )

    def build_node_proofs(
        nodes: DataFrame,
        order_by: list[str],
        build_upper_proofs: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        ranked = number_rows_in_groups(nodes, ["tree"], order_by)
        node = F.struct(*(name for name in nodes.columns if name != "tree"))
        return _build_proofs(
            ranked.select("tree", "place", node.alias("node")),
            fan_out,
            block_levels,
            build_upper_proofs,
        )

    def build_root_proof(root: DataFrame) -> DataFrame:
        return root.select(
            "tree",
            F.array().cast(_PROOF_TYPE).alias("proof"),
            F.array("digest").alias("tops"),
        )

    def build_subroot_proofs(group_roots: DataFrame) -> DataFrame:
        subroots = group_roots.select(
            F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest"
        )
        proofs = build_node_proofs(subroots, ["group"], build_root_proof)
        return proofs.selectExpr(
            "node.group AS tree", "proof", "array_prepend(tops, node.digest) AS tops"
        )

    return build_node_proofs(leaves, ["id", "digest"], build_subroot_proofs).selectExpr(
        f"node.id AS {quote(id_col)}",
        "node.digest AS leaf",
        "tops[0] AS subroot",
        "tops[1] AS root",
        "proof",
        *(["node.note"] if extra_cols else []),
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root digest from a leaf and its proof. Returns null if any position is out of range."""

    def compute_parent_digest(digest: Column, step: Column) -> Column:
        position = step["position"]
        siblings = step["siblings"]
        is_valid = digest.isNotNull() & position.between(0, F.size(siblings))
        return F.when(
            is_valid, _combine_digests(F.array_insert(siblings, position + 1, digest))
        )

    return F.aggregate(proof, leaf, compute_parent_digest)


def proof_digest(proof: str = "proof") -> Column:
    """Return a compact fingerprint of a proof: the digest of all its siblings, leaf to root and left to right."""
    return _combine_digests(F.flatten(f"{quote(proof)}.siblings"))


def verify_rows(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's id and a `verified` flag, true if a manifest proof links its leaf to the trusted `root`.

    Modified rows, added rows and rows with altered proofs fail verification. Duplicate rows get the same result.
    """
    verified_leaves = (
        manifest.where(compute_root_from_proof("leaf") == root)
        .select("leaf", F.lit(True).alias("verified"))
        .distinct()
    )
    leaves = materialize(
        docs.select(F.col(quote(id_col)).alias("id"), leaf_digest(fields).alias("leaf"))
    )
    joined = salted_join([leaves, materialize(verified_leaves)], ["leaf"], "left")
    return joined.select(
        F.col("id").alias(id_col), F.isnotnull("verified").alias("verified")
    )


def audit_rows(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each id's current row count (`n_rows`), manifest row count (`n_listed`) and `status`.

    The status is the first that applies of `unproven` (an entry's proof does not resolve to the trusted `root`),
    `added`, `removed`, `changed` and `intact`. Unlike `verify_rows`, this compares counts, so adding or removing a
    duplicate is a change. Null is a valid id, other columns are ignored, and two empty inputs produce empty output.
    A row deleted together with its manifest entry can only be detected from the root of a rebuilt manifest.
    """
    row_id = F.col(quote(id_col)).alias("id")
    current_leaves = docs.select(
        row_id,
        leaf_digest(fields).alias("leaf"),
        F.lit(None).cast("boolean").alias("is_proven"),
    )
    manifest_leaves = manifest.select(
        row_id, "leaf", compute_root_from_proof("leaf").eqNullSafe(root)
    )
    leaf_counts = (
        current_leaves.union(manifest_leaves)
        .groupBy("id", "leaf")
        .agg(
            F.count_if(F.isnull("is_proven")).alias("now"),
            F.count("is_proven").alias("before"),
            F.bool_and("is_proven").alias("is_proven"),
        )
    )
    status = """
        CASE WHEN NOT bool_and(is_proven) THEN 'unproven'
             WHEN sum(before) = 0 THEN 'added'
             WHEN sum(now) = 0 THEN 'removed'
             WHEN bool_or(now != before) THEN 'changed'
             ELSE 'intact' END AS status
    """
    audited = leaf_counts.groupBy("id").agg(
        F.sum("now").alias("n_rows"), F.sum("before").alias("n_listed"), F.expr(status)
    )
    return audited.withColumnRenamed("id", id_col)


def _build_proofs(
    nodes: DataFrame,
    fan_out: int,
    levels: int,
    build_upper_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build inclusion proofs, turning `(tree, place, node)` rows into `(tree, node, proof, tops)` rows.

    `build_upper_proofs` takes each tree's root `digest` and returns its `proof` and `tops`: the root digests of
    that tree and of the trees above it.
    """
    blocks = materialize(_aggregate_blocks(nodes, fan_out, levels))
    if blocks.where("block > 0").isEmpty():
        block_proofs = build_upper_proofs(
            blocks.select("tree", "node.digest")
        ).withColumn("block", F.lit(0))
    else:
        block_roots = blocks.selectExpr(
            "tree", "block AS place", "struct(node.digest, block) AS node"
        )
        block_proofs = _build_proofs(
            block_roots, fan_out, levels, build_upper_proofs
        ).select("tree", "node.block", "proof", "tops")
    blocks_and_proofs = blocks.unionByName(block_proofs, allowMissingColumns=True)
    rows = blocks_and_proofs.groupBy("tree", "block").agg(
        *(F.first(name, True).alias(name) for name in ("node", "proof", "tops"))
    )
    step = "struct(i AS position, filter(node.children.digest, (_, other) -> other != i) AS siblings)"
    children = f"""
        transform(node.children, (child, i) -> struct(
            child AS node, if(node.is_alias, proof, array_prepend(proof, {step})) AS proof))
    """
    for _ in range(levels):
        rows = rows.selectExpr("tree", f"inline_outer({children})", "tops")
    return rows


def _aggregate_blocks(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Aggregate nodes into one `(tree, block, node)` row per block.

    Every aggregation stays within a block, so they all share one shuffle. Levels above the root of a small tree
    are not hashed: those nodes are flagged `is_alias` and reuse their only child's digest.
    """
    digit_cols = [f"digit_{level}" for level in range(levels)]
    digit_exprs = [
        f"int(place div {fan_out**level} % {fan_out}) AS {digit}"
        for level, digit in enumerate(digit_cols)
    ]
    rows = nodes.selectExpr(
        "tree", f"place div {fan_out**levels} AS block", *digit_exprs, "node"
    )
    rows = rows.repartition("tree", "block")
    for level, digit in enumerate(digit_cols):
        parent_keys = ["block", *digit_cols[level + 1 :]]
        sorted_children = f"array_sort(collect_list(struct({digit} AS digit, node)), (a, b) -> a.digit - b.digit)"
        is_alias = F.expr(f"size(children) = 1 AND {' + '.join(parent_keys)} = 0")
        digest = F.when(is_alias, F.col("children.digest")[0]).otherwise(
            _combine_digests("children.digest")
        )
        parent = F.struct(
            digest.alias("digest"), is_alias.alias("is_alias"), "children"
        )
        grouped = rows.groupBy("tree", *parent_keys).agg(
            F.expr(f"{sorted_children}.node AS children")
        )
        rows = grouped.select("tree", *parent_keys, parent.alias("node"))
    return rows


def _combine_digests(digests: Column | str) -> Column:
    return F.sha2(F.concat_ws("", digests), 256)

"""Merkle tree manifests: a root hash for a dataset and a compact inclusion proof for each row.

Each row is a leaf. The leaves of a source, ordered by id, form a subtree whose root is the source's subroot. The
subroots form the top-level tree. A parent's digest is the SHA-256 of its children's concatenated hex digests.

Each parent caches the hash state before each child. To recompute the root from a row, each level resumes from the
state at that row's slot and hashes only the replacement digest and its right siblings.

Trees are distributed across tasks. Levels are grouped into tiers, and each block of adjacent nodes in a tier is an
independent subtree. Digests are computed bottom-up, tier by tier. Proof paths are then propagated top-down, once per
block rather than once per leaf.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.llm.arrays import list_array
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.steps import (
    DOC_ID,
    STEP_SETTINGS,
    broadcast_if_small,
    prepare_workers,
    read_corpus,
    repeat_rows,
    store,
)
from tallyhouse.operators.joins import lookup, skew_aware_join
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.session import changed_settings, get_shuffle_task_count

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, from leaf to root: the node's slot in its parent and its siblings' digests.
Proof = Sequence[tuple[int, Sequence[str]]]

_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})
_PASSTHROUGH_COLUMNS = ("tree", "source", "subroot")
_NODE_PROOF_SCHEMA = f"""
    tree bigint, source string, subroot string, position bigint, digest string, doc_id bigint, presented string,
    proof {_PROOF_SCHEMA}, folded_root string"""
_SUMMARY_FILE = "manifest.json"
_ROW_KEY = ("source", "doc_id", "digest")


class ParentNode:
    """An internal Merkle tree node that caches the SHA-256 state before each child's hex digest."""

    __slots__ = ("_states", "children", "digest")

    def __init__(self, children: Sequence[bytes]):
        state = sha256()
        self.children = children
        self._states = []
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest with the child at ``slot`` replaced, without rehashing its left siblings."""
        state = self._states[slot].copy()
        state.update(replacement)
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest().encode()

    def step(self, slot: int) -> tuple[int, list[bytes]]:
        """Return the proof step for the child at ``slot``."""
        return slot, [*self.children[:slot], *self.children[slot + 1 :]]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. Each parent has ``arity`` children, but the last in a level may have as few as one.

    ``tier_levels`` sets the number of levels processed by one task and does not affect any digest.
    """

    arity: int = 3
    tier_levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or not self.arity <= self.block_nodes <= 1 << 16:
            raise ValueError(
                "a parent needs two children or more, and a block from one level up to 65,536 nodes"
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes in a full block, which share one ancestor in the next tier."""
        return self.arity**self.tier_levels

    def grow(
        self, digests: list[bytes], width: int
    ) -> tuple[list[list[ParentNode]], bytes]:
        """Return a block's parent levels and root digest. ``width`` is the whole tree's node count in this tier."""
        levels = []
        while width > 1 and len(levels) < self.tier_levels:
            levels.append(
                [ParentNode(children) for children in batched(digests, self.arity)]
            )
            digests, width = [parent.digest for parent in levels[-1]], -(
                -width // self.arity
            )
        return levels, digests[0]


class Manifest:
    """Reader for a completed :func:`write_manifest` folder. ``root`` is ``None`` for an empty dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        summary = (self._store.root / _SUMMARY_FILE).read_json()
        self.root = summary["root"]
        self.fields = summary["fields"]
        self.shape = TreeShape(**summary["shape"])
        self._row_tiers = summary["row_tiers"]
        self._source_tiers = summary["source_tiers"]

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``tree`` (index among the subroots), ``n_rows`` and ``subroot``."""
        return self._store.read(self._source_tiers[0]).selectExpr(
            "source", "position AS tree", "n_rows", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        Use :func:`compute_merkle_root` to verify a proof.
        """
        return self._opened(self._store.read(self._row_tiers[0])).drop(
            "presented", "folded_root"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Validate a dataset against the manifest and report whether each row is ``verified``.

        Extends :meth:`proofs` with ``presented``, the leaf hash found for the row's id, and ``folded_root``, the root
        recomputed from that hash and the recorded siblings. Both are null for missing rows. If several changed rows
        share an id or have null ids, the smallest leaf hash is used. Rows not matched to a recorded leaf, including
        extra duplicates, are returned with a null ``leaf``. If there are fewer duplicates than recorded, the last
        leaves are reported as missing. See :func:`write_manifest` for other edge cases.
        """
        expected = self._store.read(self._row_tiers[0])
        mismatches = store(
            _find_count_mismatches(expected, _hash_leaves(docs, self.fields))
        )
        extra = mismatches.filter("surplus > 0")
        replacements = extra.groupBy("doc_id").agg(
            *named_columns(stand_in="min(struct(digest, source, doc_id))")
        )
        missing = store(
            lookup(
                mismatches.filter("surplus < 0"),
                replacements,
                ["doc_id"],
                nulls_match=True,
            )
        )
        matched = lookup(expected, missing, _ROW_KEY, nulls_match=True).selectExpr(
            *expected.columns,
            "if(position >= first_missing, stand_in.digest, digest) AS presented",
        )
        used_replacements = missing.filter("stand_in IS NOT NULL").select(
            "stand_in.*", "surplus"
        )
        unmatched = store(
            union_by_name([extra, used_replacements])
            .groupBy(*_ROW_KEY)
            .agg(*named_columns(copies="sum(surplus)"))
            .filter("copies > 0")
        )
        added = repeat_rows(
            unmatched, most=unmatched.agg(F.max("copies")).first()[0] or 0
        )
        rows = union_by_name(
            [
                self._opened(matched),
                added.selectExpr("doc_id", "source", "digest AS presented"),
            ]
        )
        return rows.selectExpr("*", "coalesce(folded_root = root, false) AS verified")

    def _opened(self, leaves: DataFrame) -> DataFrame:
        """Attach inclusion proofs to the leaves and recompute the root for each ``presented`` hash."""
        prepare_workers(self._store.spark)
        subroots, *upper_tiers = map(self._store.read, self._source_tiers)
        root_path = (upper_tiers or [subroots])[-1].selectExpr(
            "tree",
            "0L AS block",
            "string(NULL) AS source",
            "digest AS subroot",
            f"cast(array() AS {_PROOF_SCHEMA}) AS above",
        )
        paths = _propagate_proofs(
            [subroots, *upper_tiers], root_path, self.shape
        ).selectExpr("position AS tree", "proof AS above")
        trees = (
            self.sources()
            .join(paths, "tree")
            .selectExpr(*_PASSTHROUGH_COLUMNS, "0L AS block", "above")
        )
        return _propagate_proofs(
            [leaves, *map(self._store.read, self._row_tiers[1:])], trees, self.shape
        ).selectExpr(
            "doc_id",
            "source",
            "digest AS leaf",
            "subroot",
            f"string({literal(self.root)}) AS root",
            "proof",
            "presented",
            "folded_root",
        )


def leaf_hash_expr(fields: Sequence[str]) -> str:
    """Return the SQL expression for a row's leaf hash.

    Each field is encoded as ``<bytes>:<value>``, or ``-`` if null, so the concatenation is unambiguous.
    """
    values = (f"string(`{field}`)" for field in fields)
    encoded = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def compute_merkle_root(leaf: str, proof: Proof) -> str:
    """Compute the Merkle root from a leaf and its proof. Compare it with a trusted root to verify the row."""
    path = _build_ancestor_path(leaf.encode(), proof)
    return path[-1][0].digest.decode() if path else leaf


def write_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash each row's ``fields`` and write the Merkle trees to a folder, which must not already contain a manifest.

    Sources are sorted by UTF-8 bytes, nulls first. A single-row source uses its leaf as the subroot, and a single
    subroot becomes the root. Rows are sorted by id, nulls first, with ties broken by leaf hash. Duplicate rows each
    get a leaf. Null and empty texts hash differently, and long texts are not truncated. Other columns are ignored.
    Empty input gives a manifest with no root. Texts are read once and never shuffled.
    """
    spark = docs.sparkSession
    tables = Store(spark, folder)
    if (tables.root / _SUMMARY_FILE).exists():
        raise FileExistsError(f"{folder} holds a manifest already")
    leaves = store(_hash_leaves(docs, fields))
    sources = store(
        _with_rank_and_offset(
            leaves.groupBy("source").agg(*named_columns(size="count(*)")), "source"
        ).selectExpr("source", "rank AS tree", "offset AS first_rank", "size AS width")
    )
    ranked = _with_rank_and_offset(
        leaves.selectExpr("*", "1L AS size"), "source", "doc_id", "digest"
    )
    indexed_leaves = skew_aware_join(
        ranked, broadcast_if_small(sources), ["source"], nulls_match=True
    ).selectExpr("tree", "rank - first_rank AS position", "width", *_ROW_KEY)
    n_sources, max_width = sources.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    with changed_settings(spark, STEP_SETTINGS):
        row_tiers = _write_tiers(tables, "rows", indexed_leaves, max_width, shape)
        subroots = (
            tables.read(row_tiers[-1])
            .select("tree", "digest")
            .join(sources, "tree")
            .selectExpr(
                "0L AS tree",
                "tree AS position",
                f"{n_sources}L AS width",
                "digest",
                "source",
                "width AS n_rows",
            )
        )
        source_tiers = _write_tiers(tables, "sources", subroots, n_sources, shape)
    root_row = tables.read(source_tiers[-1]).first()
    (tables.root / _SUMMARY_FILE).publish_json(
        {
            "root": root_row and root_row.digest,
            "fields": list(fields),
            "shape": asdict(shape),
            "row_tiers": row_tiers,
            "source_tiers": source_tiers,
        }
    )
    return Manifest(spark, tables.root.path)


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Write a manifest for the corpus and return each document's leaf hash and inclusion proof."""
    return write_manifest(read_corpus(spark, data_dir), output_dir, fields).proofs()


def dataset_audit(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """List the documents that were changed, removed or added since the manifest was written."""
    unverified = (
        Manifest(spark, manifest_dir)
        .audit(read_corpus(spark, data_dir))
        .filter("NOT verified")
    )
    finding_expr = "CASE WHEN leaf IS NULL THEN 'added' WHEN presented IS NULL THEN 'removed' ELSE 'changed' END"
    return unverified.selectExpr(
        "doc_id", "source", f"{finding_expr} AS finding", "leaf", "presented"
    )


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.selectExpr(
        "string(source) AS source", DOC_ID, f"{leaf_hash_expr(fields)} AS digest"
    )


def _find_count_mismatches(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the row keys whose counts differ, with ``surplus`` as the actual count minus the expected count.

    Duplicates occupy adjacent leaves, so a key's missing leaves are those at or after position ``first_missing``.
    """
    actual_count_expr = "count_if(position IS NULL)"
    count_diffs = (
        union_by_name([expected, actual])
        .groupBy(*_ROW_KEY)
        .agg(
            *named_columns(
                surplus=f"{actual_count_expr} - count(position)",
                first_missing=f"min(position) + {actual_count_expr}",
            )
        )
    )
    return count_diffs.filter("surplus != 0")


def _with_rank_and_offset(df: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``rank`` and ``offset`` (prefix sum of ``size``), salting equal sort keys to avoid skew."""
    partitioned = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        get_shuffle_task_count(df.sparkSession), *order, "origin"
    )
    return with_prefix_sums(partitioned.sortWithinPartitions(*order).drop("origin"))[0]


def _group_into_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its ``nodes`` sorted by position."""
    optional_types = {"doc_id": "bigint", "presented": "string"}
    optional_exprs = (
        name if name in nodes.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in optional_types.items()
    )
    return nodes.groupBy(
        "tree", *named_columns(block=f"position div {shape.block_nodes}")
    ).agg(
        *named_columns(
            width="max(width)",
            nodes=f"sort_array(collect_list(struct(position, digest, {', '.join(optional_exprs)})))",
        )
    )


def _write_tiers(
    tables: Store, prefix: str, nodes: DataFrame, max_width: int, shape: TreeShape
) -> list[str]:
    """Write the nodes and each higher tier until every tree is reduced to its root. Return the table names."""

    def compute_block_roots(blocks: pa.Array, widths: pa.Array) -> pa.Array:
        block_digests = blocks.cast(pa.list_(pa.binary())).to_pylist()
        return pa.array(
            [shape.grow(*block)[1] for block in zip(block_digests, widths.to_pylist())],
            pa.string(),
        )

    table_names = [f"{prefix}_0"]
    nodes = tables.write(table_names[0], nodes)
    while max_width > 1:
        table_names.append(f"{prefix}_{len(table_names)}")
        nodes = tables.write(
            table_names[-1],
            _group_into_blocks(nodes, shape).select(
                "tree",
                *named_columns(
                    position="block", width=f"(width - 1) div {shape.block_nodes} + 1"
                ),
                arrow_udf(compute_block_roots, "string")("nodes.digest", "width").alias(
                    "digest"
                ),
            ),
        )
        max_width = -(-max_width // shape.block_nodes)
    return table_names


def _propagate_proofs(
    tiers: list[DataFrame], paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate proofs down to the first tier's nodes, starting from the path ``above`` each tree's root."""

    def attach_proofs(nodes: DataFrame) -> DataFrame:
        return (
            _group_into_blocks(nodes, shape)
            .join(paths, ["tree", "block"])
            .mapInArrow(partial(_expand_block_proofs, shape), _NODE_PROOF_SCHEMA)
        )

    for tier in reversed(tiers[1:-1]):
        paths = store(
            attach_proofs(tier).selectExpr(
                *_PASSTHROUGH_COLUMNS, "position AS block", "proof AS above"
            )
        )
    return attach_proofs(tiers[0])


def _expand_block_proofs(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch.select(["width", "above"]).to_pylist()):
            nodes = pa.RecordBatch.from_struct_array(batch["nodes"][row_idx].values)
            digests, actual_digests = (
                nodes[name].cast(pa.binary()).to_pylist()
                for name in ("digest", "presented")
            )
            levels, block_root = shape.grow(digests, block["width"])
            ancestors = _build_ancestor_path(
                block_root, [step.values() for step in block["above"]]
            )
            recomputed_roots = [
                leaf and _recompute_root(leaf, position, levels, ancestors, shape.arity)
                for position, leaf in enumerate(actual_digests)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(batch[name][row_idx], len(nodes))
                        for name in _PASSTHROUGH_COLUMNS
                    },
                    **{name: nodes[name] for name in nodes.schema.names},
                    "proof": _build_block_proofs(
                        len(nodes), levels, ancestors, shape.arity
                    ),
                    "folded_root": pa.array(recomputed_roots, pa.string()),
                }
            )


def _build_ancestor_path(digest: bytes, proof: Proof) -> list[tuple[ParentNode, int]]:
    """Rebuild a node's ancestors from its proof as ``(parent, slot)`` pairs, ordered bottom-up."""
    path = []
    for slot, siblings in proof:
        sibling_digests = [sibling.encode() for sibling in siblings]
        path.append(
            (
                ParentNode([*sibling_digests[:slot], digest, *sibling_digests[slot:]]),
                slot,
            )
        )
        digest = path[-1][0].digest
    return path


def _recompute_root(
    digest: bytes,
    position: int,
    levels: list[list[ParentNode]],
    ancestors: list[tuple[ParentNode, int]],
    arity: int,
) -> bytes:
    """Recompute the root with the block's node at ``position`` replaced by ``digest``."""
    for parents in levels:
        position, slot = divmod(position, arity)
        digest = parents[position].digest_with(slot, digest)
    for parent, slot in ancestors:
        digest = parent.digest_with(slot, digest)
    return digest


def _build_block_proofs(
    n_nodes: int,
    levels: list[list[ParentNode]],
    ancestors: list[tuple[ParentNode, int]],
    arity: int,
) -> pa.Array:
    """Build the proofs for a block's nodes. Each step is built once and copied to all of its descendants."""
    steps = []
    step_indices = np.empty((n_nodes, len(levels) + len(ancestors)), np.int64)
    for level, parents in enumerate(levels):
        step_indices[:, level] = len(steps) + np.arange(n_nodes) // arity**level
        steps += [
            parent.step(slot)
            for parent in parents
            for slot in range(len(parent.children))
        ]
    step_indices[:, len(levels) :] = len(steps) + np.arange(len(ancestors))
    steps += [parent.step(slot) for parent, slot in ancestors]
    return list_array(
        np.full(n_nodes, step_indices.shape[1]),
        pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.ravel()),
    )

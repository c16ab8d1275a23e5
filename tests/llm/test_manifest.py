"""Tests for the dataset manifest against full Merkle trees built in pure Python. Modified texts are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import dataset_audit, dataset_manifest, steps
from tallyhouse.llm.manifest import (
    FIELDS,
    Manifest,
    ParentNode,
    TreeShape,
    compute_merkle_root,
    write_manifest,
)
from tallyhouse.llm.steps import read_corpus
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of_row(row) -> str:
    return hashed(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    slot,
                    sibling_groups[group_index][:slot]
                    + sibling_groups[group_index][slot + 1 :],
                )
            )
        nodes, leaves_per_node = [
            hashed(*group) for group in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows: list, arity: int = 3) -> list[tuple]:
    """Return the expected (doc_id, source, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row.source for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    source_leaves = [
        sort_rows((row.doc_id, leaf_of_row(row)) for row in rows if row.source == name)
        for name in sources
    ]
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return sort_rows(
        (doc_id, source, leaf, subroot, root, leaf_proof + subroot_proof)
        for source, leaves, (subroot, leaf_proofs), subroot_proof in zip(
            sources, source_leaves, subtrees, subroot_proofs
        )
        for (doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    )


def collect_proofs(proofs) -> list[tuple]:
    return sort_rows(
        (*row[:-1], list(map(tuple, row.proof))) for row in proofs.collect()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(4)
    source_sizes = {
        "hot": 300,
        None: 2,
        "": 1,
        "Z": 3,
        "a": 4,
        "é": 9,
        "～": 10,
        "😀": 27,
        "x": 28,
        "y": 82,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(sources))
    rows = [
        (doc_id, f"line\n{doc_id}", rng.choice(("en", None)), source)
        for doc_id, source in zip(ids, sources)
    ]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a", "en", "odd"),
        (None, "b", "en", "odd"),
        *[(2000, "twice", "en", "odd")] * 2,
    ]
    rows += [(2000, "rival", "en", "odd"), (2**63 - 1, "-", "-", "odd")]
    return with_clashing_columns(
        make_documents(spark, rng.sample(rows, len(rows)))
    ).withColumn("digest", lit(1))


@pytest.fixture(scope="module")
def manifest(corpus, tmp_path_factory) -> Manifest:
    return write_manifest(
        corpus,
        str(tmp_path_factory.mktemp("manifest")),
        shape=TreeShape(3, tier_levels=2),
    )


def test_parent_node_reuses_hash_state_without_reading_left_siblings():
    parent = ParentNode([b"a", b"b", b"c"])
    assert parent.digest.decode() == hashed("abc")
    assert [parent.digest_with(slot, b"x").decode() for slot in range(3)] == list(
        map(hashed, ("xbc", "axc", "abx"))
    )
    parent.children = [None, None, b"c"]
    assert parent.digest_with(1, b"b") == parent.digest


def test_multi_tier_trees_match_reference(corpus, manifest):
    proofs = collect_proofs(manifest.proofs())
    assert proofs == reference_manifest(corpus.collect())
    assert {compute_merkle_root(leaf, proof) for _, _, leaf, _, _, proof in proofs} == {
        manifest.root
    }


def test_binary_tree_matches_reference_when_repartitioned_without_broadcast(
    corpus, configure, monkeypatch
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    binary_manifest = write_manifest(
        corpus.repartition(5), shape=TreeShape(2, tier_levels=9)
    )
    assert collect_proofs(binary_manifest.proofs()) == reference_manifest(
        corpus.collect(), arity=2
    )


def test_audit_recomputes_roots_and_reports_changed_missing_and_added_rows(
    spark, corpus, manifest
):
    change_condition = "doc_id % 7 = 0 OR text IN ('b', 'rival')"
    modified = corpus.filter("NOT doc_id <=> 1003").withColumn(
        "text", expr(f"if({change_condition}, concat(text, '!'), text)")
    )
    modified = modified.unionByName(
        make_documents(spark, [(5000, "new"), (1004, "beside")]),
        allowMissingColumns=True,
    )
    audit_rows = manifest.audit(modified).collect()
    current_leaves = set(map(leaf_of_row, modified.collect()))

    assert sorted(row.doc_id for row in audit_rows if row.leaf is None) == [1004, 5000]
    assert [row.doc_id for row in audit_rows if row.presented is None] == [1003]
    assert (
        len(audit_rows) == corpus.count() + 2
        and 50 < sum(not row.verified for row in audit_rows) < 100
    )
    for row in audit_rows:
        assert row.verified == (row.leaf in current_leaves)
        assert row.folded_root == (
            row.leaf and row.presented and compute_merkle_root(row.presented, row.proof)
        )


def test_audit_reconciles_duplicate_row_counts(spark):
    original_rows = [
        *[(1, "a")] * 3,
        *[(2, "b")] * 2,
        (3, "c"),
        (None, "d"),
        (None, "e"),
    ]
    current_rows = [
        (1, "a"),
        (2, "b"),
        (2, "b!"),
        *[(3, "c")] * 1500,
        *[(None, "d")] * 2,
    ]
    audit = write_manifest(make_documents(spark, original_rows)).audit(
        make_documents(spark, current_rows)
    )
    outcomes = audit.selectExpr(
        "doc_id",
        "leaf IS NOT NULL AS known",
        "presented IS NOT NULL AS there",
        "verified",
    )
    assert collect_sorted_rows(outcomes.groupBy(*outcomes.columns).count()) == [
        (None, True, True, False, 1),
        (None, True, True, True, 1),
        (1, True, False, False, 2),
        (1, True, True, True, 1),
        (2, True, True, False, 1),
        (2, True, True, True, 1),
        (3, False, True, False, 1499),
        (3, True, True, True, 1),
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    single_doc = make_documents(spark, [(12, "né", None, "web")])
    leaf = hashed("2:12", "3:web", "-", "1:2", "3:né")
    assert collect_sorted_rows(write_manifest(single_doc).audit(single_doc)) == [
        (12, "web", leaf, leaf, leaf, [], leaf, leaf, True)
    ]

    empty_manifest = write_manifest(single_doc.limit(0), str(tmp_path))
    assert (
        empty_manifest.root,
        collect_sorted_rows(empty_manifest.audit(single_doc.limit(0))),
    ) == (None, [])
    with pytest.raises(FileExistsError):
        write_manifest(single_doc, str(tmp_path))


def test_jobs_detect_sample_changes_since_manifest_was_written(
    spark, sample_dir, tmp_path
):
    docs = read_corpus(spark, sample_dir)
    manifest_dir = str(tmp_path / "manifest")
    assert collect_proofs(
        dataset_manifest(spark, sample_dir, manifest_dir)
    ) == reference_manifest(docs.collect())

    modified = docs.withColumns(
        {
            "lang": expr("if(doc_id = 5, 'xx', lang)"),
            "doc_id": expr("nullif(doc_id, 9)"),
        }
    )
    modified.write.parquet(str(tmp_path / "documents.parquet"))
    findings = dataset_audit(spark, str(tmp_path), manifest_dir).select(
        "doc_id", "finding"
    )
    assert collect_sorted_rows(findings) == [
        (None, "added"),
        (5, "changed"),
        (9, "removed"),
    ]

"""Tests that Merkle root hashes distinguish texts and that differing subtrees locate edits."""

from pyspark.sql.functions import col

from rxfield.llm.fingerprints import (
    changed_spans,
    fingerprint_documents,
    tree_similarity,
    merkle_tree,
)
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import executed_plan, create_df


def test_root_hashes_match_if_and_only_if_texts_match(odd_docs, no_docs):
    trees = fingerprint_documents(odd_docs)
    texts = [text or "" for _, text, _ in make_edge_case_rows()]
    root_hashes, lengths = zip(*trees.select("fingerprint", "tree.n_chars").collect())

    assert len(set(zip(texts, root_hashes))) == len(set(texts)) == len(set(root_hashes))
    assert list(lengths) == [len(text) for text in texts]
    assert not {"Python", "Arrow", "Exchange"} & set(executed_plan(trees).split())
    assert fingerprint_documents(no_docs).isEmpty()


def test_edits_are_located_and_reduce_similarity(spark):
    prefix = generate_text(1, 600) + ".\n"
    suffix = "\n" + generate_text(2, 600)
    text = f"{prefix}One 😀. Two. Three.{suffix}"
    versions = {
        text: [],
        f"{prefix}One 😀. Twelve. Three.{suffix}": ["Twelve. "],
        f"New line.\n{text}": ["New line.\n"],
        f"{prefix}Two. One 😀. Three.{suffix}": ["Two. One 😀. Three.\n"],
        "Nothing in common": ["Nothing in common"],
    }
    pairs = create_df(
        spark, [(version, text) for version in versions], "new STRING, old STRING"
    )
    trees = pairs.select(
        merkle_tree("new").alias("new"), merkle_tree("old").alias("old")
    )
    tree_cols = col("new"), col("old")

    spans, scores = zip(
        *trees.select(changed_spans(*tree_cols), tree_similarity(*tree_cols)).collect()
    )

    for (version, expected), actual_spans in zip(versions.items(), spans):
        assert [version[start:end] for start, end in actual_spans] == expected
    assert scores[0] == 1 and scores[-1] == 0
    assert all(0.9 < score < 1 for score in scores[1:-1])

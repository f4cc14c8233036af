"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rxfield.llm.chosen_path import ForestConfig
from rxfield.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df


def brute_force_groups(rows: list[tuple]) -> Counter:
    """Count (ID, shingle count, minimum ID in the connected component, is minimum) tuples."""
    doc_words = [split_words(row[1]) for row in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in doc_words
    ]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (r[0], len(s), min_id, r[0] == min_id)
        for r, s, min_id in zip(rows, shingles, min_ids)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build documents covering several near-duplicate patterns.

    Includes pairs at and just below the Jaccard threshold, a transitive chain, a cluster of
    noisy copies, and documents that share a passage.
    """
    rng, texts = Random(0), []
    for pair in range(20):
        words = [f"p{pair}w{n}" for n in range(104)]
        texts += [words, words[: 79 - pair % 2]]
    chain = [f"c{n}" for n in range(200)]
    texts += [chain[start : start + 104] for start in range(0, 96, 12)]
    for member in range(150):
        texts.append(
            [f"f{n}" if rng.random() > 0.02 else f"m{member}" for n in range(120)]
        )
    passage = [f"s{n}" for n in range(50)]
    texts += [
        passage + generate_text(n, rng.randint(3, 70)).split() for n in range(200)
    ]
    rng.shuffle(texts)
    return [(100 + n, " ".join(words), "web") for n, words in enumerate(texts)]


def test_groups_match_brute_force_with_deep_trees_and_oversized_nodes(spark):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    groups_df = near_duplicate_groups(
        create_df(spark, rows, DOCUMENT_SCHEMA), forest=ForestConfig(leaf_size=24)
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_groups(rows)


def test_keeps_one_complete_row_per_group(odd_docs, without_broadcasts):
    rows = odd_docs.collect()
    expected = [row for index, row in enumerate(rows) if index not in (4, 9, 10, 14)]
    assert Counter(drop_near_duplicates(odd_docs).collect()) == Counter(expected)


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(recall=0.9).trees
        < ForestConfig().trees
        < ForestConfig(recall=0.99999).trees
    )
    assert ForestConfig(percent=100).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(recall=1)

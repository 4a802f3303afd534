"""Tests for near-duplicate groups against all-pairs comparison, including buckets and classes too large for one task."""

import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import jobs, linking, near_duplicates
from tablewright.llm.components import connected_components
from tablewright.llm.near_duplicates import (
    NearDuplicateDetector,
    hamming_classes,
    find_candidate_buckets,
)
from tablewright.llm.shingles import SignatureIndex
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text


def _reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def _group_duplicate_clusters(labels: dict) -> set[frozenset]:
    groups = [
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    ]
    return {group for group in groups if len(group) > 1}


def _perturb_text(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"w{rng.randrange(3)}"
    return " ".join(words)


def test_groups_match_sql(spark, rough_dir):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, rough_dir),
        jobs.NEAR_DUPLICATE_GROUPS_SQL,
        rough_dir,
    )


def test_large_clusters_and_chains_stay_connected_when_split_into_blocks(
    table, monkeypatch, either_join
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr(near_duplicates, "CROWD_DOCUMENTS", 30)
    monkeypatch.setattr(linking, "PIVOTS", 3)
    rng = random.Random(1)
    chain = [generate_text(2, 80)]
    for _ in range(25):
        chain.append(_perturb_text(chain[-1], 2, rng))
    texts = [
        *chain,
        *(
            _perturb_text(generate_text(1, 80), rng.randint(1, 4), rng)
            for _ in range(110)
        ),
        *[generate_text(3)] * 70,
    ]
    rng.shuffle(texts)
    shingles = [
        set(zip(*(text.split()[start:] for start in range(5)))) for text in texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    labels = _reference_connected_components(range(len(shingles)), edges)
    expected = [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in labels
    ]
    assert_rows_equal(
        NearDuplicateDetector().groups(table(DOC_SCHEMA, *enumerate(texts))), expected
    )


def test_skips_comparing_documents_that_share_only_boilerplate(table, monkeypatch):
    compared_dfs = []
    original_fn = near_duplicates.hamming_classes
    monkeypatch.setattr(near_duplicates, "CROWD_DOCUMENTS", 1)
    monkeypatch.setattr(
        near_duplicates,
        "hamming_classes",
        lambda *args: compared_dfs.append(args[0]) or original_fn(*args),
    )
    texts = [f"{generate_text(0, 100)} {generate_text(seed)}" for seed in range(1, 200)]
    groups_df = NearDuplicateDetector().groups(
        table(DOC_SCHEMA, *enumerate([*texts, f"{texts[5]} more"]))
    )
    assert_rows_equal(
        groups_df.filter("NOT kept").select("doc_id", "component_id"), [(199, 5)]
    )
    assert compared_dfs[0].select("id").distinct().count() == 2


@pytest.mark.parametrize(
    "index", [SignatureIndex(), SignatureIndex(3, 7, chunk_errors=2, bits=9)], ids=str
)
def test_signatures_at_hamming_radius_match_regardless_of_mismatch_positions(
    table, index
):
    rng, rows = np.random.default_rng(5), []
    for pair_id in range(60):
        values = rng.integers(
            0, 1 << index.bits, (index.chunks, index.chunk_size), np.uint64
        )
        # Every chunk exceeds the mismatch limit by one, except for a single chunk in each even-numbered pair.
        mismatch_counts = np.full(index.chunks, index.chunk_errors + 1)
        mismatch_counts[rng.integers(index.chunks)] -= pair_id % 2 == 0
        mismatch_mask = rng.random(values.shape).argsort(1) < mismatch_counts[:, None]
        for side, signature in enumerate((values, values ^ mismatch_mask)):
            chunks = (
                signature
                << np.arange(index.chunk_size, dtype=np.uint64) * np.uint64(index.bits)
            ).sum(1)
            rows.append((2 * pair_id + side, chunks.view(np.int64).tolist()))
    signatures_df = table("id long, signature array<long>", *rows)
    labels = dict(
        hamming_classes(
            find_candidate_buckets(signatures_df, index), signatures_df, index
        ).collect()
    )
    assert _group_duplicate_clusters(labels) == {
        frozenset([left_id, left_id + 1]) for left_id in range(0, 120, 4)
    }


def test_hamming_distances_at_jaccard_threshold_are_binomial_and_within_radius():
    shingles = np.random.default_rng(1).integers(0, 1 << 64, (20_000, 16), np.uint64)
    index = SignatureIndex()
    left, right = (
        index.signatures(list(side)).view(np.uint16)
        for side in (shingles[:, :14], shingles[:, 2:])
    )
    distances = (left != right).sum(1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (80 / 4, 80 * 3 / 16), rel=0.05
    )
    assert distances.max() <= index.radius


def test_connected_components_handles_long_paths_and_star_graphs(table):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, leaf) for leaf in range(100, 200)]
        + [(-1, 900)] * 2
    )
    labels = dict(connected_components(table("a long, b long", *edges)).collect())
    assert _group_duplicate_clusters(labels) == _group_duplicate_clusters(
        _reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(table):
    # A Jaccard similarity of 3/4 exactly meets the threshold, and only A-Z are lowercased.
    similar_rows = [
        (10, "a b c d e f g"),
        (11, "A b c\td e f g h"),
        (12, "É x"),
        (13, "é X"),
        (14, "é\nx"),
        (15, ""),
    ]
    docs_df = table(
        f"{DOC_SCHEMA}, row int, _row int, kept int",
        *[(*row, 1, 2, 3) for row in EDGE_CASE_ROWS + similar_rows],
    )
    groups = sorted(
        NearDuplicateDetector()
        .groups(docs_df)
        .filter("doc_id != 4 OR doc_id IS NULL")
        .collect(),
        key=str,
    )
    canonical = [
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 1),
        (6, 56),
        (6, 56),
        (7, 1),
        (None, 56),
        (10, 3),
        (12, 1),
        (13, 1),
        (15, 0),
    ]
    duplicates = [(7, 56, 6, False), (11, 4, 10, False), (14, 1, 13, False)]
    assert sorted(map(tuple, groups), key=str) == sorted(
        [(*row, row[0], True) for row in canonical] + duplicates, key=str
    )
    retained_rows = [
        row
        for i, row in enumerate(EDGE_CASE_ROWS + similar_rows)
        if i not in (6, 7, 11, 14)
    ]
    assert_rows_equal(
        NearDuplicateDetector().drop(docs_df),
        [(*row, 1, 2, 3) for row in retained_rows],
    )


def test_empty_table_has_no_groups(table):
    assert not NearDuplicateDetector().groups(table(DOC_SCHEMA)).collect()

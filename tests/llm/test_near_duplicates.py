"""Tests for ProbMinHash against exact probability Jaccard similarity, and for clustering against brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from fairskies.llm import near_duplicates
from fairskies.llm.arrays import mix64
from fairskies.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from fairskies.llm.probminhash import (
    WeightedSets,
    probability_jaccard,
    compute_signatures,
)
from tests.comparing import values
from tests.llm.corpora import documents, generate_text, words


def reference_probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    return sum(
        1 / np.maximum(left / a, right / b).sum()
        for a, b in zip(left, right)
        if a and b
    )


def shingles(text: list[str]) -> dict[tuple, float]:
    counts = Counter(zip(*(text[offset:] for offset in range(5))))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_signature_match_rate_approximates_probability_jaccard(size):
    weights = np.random.default_rng(size).gamma(1, 1, (2, size))
    weights[0, : size // 5], weights[1, -(size // 3) :] = 0, 0
    expected = reference_probability_jaccard(*weights)
    assert probability_jaccard(*weights, *weights.sum(axis=1)) == pytest.approx(
        expected
    )

    set_indices, elements = np.nonzero(weights)
    sets = WeightedSets(
        mix64(elements.astype(np.uint64)),
        weights[weights > 0],
        np.searchsorted(set_indices, [0, 1, 2]),
    )
    signatures = compute_signatures(sets, 8192)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.025)
    np.testing.assert_array_equal(
        compute_signatures(sets.part(1, 2), 8192)[0], signatures[1]
    )


@pytest.mark.parametrize("tile_documents", [256, 3])
def test_clusters_match_brute_force(spark, tile_documents):
    rng = random.Random(1)
    texts = [words(rng, 100) for _ in range(4)] + [words(rng, 60) + words(rng, 8) * 6]
    for _ in range(90):
        variant = list(rng.choice(texts[:2] + texts[-3:] + texts[4:5]))
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(len(variant))] = rng.choice(["red", "green"])
        texts.append(variant)
    rng.shuffle(texts)

    cluster_labels, shingle_sets = list(range(len(texts))), list(map(shingles, texts))
    for i, j in itertools.combinations(range(len(texts)), 2):
        union = list(shingle_sets[i] | shingle_sets[j])
        weights = np.array(
            [
                [shingle_sets[doc_id].get(shingle, 0) for shingle in union]
                for doc_id in (i, j)
            ]
        )
        if reference_probability_jaccard(*weights) >= 0.8 - 1e-9:
            merged = cluster_labels[i], cluster_labels[j]
            cluster_labels = [
                min(merged) if label in merged else label for label in cluster_labels
            ]

    docs_df = documents(spark, list(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        docs_df, NearDedupConfig(tile_documents=tile_documents)
    )
    assert 10 < len(set(cluster_labels)) < 60
    assert values(clusters_df) == [
        (doc_id, label, doc_id == label) for doc_id, label in enumerate(cluster_labels)
    ]


def test_finds_duplicates_with_shared_boilerplate_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 140)
    texts = [f"{boilerplate} {generate_text(rng, 50)}" for _ in range(400)]
    original_ids = range(100, 400, 10)
    texts += [f"{texts[doc_id]} again" for doc_id in original_ids]
    compared_ids = set()
    build_tiles = near_duplicates._tiles_with_outsiders

    def build_tiles_spy(skewed_df):
        compared_ids.update(doc_id for (doc_id,) in values(skewed_df, "doc_id"))
        return build_tiles(skewed_df)

    monkeypatch.setattr(near_duplicates, "_tiles_with_outsiders", build_tiles_spy)
    # With such short signatures, many duplicates collide with their originals only in the boilerplate buckets.
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDedupConfig(bands=2, rows=1, tile_documents=8)
    )
    assert values(clusters_df, "doc_id", "class_id") == list(
        enumerate([*range(400), *original_ids])
    )
    assert 10 < len(compared_ids) and compared_ids <= {
        *original_ids,
        *range(400, len(texts)),
    }


def test_threshold_is_inclusive_and_short_and_long_texts_are_compared_in_full(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 30_000)
    suffix = generate_text(rng, 30_000)
    texts = {
        -1: "a b c d e f g h i",
        1: "A b c d\te f g\nh",
        2: "k l m n o p q r",
        3: "k l m n o p q",
        4: "one two",
        5: "two one",
        6: "One  two",
        7: None,
        8: " ",
        9: f"{prefix} {suffix}",
        10: f"{prefix} {generate_text(rng, 30_000)}",
        2**62: f"new {prefix} {suffix}",
    }
    assert values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        (n,) for n in (-1, 2, 3, 4, 5, 7, 9, 10)
    ]

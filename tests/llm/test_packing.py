"""Tests for dominance reduction and best-fit packing against naive references, and for end-to-end corpus packing."""

import random
from collections import Counter
from functools import cache

import pytest

from fairskies.llm.bin_packing import best_fit_decreasing, reduce_by_dominance
from fairskies.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.builders import frame
from tests.comparing import values
from tests.llm.corpora import documents, generate_text
from tests.llm.test_tokens import build_token_stream


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(sizes):
            return len(loads)
        candidates = [
            (*loads[:n], load + sizes[n_placed], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [size for size, count in contents for _ in range(count)]
        for contents, n in patterns
        for _ in range(n)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(1)
    fixed_bin_item_counts = set()
    for _ in range(1500):
        sizes = [
            rng.randint(rng.choice([1, 5]), rng.choice([14, 30]))
            for _ in range(rng.randrange(10))
        ]
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), 30)
        bins, remaining_sizes = expand_patterns(fixed_patterns), list(
            Counter(remaining_counts).elements()
        )
        assert sorted(sum(bins, remaining_sizes)) == sorted(sizes) and all(
            sum(contents) <= 30 for contents in bins
        )
        assert len(bins) + optimal_bin_count(remaining_sizes, 30) == optimal_bin_count(
            sizes, 30
        )
        fixed_bin_item_counts.update(map(len, bins))
    assert fixed_bin_item_counts == {1, 2, 3}


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        sizes, loads = (
            rng.choices(rng.sample(range(1, 51), 8), k=rng.randrange(150)),
            [],
        )
        for size in sorted(sizes, reverse=True):
            if best_load := max(
                (load for load in loads if load + size <= 50), default=0
            ):
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, expand_patterns(best_fit_decreasing(Counter(sizes), 50)))
        ) == sorted(loads)


def test_packing_plan_stays_small_for_a_trillion_items():
    rng = random.Random(3)
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {size: rng.randrange(10**12 // (size + 9)) for size in range(1, 4097)}, 4096
    )
    assert (
        sum(
            len(pattern.contents)
            for pattern in [
                *fixed_patterns,
                *best_fit_decreasing(remaining_counts, 4096),
            ]
        )
        < 50_000
    )


def test_piece_offsets_reconstruct_document_tokens(spark, tokenizer_path):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(30)) for _ in range(200)] + [
        "a " * 63,
        "a " * 64,
        generate_text(rng, 900),
        None,
    ]
    texts += ["the same length"] * 100
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, texts), tokenizer_path, end_id=1, capacity=64
        ),
        capacity=64,
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))

    restored = dict.fromkeys(range(len(texts)), b"")
    for doc_id, piece, start, length, sequence_id, offset in values(
        packed_df.drop("ids", "by_dominance")
    ):
        assert start == 64 * piece == len(restored[doc_id]) // 4
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == {
        doc_id: ids
        for doc_id, *_, ids in build_token_stream(
            dict(enumerate(texts)), tokenizer_path
        )
    }

    sizes = [len(sequences[sequence_id]) // 4 for sequence_id in range(len(sequences))]
    assert max(sizes) == 64 and 4 * sum(sizes) == sum(map(len, restored.values()))
    assert len(sizes) <= sum(sizes) / 64 + 2


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            frame(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            capacity=64,
        )

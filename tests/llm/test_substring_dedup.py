"""Tests for substring deduplication against a brute-force reference that tracks all previously seen windows."""

import random
import re

import pytest

from fairskies.llm import parcels, prefix_doubling, substring_dedup
from fairskies.llm.inputs import read_table
from fairskies.llm.prefix_doubling import doubling_lengths
from fairskies.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import values
from tests.llm.corpora import documents, apply_random_edits, generate_text


def brute_force_dedup(texts: dict[int, str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        substrings = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + window] = b"x" * window
        seen.update(substrings)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return results


def test_prefix_lengths_at_most_double_and_end_at_window_size():
    assert [doubling_lengths(length) for length in (2, 14, 50)] == [
        [1, 2],
        [7, 14],
        [7, 13, 25, 50],
    ]


def test_repeated_substring_boundary_cases(spark):
    rng = random.Random(1)
    source = generate_text(rng, 100).encode("ascii", "ignore").decode()
    repeated_text = generate_text(rng, 20)
    texts = {
        -5: source,
        1: f"<{source[:49]}>",
        2: f"é{source[100:150]}{source[300:350]}è",
        3: source[-30:],
        4: f"{repeated_text}|{repeated_text}",
        5: source[-30:],
        6: "é" * 30 + "è",
        7: "é" * 30 + "ê",
        8: None,
        9: "\0" * 200,
        10: "\0" * 50,
        2**62: source,
    }
    result = values(remove_repeated_substrings(documents(spark, texts)))
    assert result == brute_force_dedup(texts, 50)
    assert {doc_id: spans for doc_id, spans, _ in result if spans} == {
        2: [(2, 102)],
        7: [(0, 61)],
        10: [(0, 50)],
        2**62: [(0, len(source))],
    }


@pytest.mark.parametrize("window", [11, 50])
def test_small_blocks_and_multi_stage_shuffle_match_brute_force(
    spark, monkeypatch, window
):
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 700)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    monkeypatch.setattr(parcels, "TABLE_TUPLES", 200)
    rng = random.Random(window)
    texts = [generate_text(rng, 500), "".join(rng.choices("ab", k=900)), "ab" * 400]
    for _ in range(25):
        source = rng.choice(texts)
        texts.append(
            generate_text(rng, 5)
            + apply_random_edits(
                rng, source[rng.randrange(len(source)) :], rng.randrange(12)
            )
        )
    texts = dict(zip(rng.sample(range(100), len(texts)), texts))
    assert values(
        remove_repeated_substrings(documents(spark, texts), window)
    ) == brute_force_dedup(texts, window)


def test_pairs_shuffled_per_pass_are_limited_to_a_fraction_of_input_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    source = generate_text(rng, 20_000)
    texts = {doc_id: apply_random_edits(rng, source, 2) for doc_id in range(3)}
    pair_budget = sum(len(text.encode()) for text in texts.values()) // 3
    monkeypatch.setattr(substring_dedup, "MIN_PASS_PAIRS", pair_budget, raising=False)
    original_address = parcels.address
    pair_counts = []

    def address_spy(*args):
        routed_df = original_address(*args)
        if "block" in args[0].columns:
            pair_counts.append(
                sum(parcels.unpack(row.parcel).shape[1] for row in routed_df.collect())
            )
        return routed_df

    monkeypatch.setattr(parcels, "address", address_spy)
    assert values(
        remove_repeated_substrings(documents(spark, texts), 25)
    ) == brute_force_dedup(texts, 25)
    assert pair_budget / 2 < max(pair_counts) < 1.2 * pair_budget


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    assert values(remove_repeated_substrings(docs_df)) == brute_force_dedup(
        dict(values(docs_df, "doc_id", "text")), 50
    )

"""Test benchmark contamination detection against brute-force alignment of every document with every item."""

import random

import numpy as np

from fairskies.llm.alignment import align
from fairskies.llm.arrays import sizes_to_bounds
from fairskies.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.builders import frame
from tests.comparing import values
from tests.llm.corpora import documents, generate_text, words


def smith_waterman(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, texts):
    return frame(spark, list(enumerate(texts)), "item_id bigint, text string").coalesce(
        2
    )


def test_align_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    items, passages = (
        [rng.integers(2, 6, rng.integers(1, 40)) for _ in range(300)] for _ in range(2)
    )
    align_args = [
        array
        for rows in (items, passages)
        for array in (np.concatenate(rows), sizes_to_bounds(list(map(len, rows))))
    ]
    for item, passage, (score, start, end) in zip(
        items, passages, align(*align_args).T
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_find_leaks_matches_all_pairs_alignment_on_edited_copies(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randrange(16, 50)) for _ in range(12)]

    def build_leak(item: list[str], edit_rate: float) -> list[str]:
        edits = (
            (
                rng.choice([[], ["other"], [word, "more"]])
                if rng.random() < edit_rate
                else [word]
            )
            for word in item
        )
        return (
            words(rng, rng.randrange(60))
            + sum(edits, [])
            + words(rng, rng.randrange(60))
        )

    texts = [build_leak(item, rate) for item in items for rate in (0, 0.1, 0.25)] + [
        words(rng, 150) for _ in range(30)
    ]
    texts += [
        build_leak(items[0][:7], 0),
        build_leak(items[1][:13], 0),
        build_leak(items[2], 0) + build_leak(items[3], 0.1),
    ]
    scores = [
        (d, i, smith_waterman(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score) for d, i, score in scores if score >= min(len(items[i]), 26)
    ]

    leaks = find_leaks(
        documents(spark, list(map(" ".join, texts))),
        benchmark(spark, map(" ".join, items)),
    )
    assert (
        len(expected) > 35 and values(leaks, "doc_id", "item_id", "score") == expected
    )


def test_detects_frequent_stop_word_only_uppercased_and_end_of_document_leaks(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    stop_word_item = "the of and to in is the to of in and is"
    reformatted_item = item.upper().replace(" ", ",\n")
    texts = [
        f"{generate_text(rng, 100_000)} {reformatted_item}",
        f"{stop_word_item} x {stop_word_item}",
        None,
        generate_text(rng, 50),
    ]
    docs = documents(spark, texts + [item] * 500)
    items = benchmark(spark, [item, stop_word_item, None, "", "too short", item])

    report = contamination_report(docs, find_leaks(docs, items))
    assert values(report)[:5] == [
        (0, True, 2, 0, 40, 1.0, 100_000, 100_020),
        (1, True, 1, 1, 24, 1.0, 0, 12),
        (2, False, 0, None, 0, 0.0, None, None),
        (3, False, 0, None, 0, 0.0, None, None),
        (4, True, 2, 0, 40, 1.0, 0, 20),
    ]
    assert values(drop_contaminated(docs, items), "doc_id") == [(2,), (3,)]
    assert find_leaks(docs, benchmark(spark, [])).isEmpty()

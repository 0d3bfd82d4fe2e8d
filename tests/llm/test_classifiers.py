"""Test the toxicity and quality models on held-out documents, and the quality counts against a brute-force version."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fairskies.llm import queries
from fairskies.llm.cotraining import CoTrainingConfig, calibrate, score_quality
from fairskies.llm.ftrl import FtrlOptimizer, SparseRows, sigmoid
from fairskies.llm.inputs import read_table
from fairskies.llm.quality_rules import QualityRules, apply_quality_rules
from fairskies.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.builders import frame
from tests.comparing import values
from tests.llm.corpora import documents, generate_text, words

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(1)
    optimizer = FtrlOptimizer(alpha=0.5, l1=0.8, l2=0.1)
    features = rng.integers(0, 3, (60, 8)) * (rng.random((60, 8)) < 0.5)
    labels = (features[:, 0] > features[:, 1]).astype(int)
    z, n = [0.0] * 9, [0.0] * 9
    for x, label in zip(np.column_stack([features, np.ones(60)]), labels):
        thresholded_z = [
            math.copysign(max(abs(z[i]) - (0.8 if i < 8 else 0), 0), z[i])
            for i in range(9)
        ]
        weights = [
            -thresholded_z[i] / ((1 + math.sqrt(n[i])) / 0.5 + 0.1) for i in range(9)
        ]
        for i, gradient in enumerate((1 / (1 + math.exp(-x @ weights)) - label) * x):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2

    state = FtrlOptimizer.start(8)
    occurrence_indices = (
        np.repeat(index, features[features > 0]) for index in np.nonzero(features)
    )
    optimizer.learn(state, SparseRows.counting(*occurrence_indices, 60), labels)
    np.testing.assert_allclose(state, [z, n])


def test_sharded_training_learns_toxic_words_and_skip_grams(spark):
    rng = random.Random(2)

    def build_text(phrase_index: int) -> str:
        # Synthetic insults: a single word, and a word pair that is toxic only in this order with one word in between.
        filler = rng.choice(words(rng, 5))
        phrase = [
            "Zorgbrain!",
            f"you {filler} snarp",
            f"snarp {filler} you",
            "you",
            "snarp",
        ][phrase_index]
        return f"{generate_text(rng, 15)} {phrase} {generate_text(rng, 15)}"

    texts = [build_text(doc_id % 5) for doc_id in range(1000)] + [
        generate_text(rng, 20_000) + " zorgbrains"
    ]
    docs = documents(spark, texts)
    labels = frame(
        spark,
        [(doc_id, None, int(doc_id % 5 < 2)) for doc_id in range(800)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(docs, labels, ToxicityTrainingConfig(shard_examples=400))

    held_out = values(score_toxicity(docs, model))[800:]
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 < 2) for doc_id, score in held_out])
        >= 0.98
    )
    assert held_out[-1][1] >= 0.5 and len(model.features) < 100
    assert values(drop_toxic(docs, model).filter("doc_id >= 800"), "doc_id") == [
        (n,) for n, s in held_out if s < 0.5
    ]


def test_cotraining_learns_vocabulary_absent_from_labeled_data(spark):
    rng = random.Random(3)

    def build_row(doc_id: int) -> tuple:
        is_good = doc_id % 2
        vocab_prefix = "old" if doc_id < 200 else "new"
        vocabulary = [f"{vocab_prefix}{is_good}{letter}x" for letter in "abcdefgh"]
        source = "unknown" if doc_id >= 700 else ["farm", "library"][is_good]
        return doc_id, " ".join(rng.choices(vocabulary, k=12)), source

    docs = frame(
        spark,
        [build_row(doc_id) for doc_id in range(800)],
        "doc_id bigint, text string, source string",
    ).coalesce(2)
    labels = frame(
        spark, [(doc_id, doc_id % 2, None) for doc_id in range(200)], LABELS_SCHEMA
    )

    def compute_out_of_domain_accuracy(rounds: int) -> float:
        scores = score_quality(
            docs, labels, CoTrainingConfig(rounds=rounds, min_confidence=0.8)
        ).filter("doc_id >= 700")
        return np.mean(
            [
                (score >= 0.5) == doc_id % 2
                for doc_id, score in values(scores, "doc_id", "score")
            ]
        )

    assert compute_out_of_domain_accuracy(rounds=0) < 0.7
    assert compute_out_of_domain_accuracy(rounds=2) >= 0.98


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(4)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.4 * margins - 1)).astype(int)
    np.testing.assert_allclose(calibrate(margins, labels), [0.4, -1], atol=0.05)


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_held_out_accuracy_exceeds_threshold_and_majority_baseline(
    spark, sample_dir, query, label, least
):
    scored = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    predictions = values(scored, "predicted", label)
    majority_baseline = max(
        Counter(actual for _, actual in predictions).values()
    ) / len(predictions)
    assert np.mean([predicted == actual for predicted, actual in predictions]) > max(
        least, majority_baseline
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<|>",
        " ",
        "\x00",
        "longer-than-8-bytes",
        " ",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        None,
        "",
        "\n \n \n",
        "x " * 6,
        boundary_text,
        boundary_text.replace(" 7 ", " "),
        generate_text(rng, 150_000),
    ]

    def compute_expected(text: str) -> tuple:
        tokens = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
        ngram_counts = Counter(ngrams)
        repeated = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        counts = (
            len(tokens),
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        return (
            *counts,
            len(repeated),
            len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
        )

    results = apply_quality_rules(documents(spark, texts), documents(spark, []))
    assert values(results.drop("kept", "log_ratio")) == [
        (n, *compute_expected(text or "")) for n, text in enumerate(texts)
    ]
    assert results.filter("kept = base_failed OR log_ratio != 0").isEmpty()


def test_log_ratio_matches_unhashed_multinomials(spark):
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("abcdef" if n < 8 else "efghij", k=60)) for n in range(12)
    ]
    ngrams_by_doc = [
        [*tokens, *zip(tokens, tokens[1:])] for tokens in map(split_words, texts)
    ]
    trusted = Counter(sum(ngrams_by_doc[:4], []))
    corpus = Counter(sum(ngrams_by_doc, []))
    scale = trusted.total() / corpus.total()
    expected = [
        np.mean(
            [
                math.log((trusted[ngram] + 5) / (scale * corpus[ngram] + 5))
                for ngram in ngrams
            ]
        )
        for ngrams in ngrams_by_doc
    ]

    results = apply_quality_rules(
        documents(spark, texts), documents(spark, texts[:4]), QualityRules(hash_bits=22)
    )
    _, ratios, kept_flags = zip(*values(results, "doc_id", "log_ratio", "kept"))
    assert ratios == pytest.approx(expected, abs=1e-6)
    assert kept_flags == (True,) * 8 + (False,) * 4


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(
    spark, sample_dir
):
    results = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        values(
            results.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15

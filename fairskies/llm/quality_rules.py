"""Quality filtering with count-based heuristics and a likelihood-ratio test against trusted documents.

The test compares two multinomials over hashed word unigrams and bigrams, as in Xie et al. (2023): one estimated from
the trusted documents and one from the whole corpus. Both count every word of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairskies.llm.arrays import mix64, row_sums, find_true_runs
from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.frequencies import bucket_counts
from fairskies.llm.inputs import select_texts
from fairskies.llm.words import TextBuffer, Words, spaced_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for the quality filter.

    Attributes:
        min_words: Minimum number of words in a text.
        max_repeat_percent: Maximum percentage of a text's words covered by windows that repeat within that text.
        min_log_ratio: Minimum mean log-likelihood ratio per n-gram. At 0 a text is equally likely under the trusted and
            corpus models; the default allows for random variation among ordinary texts.
        hash_bits: N-grams are hashed into ``2 ** hash_bits`` buckets, which fixes the size of the model.
        smoothing: Pseudocount added to each bucket to limit the influence of rare buckets.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.2
    hash_bits: int = 18
    smoothing: float = 5.0


def _ngrams(words: Words) -> list[Words]:
    return [words, words.grams((0, 1))]


def _ngram_counts(texts: DataFrame, hash_bits: int) -> np.ndarray:
    return bucket_counts(texts, lambda column: _ngrams(spaced_words(column)), hash_bits)


def log_ratios(
    trusted_counts: np.ndarray, corpus_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the smoothed log ratio of trusted to corpus probability for each n-gram bucket.

    Corpus counts are scaled to the trusted total before smoothing, so smoothing favours neither distribution.
    """
    scaled_counts = corpus_counts * (trusted_counts.sum() / max(corpus_counts.sum(), 1))
    return np.log((trusted_counts + smoothing) / (scaled_counts + smoothing))


def _assign_group_ids(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Assign the same group id to equal hashes within a text, numbering groups in order of first occurrence."""
    return (
        pa.array(hashes + mix64(row_indices.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_duplicate_lines(texts: TextBuffer, is_visible: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(texts.data == ord("\n"))
    bounds = np.concatenate([[0], ends + 1])
    is_non_blank = np.logical_or.reduceat(is_visible, bounds[:-1])
    starts = bounds[:-1][is_non_blank]
    ends = ends[is_non_blank]
    group_ids = _assign_group_ids(
        texts.hash_spans(starts, ends), np.searchsorted(texts.bounds, starts, "right")
    )
    is_duplicate = np.diff(np.maximum.accumulate(group_ids), prepend=-1) == 0
    return row_sums(is_duplicate, np.searchsorted(starts, texts.bounds))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.grams(range(REPEAT_WINDOW))
    group_ids = _assign_group_ids(windows.hashes, windows.owners)
    starts = words.gram_starts(REPEAT_WINDOW)[np.bincount(group_ids)[group_ids] > 1]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return row_sums(is_covered, words.bounds)


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it. Words are split on ASCII whitespace.

    A null or empty text has all-zero metrics and fails. Without trusted texts every ratio is 0, so only the count-based
    rules apply. Thresholds are inclusive, and texts are never truncated. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the maximum text. Other columns are ignored, and empty input produces no rows.

    Args:
        trusted_docs: High-quality reference documents. They may be a subset of ``docs`` or come from another source.

    Returns:
        One row per document with ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in five-word
        windows that occur more than once); ``base_failed`` (failed a count-based rule); ``kept`` (passed both the
        count-based rules and the ratio test); and ``log_ratio``.
    """
    corpus = select_texts(docs)
    hash_bits = rules.hash_bits
    ratios = log_ratios(
        _ngram_counts(select_texts(trusted_docs), hash_bits),
        _ngram_counts(corpus, hash_bits),
        rules.smoothing,
    )
    model = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def compute_metrics(batches: Batches):
        for chunk in chunks(batches):
            texts = TextBuffer(chunk["text"])
            is_visible = texts.is_visible()
            words = texts.words(*find_true_runs(is_visible))
            ngrams = _ngrams(words)
            log_ratio_sums = sum(
                row_sums(
                    model.value[grams.buckets(hash_bits)], grams.bounds, np.float64
                )
                for grams in ngrams
            )
            yield (
                chunk["doc_id"],
                words.counts,
                row_sums(is_visible & (texts.data & 0xC0 != 0x80), texts.bounds),
                row_sums(_IS_SYMBOL[texts.data], texts.bounds),
                _count_duplicate_lines(texts, is_visible),
                _count_repeated_words(words),
                log_ratio_sums / np.maximum(sum(grams.counts for grams in ngrams), 1),
            )

    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = ", ".join(f"{name} long" for name in ["doc_id", *count_columns])
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return map_batches(corpus, compute_metrics, f"{schema}, log_ratio double").select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )

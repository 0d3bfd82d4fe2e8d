"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Feature weights are non-negative. Feature values grow with term frequency but have a lower bound, so surrounding benign
text cannot dilute a toxic term. L1 regularization leaves a few hundred nonzero weights, and only those are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from fairskies.llm.arrays import find_true_runs
from fairskies.llm.batches import Batches, chunks, map_batches, distribute_library
from fairskies.llm.ftrl import FtrlOptimizer, SparseRows, sigmoid
from fairskies.llm.inputs import (
    sample_labels,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
)
from fairskies.llm.words import TextBuffer

# Unigrams and word pairs use separate hash tables so that the more numerous pairs do not collide with unigrams.
_TABLE_BITS = 21
N_FEATURES = 2 << _TABLE_BITS

# Prefixes of longer words are also features, so inflected forms share a weight.
_STEM_BYTES = (4, 6)
# Bigrams and skip-grams are scaled down so that they only get a weight when their unigrams do not explain the label.
_PAIR_OFFSETS = ((0, 1), (0, 2))
_PAIR_VALUE = 0.4
# A feature's value is sqrt(count), clipped to _VALUE_LIMITS. In longer texts the count is per _DENSITY_WORDS words.
_DENSITY_WORDS = 250
_VALUE_LIMITS = (1.0, 2.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity classifier.

    Attributes:
        max_examples: Maximum number of labeled documents to train on. Documents are not truncated.
        shard_examples: Approximate number of examples per shard. Shards are trained in parallel.
        epochs: Number of passes over each shard. Optimizer states are averaged across shards after each pass.
    """

    max_examples: int = 48_000
    shard_examples: int = 4_000
    epochs: int = 3
    learner: FtrlOptimizer = FtrlOptimizer(alpha=3.0, l1=2.75, non_negative=True)


def _extract_features(
    column: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseRows:
    """Extract hashed features from each text, keeping only those selected by ``feature_mask`` if given."""
    texts = TextBuffer(column, lower_case=True)
    starts, ends = find_true_runs(texts.is_alphanumeric())
    words = texts.words(starts, ends)
    lengths = ends - starts
    stems = [
        texts.words(starts[lengths > size], starts[lengths > size] + size)
        for size in _STEM_BYTES
    ]
    tables = [[words, *stems], [words.grams(offsets) for offsets in _PAIR_OFFSETS]]
    rows, features = [], []
    for table_id, grams in (
        (table_id, grams) for table_id, groups in enumerate(tables) for grams in groups
    ):
        feature_ids = grams.buckets(_TABLE_BITS) | table_id << _TABLE_BITS
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask[feature_ids])
        )
        rows.append(grams.owners[selected])
        features.append(feature_ids[selected])
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(features), len(column)
    )
    term_freqs = counts.values / np.repeat(
        np.maximum(words.counts / _DENSITY_WORDS, 1), np.diff(counts.bounds)
    )
    values = np.sqrt(term_freqs).clip(*_VALUE_LIMITS) * np.where(
        counts.features >> _TABLE_BITS, _PAIR_VALUE, 1.0
    )
    return SparseRows(counts.features, values, counts.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: up to ``N_FEATURES`` feature indices, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the predicted probability that ``text`` is toxic."""
        distribute_library(spark)
        broadcast_model = spark.sparkContext.broadcast(
            (self.features, self.weights, self.intercept)
        )

        @arrow_udf("double")
        def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, intercept = broadcast_model.value
            dense_weights = np.zeros(N_FEATURES + 1)
            feature_mask = np.zeros(N_FEATURES, bool)
            dense_weights[features], dense_weights[-1], feature_mask[features] = (
                weights,
                intercept,
                True,
            )
            for chunk in chunks(
                pa.record_batch([column], ["text"]) for column in columns
            ):
                yield pa.array(
                    sigmoid(
                        _extract_features(chunk["text"], feature_mask).margins(
                            dense_weights
                        )
                    )
                )

        return score(text)


def _to_dense_state(sparse_state: pa.Table) -> np.ndarray:
    state = FtrlOptimizer.start(N_FEATURES)
    state[:, sparse_state["feature"].to_numpy()] = (
        sparse_state["z"].to_numpy(),
        sparse_state["n"].to_numpy(),
    )
    return state


def _train_epoch(
    shards: DataFrame,
    n_shards: int,
    optimizer: FtrlOptimizer,
    sparse_state: pa.Table | None,
) -> pa.Table:
    """Train each partition for one epoch from the same optimizer state and average the resulting states.

    Coordinates well below the L1 threshold are pruned to keep the state as sparse as the model.
    """
    broadcast_state = shards.sparkSession.sparkContext.broadcast(sparse_state)

    def train_partition(batches: Batches):
        state = (
            FtrlOptimizer.start(N_FEATURES)
            if broadcast_state.value is None
            else _to_dense_state(broadcast_state.value)
        )
        for chunk in chunks(batches):
            optimizer.learn(
                state, _extract_features(chunk["text"]), chunk["label"].to_numpy()
            )
        active_indices = np.append(
            np.flatnonzero(np.abs(state[0, :-1]) > optimizer.l1 / 4), N_FEATURES
        )
        yield active_indices, *state[:, active_indices]

    states = map_batches(shards, train_partition, "feature int, z double, n double")
    return (
        states.groupBy("feature")
        .agg(*((F.sum(name) / n_shards).alias(name) for name in ("z", "n")))
        .toArrow()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the classifier on document texts, using the binary ``toxic`` column of ``labels`` (1 = toxic).

    Null labels and labels without a matching document are ignored. A document with conflicting labels is treated as
    toxic. With no training examples, the model is empty and scores every text 0.5.
    """
    sample = sample_labels(labels, "toxic", config.max_examples)
    n_shards = max(1, -(-sample.count() // config.shard_examples))
    shards = (
        select_texts(docs)
        .join(broadcast(sample), "doc_id")
        .repartitionById(n_shards, pmod(F.hash("doc_id"), lit(n_shards)))
        .sortWithinPartitions(xxhash64("doc_id"))
        .persist()
    )
    try:
        sparse_state = None
        for _ in range(config.epochs):
            sparse_state = _train_epoch(shards, n_shards, config.learner, sparse_state)
    finally:
        shards.unpersist()
    weights = config.learner.weights(*_to_dense_state(sparse_state))
    features = np.flatnonzero(weights[:-1])
    return ToxicityModel(features, weights[features], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with a toxicity ``score`` from 0 to 1. Null or empty text gets the model's minimum score.

    Texts are not truncated. Rows with a null ID are dropped, and the rest are deduplicated by ID, keeping the text
    that sorts last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return select_texts(docs).select(
        "doc_id", model.probability(docs.sparkSession, col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Deduplicate documents by ID and keep those scoring below ``threshold``, preserving all columns.

    The score filter is skipped if the model has no feature weights.
    """
    docs = deduplicate_by_id(docs)
    if not len(model.features):
        return docs
    return docs.filter(
        model.probability(docs.sparkSession, text_or_empty()) < threshold
    )

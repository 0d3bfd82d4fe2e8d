"""Document quality classifier trained by co-training (Blum and Mitchell, 1998) on two feature views.

The content view uses word and suffix counts. The page view uses no lexical features, only metadata columns such as
the source, plus size and layout statistics. In each round, each view scores all unlabelled documents and passes its
most confident predictions to the other view as pseudo-labels. Finally, both views are calibrated on held-out labels
and their log-odds are summed.

The corpus is read once to build a feature table. Models are fitted on a bounded number of examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, tanh, xxhash64

from fairskies.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_row_indices,
    row_sums,
    to_binary,
    find_true_runs,
)
from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.ftrl import FtrlOptimizer, SparseRows, sigmoid
from fairskies.llm.inputs import sample_labels, deduplicate_by_id, text_or_empty
from fairskies.llm.storage import store, workspace
from fairskies.llm.words import TextBuffer
from fairskies.operators.frames import union_all

VIEWS = ("content", "page")

_FEATURE_BITS = 16
_ENDING_BYTES = 2
# Serialized layout of one feature. Counts saturate at the dtype's maximum.
_FEATURE_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("count", "<u2")])
# Each page statistic is binned on a log2 scale at a coarse and a fine resolution.
_BINS_PER_DOUBLING = (2, 8)
# One in this many labelled documents is held out for calibration.
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training configuration for the two views.

    Attributes:
        metadata: Metadata columns used by the page view. Missing columns are skipped.
        max_labelled: Maximum number of labelled documents to use.
        rounds: Number of rounds in which the views exchange pseudo-labels.
        labels_per_round: Increase in each view's pseudo-label budget per round, split by class proportion.
        min_confidence: Minimum calibrated probability for a pseudo-label.
        epochs: Number of passes over the training examples per fit.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    labels_per_round: int = 500
    min_confidence: float = 0.95
    epochs: int = 2
    learner: FtrlOptimizer = FtrlOptimizer(alpha=4.0, l2=0.01)


def _extract_page_features(
    texts: TextBuffer,
    starts: np.ndarray,
    content: SparseRows,
    metadata_hashes: pa.Array,
) -> SparseRows:
    n_bytes = np.diff(texts.bounds)
    n_words = np.diff(np.searchsorted(starts, texts.bounds)) + 1
    n_lines = row_sums(texts.data == ord("\n"), texts.bounds)
    lexical_diversity = (np.diff(content.bounds) + 1) / n_words
    log_stats = np.log2(
        [n_bytes, n_lines, n_words / n_lines, n_bytes / n_words, lexical_diversity]
    )
    bins = np.concatenate(
        [np.floor(log_stats * scale) for scale in _BINS_PER_DOUBLING]
    ).astype(np.int64)
    bin_ids = (bins * len(bins) + np.arange(len(bins))[:, None]).T
    hashes = np.hstack(
        [bin_ids, metadata_hashes.flatten().to_numpy().reshape(len(bin_ids), -1)]
    ).view(np.uint64)
    features = (mix64(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)
    return SparseRows.counting(
        np.indices(features.shape)[0].ravel(), features.ravel(), len(features)
    )


def _serialize_features(rows: SparseRows) -> pa.Array:
    entries = np.empty(len(rows.features), _FEATURE_ENTRY_DTYPE)
    entries["feature"], entries["count"] = rows.features, np.minimum(
        rows.values, np.iinfo(_FEATURE_ENTRY_DTYPE["count"]).max
    )
    return to_binary(entries, rows.bounds)


def _deserialize_features(column: pa.Array) -> SparseRows:
    """Decode to unit L2-norm rows, where each value is the square root of the feature's relative frequency."""
    entries, bounds = from_binary(column, _FEATURE_ENTRY_DTYPE)
    totals = row_sums(entries["count"], bounds)[sizes_to_row_indices(np.diff(bounds))]
    return SparseRows(entries["feature"], np.sqrt(entries["count"] / totals), bounds)


def _extract_view_features(batches: Batches):
    for chunk in chunks(batches):
        texts = TextBuffer(chunk["text"])
        starts, ends = find_true_runs(texts.is_visible())
        words = texts.words(starts, ends)
        suffixes = texts.words(np.maximum(starts, ends - _ENDING_BYTES), ends)
        features = np.concatenate(
            [words.buckets(_FEATURE_BITS), suffixes.buckets(_FEATURE_BITS)]
        )
        content = SparseRows.counting(np.tile(words.owners, 2), features, len(chunk))
        yield chunk["doc_id"], _serialize_features(content), _serialize_features(
            _extract_page_features(texts, starts, content, chunk["declared"])
        )


def _build_feature_table(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    hash_exprs = (
        xxhash64(lit(name), col(name).cast("string"))
        for name in metadata_cols
        if name in docs.columns
    )
    metadata_hashes = array(*hash_exprs).cast("array<long>").alias("declared")
    pages = deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text"), metadata_hashes
        )
    )
    return map_batches(
        pages, _extract_view_features, "doc_id long, content binary, page binary"
    )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999). With no labels, return the identity."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_params = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + params - identity_params
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
    return params


def _compute_margins(examples: pa.Table, view: str, weights: np.ndarray) -> np.ndarray:
    return _deserialize_features(examples[view].combine_chunks()).margins(weights)


def _fit_view(
    view: str, train_set: pa.Table, holdout: pa.Table, config: CoTrainingConfig
) -> np.ndarray:
    """Fit one view and return its weights, scaled so that its margins are calibrated log-odds."""
    state = FtrlOptimizer.start(1 << _FEATURE_BITS)
    shuffled = train_set.take(
        np.argsort(mix64(train_set["doc_id"].to_numpy().view(np.uint64)))
    ).to_batches()
    for _ in range(config.epochs):
        for chunk in chunks(shuffled, view):
            config.learner.learn(
                state, _deserialize_features(chunk[view]), chunk["label"].to_numpy()
            )
    weights = config.learner.weights(*state)
    slope, intercept = calibrate(
        _compute_margins(holdout, view, weights), holdout["label"].to_numpy()
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _predict_log_odds(features: DataFrame, models: dict[str, np.ndarray]) -> DataFrame:
    models_bc = features.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Batches):
        for chunk in chunks(batches, "content"):
            yield chunk["doc_id"], *(
                _deserialize_features(chunk[view]).margins(models_bc.value[view])
                for view in VIEWS
            )

    return map_batches(features, predict, "doc_id long, content double, page double")


def _select_pseudo_labels(
    log_odds: DataFrame, quotas: dict[int, int], min_confidence: float
) -> DataFrame:
    """Select the highest-confidence documents for each ``teacher`` view and ``label``."""
    min_log_odds = np.log(min_confidence / (1 - min_confidence))

    def select_most_confident(view: str, label: int) -> DataFrame:
        confidence = col(view) if label else -col(view)
        top_docs = (
            log_odds.filter(confidence >= min_log_odds)
            .orderBy(confidence.desc(), "doc_id")
            .limit(quotas[label])
        )
        return top_docs.select(
            "doc_id", lit(label).alias("label"), lit(view).alias("teacher")
        )

    return union_all(
        select_most_confident(view, label) for view in VIEWS for label in quotas
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on labelled (``quality`` of 0 or 1 in ``labels``) and unlabelled documents, then score them all.

    Null text is scored as empty text, and null metadata is treated as a regular value. Null labels and labels with no
    matching document are ignored, and conflicting labels resolve to 1. With no labels, every score is 0.5. Text is
    never truncated. Rows with a null id are dropped, and duplicate ids keep the row whose text sorts last.
    Other columns are ignored, and empty input produces an empty result.

    Returns:
        One row per document: ``doc_id``; ``score``, the probability that it is high quality; the per-view
        ``content_score`` and ``page_score``; and ``pseudo_labelled``, whether it was pseudo-labelled in the last round.
    """
    with workspace(docs.sparkSession) as stage:
        features = stage(_build_feature_table(docs, config.metadata))
        sampled_labels = broadcast(
            stage(sample_labels(labels, "quality", config.max_labelled))
        )
        is_holdout = (pmod(F.hash("doc_id"), lit(_CALIBRATION_MODULUS)) == 0).alias(
            "held_back"
        )
        labelled = (
            features.join(sampled_labels, "doc_id")
            .select("*", is_holdout)
            .toArrow()
            .sort_by("doc_id")
        )
        train_set = labelled.filter(~pc.field("held_back"))
        holdout = labelled.filter(pc.field("held_back"))
        positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)

        models = {view: _fit_view(view, train_set, holdout, config) for view in VIEWS}
        pseudo_labels = sampled_labels.limit(0)
        for round_number in range(1, config.rounds + 1):
            budget = round_number * config.labels_per_round
            quotas = {
                1: int(np.ceil(budget * positive_rate)),
                0: int(np.ceil(budget * (1 - positive_rate))),
            }
            predictions = stage(
                _predict_log_odds(
                    features.join(sampled_labels, "doc_id", "left_anti"), models
                )
            )
            pseudo_labels = stage(
                _select_pseudo_labels(predictions, quotas, config.min_confidence)
            )
            pseudo_examples = features.join(
                broadcast(pseudo_labels), "doc_id"
            ).toArrow()
            for view in VIEWS:
                train_data = [
                    train_set,
                    pseudo_examples.filter(pc.field("teacher") != view),
                ]
                models[view] = _fit_view(
                    view,
                    pa.concat_tables(train_data, promote_options="default"),
                    holdout,
                    config,
                )

        # The views are not independent, so recalibrate their summed log-odds.
        summed_margins = sum(
            _compute_margins(holdout, view, models[view]) for view in VIEWS
        )
        slope, intercept = calibrate(
            summed_margins, holdout["label"].to_numpy()
        ).tolist()
        margins = {
            "score": slope * (col("content") + col("page")) + intercept,
            **{f"{view}_score": col(view) for view in VIEWS},
        }
        train_data = broadcast(
            pseudo_labels.select("doc_id", lit(True).alias("taught")).distinct()
        )
        scored = _predict_log_odds(features, models).join(train_data, "doc_id", "left")
        score_cols = (
            (0.5 + 0.5 * tanh(margin / 2)).alias(name)
            for name, margin in margins.items()
        )
        return store(
            scored.select(
                "doc_id",
                *score_cols,
                col("taught").isNotNull().alias("pseudo_labelled"),
            )
        )

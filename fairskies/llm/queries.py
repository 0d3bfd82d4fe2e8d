"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, length, sha2

from fairskies.llm.cotraining import score_quality
from fairskies.llm.decontamination import contamination_report, find_leaks
from fairskies.llm.inputs import is_held_out, sample_labels, read_table
from fairskies.llm.line_dedup import deduplicate_lines
from fairskies.llm.near_duplicates import cluster_near_duplicates
from fairskies.llm.packing import tokenize_and_split, pack_pieces
from fairskies.llm.quality_rules import apply_quality_rules
from fairskies.llm.storage import store
from fairskies.llm.substring_dedup import remove_repeated_substrings
from fairskies.llm.token_shards import read_token_shards, write_token_shards
from fairskies.llm.tokenizing import tokenizer_file
from fairskies.llm.toxicity import score_toxicity, train_toxicity
from fairskies.llm.warc import read_archives, resolve_revisits, write_archives
from fairskies.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _format_predictions(scores: DataFrame) -> DataFrame:
    extra_columns = (name for name in scores.columns if name not in ("doc_id", "score"))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's payload size, digest and record metadata."""
    archive_dir = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    captures = store(
        read_archives(spark, archive_dir).withColumns(payload_columns).drop("payload")
    )
    return resolve_revisits(captures, list(payload_columns)).select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original_page_id").alias("refers_to"),
        "fault",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_labelled: int = 1_000_000
) -> DataFrame:
    """Apply the quality rules, using the positives among at most ``max_labelled`` labels as the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    positive_labels = sample_labels(
        training_labels(spark, data_dir), "quality", max_labelled
    ).filter("label = 1")
    return apply_quality_rules(
        docs, docs.join(broadcast(positive_labels), "doc_id", "left_semi")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using co-trained content and page classifiers."""
    return _format_predictions(
        score_quality(
            read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using only its text."""
    docs = read_table(spark, data_dir, "documents")
    return _format_predictions(
        score_toxicity(docs, train_toxicity(docs, training_labels(spark, data_dir)))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the matched item and its position."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, read them back, and return their offsets, sizes and checksums."""
    shard_dir = scratch_path(spark, "tokens")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file(TOKENIZER),
        END_ID,
    )
    return _with_checksum(read_token_shards(spark, shard_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), END_ID
    )
    return pack_pieces(_with_checksum(pieces))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of three.

    Blank lines are preserved, and lines under 16 characters require an exact match.
    """
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using weighted five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; report removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "aggregate(spans, bigint(length(kept)), (total, span) -> total + span.end - span.start) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


QUERIES = (
    warc_round_trip,
    quality_scores,
    benchmark_contamination,
    deduplicated_lines,
    token_round_trip,
    toxicity_scores,
    packed_sequences,
    near_duplicates,
    quality_verdicts,
    repeated_substrings,
)

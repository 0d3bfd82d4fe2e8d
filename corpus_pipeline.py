"""Corpus pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Every stage takes a SparkSession, the previous stage's output, and the data directory, from which it may read labels or
the benchmark. All stages except the last preserve their input columns, regardless of name. In every stage, null text is
treated as empty, long text is never truncated, rows with a null id are dropped, duplicate ids resolve to the maximum
text, ties are broken by the smaller id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fairskies.llm.decontamination import drop_contaminated
from fairskies.llm.inputs import read_table
from fairskies.llm.line_dedup import drop_repeated_lines
from fairskies.llm.near_duplicates import drop_near_duplicates
from fairskies.llm.packing import tokenize_and_split, pack_pieces
from fairskies.llm.queries import END_ID, TOKENIZER, training_labels
from fairskies.llm.storage import store, workspace
from fairskies.llm.tokenizing import tokenizer_file
from fairskies.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents emptied by this and recompute ``n_chars``."""
    return (
        drop_repeated_lines(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .to(docs.schema.toNullable())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ``ids``, checksum and sequence position."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(TOKENIZER), END_ID)
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as materialize:
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return store(final_stage_fn(spark, docs, sf_dir))

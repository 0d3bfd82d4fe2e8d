"""Corpus-wide word and n-gram counts in a fixed number of hash buckets."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairskies.llm.batches import Batches, chunks, map_batches
from fairskies.llm.words import Words


def bucket_counts(
    texts: DataFrame, extract_ngrams: Callable[[pa.Array], Iterable[Words]], bits: int
) -> np.ndarray:
    """Count the n-grams in each of ``2 ** bits`` hash buckets, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Batches):
        counts = np.zeros(1 << bits, np.int64)
        for chunk in chunks(batches):
            for ngrams in extract_ngrams(chunk["text"]):
                np.add.at(counts, ngrams.buckets(bits), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield nonempty_buckets, counts[nonempty_buckets]

    partial_counts = map_batches(
        texts.select("text"), count_partition, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts

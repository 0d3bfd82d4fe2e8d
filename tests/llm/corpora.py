"""Builders for small test corpora. All words, insults, junk text and corruption are synthetic."""

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ja ke li mo nu pé ri so tu vä wo".split()
_STOP_WORDS = "the of and to in is".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, mixing a few frequent stop words with many rare words."""
    rare_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)
    )
    return [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word for word in rare_words
    ]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(words(rng, count))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "xyzé😀"
) -> str:
    """Apply ``n_edits`` random character insertions, deletions or substitutions to ``text``."""
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


def documents(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a shuffled documents DataFrame in up to three partitions, using mapping keys or list indices as IDs."""
    rows = list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    return frame(
        spark, random.Random(0).sample(rows, len(rows)), DOCUMENTS_SCHEMA
    ).coalesce(3)

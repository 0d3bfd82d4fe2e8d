"""Document tokenization using a Hugging Face ``tokenizers`` tokenizer file."""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fairskies.llm.arrays import sizes_to_bounds, concat_ranges, to_binary
from fairskies.llm.batches import Batches, chunks
from fairskies.llm.words import TextBuffer

# Every encode call rehashes the cached words, so use large chunks and keep the cache small.
_CHUNK_BYTES = 6 << 20
_MAX_REMEMBERED_WORDS = 800_000
_MAX_REMEMBERED_IDS = 8_000_000

_PROBE = " It's  Twenty-one,\tthe 21st Day.\r\n\nof the\x0byear\x0c! 's \u0301é E\u0301t... I'LL,'s a.b,c  "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _pretokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with per-text offsets.

    Initial ASCII capitals are lowercased, and a period or comma after an ASCII letter starts a new word.
    """
    texts = TextBuffer(column)
    data, is_visible = texts.data, texts.is_visible()
    is_start = is_visible.copy()
    is_trailing_punct = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 0x20) - ord("a") < 26
    )
    is_start[1:] &= ~is_visible[:-1] | is_trailing_punct
    word_bytes = data[is_visible]
    starts = np.flatnonzero(is_start[is_visible])
    word_bytes[starts[word_bytes[starts] - ord("A") < 26]] += ord("a") - ord("A")
    words = to_binary(word_bytes, np.append(starts, len(word_bytes))).view(pa.string())
    return words, np.searchsorted(np.flatnonzero(is_start), texts.bounds)


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for id_list in id_lists:
        ids.extend(id_list)
        bounds.append(len(ids))
    return np.array(ids, np.uint32), np.array(bounds)


class WordCachingTokenizer:
    """Tokenizer wrapper that caches token IDs per word and produces the same IDs as the underlying tokenizer.

    Caching is only valid for tokenizers that ignore case and whitespace. Others are detected with a probe string and
    fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = _flatten_token_ids([])

        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [_PROBE, *(f"{token} {token.capitalize()}" for token in added_tokens)]
        )
        ids_per_word = self._ask_by_word(_pretokenize(pa.array([probe]))[0])
        self._by_word = np.array_equal(
            _flatten_token_ids(ids_per_word)[0], self._ask(probe)
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ask_by_word(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield the token IDs of each word.

        Words made of lowercase ASCII letters skip normalization and pre-tokenization, which dominate encoding time.
        """
        tokenize = self._tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            is_ascii_lower = word.isascii() and word.isalpha() and word.islower()
            yield (
                [token.id for token in tokenize(word)]
                if is_ascii_lower
                else self._ask(word)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. ``texts`` must not contain nulls."""
        if not self._by_word:
            return _flatten_token_ids(map(self._ask, texts.to_pylist()))
        words, word_bounds = _pretokenize(texts)
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids, new_bounds = _flatten_token_ids(
            self._ask_by_word(encoded.dictionary[n_cached:])
        )
        ids = np.concatenate([self._ids, new_ids])
        bounds = np.concatenate([self._bounds[:-1], new_bounds + len(self._ids)])

        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        n_keep = min(
            _MAX_REMEMBERED_WORDS,
            np.searchsorted(bounds, _MAX_REMEMBERED_IDS, "right") - 1,
        )
        self._words, self._ids, self._bounds = (
            encoded.dictionary[:n_keep],
            ids[: bounds[n_keep]],
            bounds[: n_keep + 1],
        )

        word_indices = encoded.indices[n_cached:].to_numpy()
        starts = bounds[word_indices]
        sizes = bounds[1:][word_indices] - starts
        return ids[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)[word_bounds]


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> WordCachingTokenizer:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachingTokenizer(definition)


class DocumentEncoder:
    """Tokenizes documents in Spark tasks. The driver broadcasts the tokenizer file, so executors need no local copy.

    Args:
        end_id: End-of-document token ID. Appended to every document, so even an empty one has a token.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def __call__(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token IDs and per-document offsets for each chunk of documents."""
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            ids, bounds = _get_worker_tokenizer(self._definition.value).encode(
                chunk["text"]
            )
            terminated_ids = np.insert(ids, bounds[1:], self._end_id).astype(
                "<u4", copy=False
            )
            yield chunk["doc_id"].to_numpy(), terminated_ids, bounds + np.arange(
                len(bounds)
            )

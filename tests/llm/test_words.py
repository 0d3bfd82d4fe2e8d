"""Tests for word hashing against a regex reference, and for the rebatching and shuffle serialization helpers."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fairskies.llm import parcels
from fairskies.llm.batches import chunks, rebatch_by_key
from fairskies.llm.words import plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ1 \t\n\x0b\x00\x1c,— ́字😀", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    for tokenize, pattern, normalize in [
        (spaced_words, r"[^ \t-\r]+", str),
        (plain_words, r"[\p{L}\p{M}\p{N}]+", str.lower),
    ]:
        expected = [regex.findall(pattern, normalize(text or "")) for text in texts]
        actual = tokenize(pa.array(["skipped", *texts])[1:])
        assert actual.counts.tolist() == list(map(len, expected))
        pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
        assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes.tolist()))


def test_ngrams_respect_text_boundaries_and_depend_on_order_and_gaps():
    words = spaced_words(pa.array(["a b a b", "a", "b a"]))
    (ab, ba, ab_again, ba_again), skip_grams = words.grams((0, 1)).hashes, words.grams(
        (0, 2)
    )
    assert ab == ab_again != ba == ba_again
    assert skip_grams.counts.tolist() == [2, 0, 0] and not {ab, ba} & set(
        skip_grams.hashes
    )


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4]
    batch = pa.record_batch({"key": keys, "text": ["word"] * len(keys)})
    assert [len(chunk) for chunk in chunks([batch, batch[:0]], size=10)] == [2] * 5
    rebatched_keys = [
        chunk["key"].to_pylist()
        for chunk in rebatch_by_key(chunks([batch], size=10), "key")
    ]
    assert rebatched_keys == [[1] * 5, [2], [3, 3], [4, 4]]


def test_pack_round_trips_int64_extremes_and_compresses_sequential_values():
    extremes = np.array([[-(2**63), 2**63 - 1, -1, 0]] * 2)
    for table in (extremes, extremes[:, :0]):
        np.testing.assert_array_equal(
            parcels.unpack(parcels.pack(table, n_random=1)), table
        )
    assert len(parcels.pack(np.arange(10**15, 10**15 + 100_000)[None])) < 200

"""Tests for token IDs against the tokenizers library, and for lossless range coder and shard round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fairskies.llm import queries, range_coder, tokenizing
from fairskies.llm.inputs import read_table
from fairskies.llm.token_shards import (
    CorruptShardError,
    read_block,
    read_token_shards,
    write_token_shards,
)
from fairskies.llm.tokenizing import WordCachingTokenizer, tokenizer_file
from tests.comparing import settings, values
from tests.llm.corpora import documents, generate_text


def build_token_stream(
    texts: dict[int, str | None], tokenizer_path: str
) -> list[tuple]:
    """Return (doc_id, start offset, token count, token IDs as bytes) for each document."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 300)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(1)
    caching_tokenizer = WordCachingTokenizer(reference_tokenizer.to_str())
    fragments = [
        *"aEΣİß1'.!\0\x1c\x85 ́ 字😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        *"    \t\n\x0b\x0c\r",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)
        ]
        ids, offsets = caching_tokenizer.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("size", [0, 1, 2, 511, 512, 513, 200_000])
def test_range_coder_round_trips_arbitrary_ids(size):
    rng = np.random.default_rng(size)
    for ids in (
        np.zeros(size),
        rng.integers(0, 2**32, size),
        rng.zipf(1.3, size) % 50_000,
        np.arange(size) % 7,
    ):
        ids = ids.astype("<u4")
        np.testing.assert_array_equal(range_coder.decode(range_coder.encode(ids)), ids)


@pytest.mark.parametrize("order", [1, 2])
def test_range_coder_uses_context_to_compress_markov_source(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 32, (32,) * order)
    ids = [0, 0]
    for noise_id in np.where(
        rng.random(200_000) < 0.1, rng.integers(0, 32, 200_000), -1
    ).tolist():
        ids.append(transitions[tuple(ids[-order:])] if noise_id < 0 else noise_id)
    # Without context modelling each ID takes about 5 bits; the source entropy is 0.95 bits per ID.
    assert 8 * len(range_coder.encode(np.array(ids, "<u4"))) / len(ids) < 1.3


def test_multi_block_shards_preserve_document_order(spark, tokenizer_path, tmp_path):
    rng = random.Random(2)
    texts = {doc_id: generate_text(rng, rng.randrange(80)) for doc_id in range(-40, 40)}
    texts |= {50: None, 51: "", 52: generate_text(rng, 50_000), 2**62: "last"}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_shards(
            documents(spark, texts),
            str(tmp_path),
            tokenizer_path,
            end_id=1,
            block_ids=1500,
        )
    assert len(list(tmp_path.glob("*.tokens"))) == 3
    assert values(read_token_shards(spark, str(tmp_path))) == build_token_stream(
        texts, tokenizer_path
    )


def test_detects_corruption_at_any_offset_in_block(spark, tokenizer_path, tmp_path):
    write_token_shards(
        documents(spark, ["a few words", "and more"]),
        str(tmp_path),
        tokenizer_path,
        end_id=1,
    )
    (shard,) = tmp_path.glob("*.tokens")
    original = shard.read_bytes()
    assert read_block(str(shard), 0)[0].tolist() == [0, 1]
    # Simulate corruption with a bit flip or a truncation at every byte offset.
    for offset in range(len(original)):
        for corrupted in (
            original[:offset] + bytes([original[offset] ^ 4]) + original[offset + 1 :],
            original[:offset],
        ):
            shard.write_bytes(corrupted)
            with pytest.raises(CorruptShardError):
                read_block(str(shard), 0)


def test_sample_document_round_trip_matches_reference_tokenizer(
    spark, sample_dir, tokenizer_path
):
    texts = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in build_token_stream(texts, tokenizer_path)
    ]
    assert values(queries.token_round_trip(spark, sample_dir)) == expected

"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import partial
from itertools import batched, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemill.llm.batches import lengths_to_bounds, pack_rows, unpack_rows

EOS_TOKEN_ID = 0

# Token ids are serialised to binary values as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Per-worker cache limits: the number of chunks and the maximum bytes per chunk. A full cache uses about 90 MB.
_CACHED_CHUNKS, _CACHED_CHUNK_BYTES = 600_000, 32
_CHUNKS_PER_RUN, _RUNS_PER_CALL = 32, 128

_SPACE_BYTE = ord(" ")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a getter that lazily creates one encoder per Python worker."""
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> CachingEncoder:
        # A worker deserialises a broadcast only once, so its later tasks reuse the encoder cached here.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class CachingEncoder:
    """Tokenizer wrapper that caches frequent words and produces exactly the same token ids.

    A byte-level tokenizer never merges across the boundary before a word's leading space, or between a letter and a
    following ASCII non-letter. Texts are split into chunks at those boundaries and each chunk's token ids are cached.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                for t in added_tokens
            )
        )
        self._added_tokens = re.compile(
            b"|".join(re.escape(token["content"].encode()) for token in added_tokens)
            or b"^$"
        )
        self._opens_word = np.arange(256) > _SPACE_BYTE
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False

        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths.update(
            {token["id"]: len(token["content"].encode()) for token in added_tokens}
        )
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``EOS_TOKEN_ID`` to each; return the flat ids and per-text bounds."""
        ids, bounds = (
            self._by_chunks(texts) if self._splits_at_words else self._whole(texts)
        )
        return np.insert(ids, bounds[1:], EOS_TOKEN_ID), bounds + np.arange(len(bounds))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_bounds([len(ids) for ids in id_lists])

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = unpack_rows(texts, "u1")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == _SPACE_BYTE) & self._opens_word[data[1:]]
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for match in self._added_tokens.finditer(data):
            is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_bounds] = True

        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = pack_rows(data, chunk_bounds).dictionary_encode()
        ids, id_bounds = unpack_rows(
            self._cached_ids(chunks.dictionary).take(chunks.indices), TOKEN_ID_DTYPE
        )
        return ids, id_bounds[np.searchsorted(chunk_bounds, text_bounds)]

    def _cached_ids(self, chunks: pa.Array) -> pa.Array:
        if len(self._cache) > _CACHED_CHUNKS:
            # Frequent chunks tend to be cached first, so evict the newer half.
            self._cache = dict(islice(self._cache.items(), _CACHED_CHUNKS // 2))
        keys = chunks.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._cache.get, keys)), pa.binary())
        if not cached_ids.null_count:
            return cached_ids
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_ids = self._fresh_ids(chunks.filter(is_miss))
        is_cacheable = (
            pc.binary_length(chunks).to_numpy()[is_miss] <= _CACHED_CHUNK_BYTES
        )
        self._cache.update(
            zip(
                keys[is_miss][is_cacheable],
                new_ids.to_numpy(zero_copy_only=False)[is_cacheable],
                strict=True,
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _fresh_ids(self, chunks: pa.Array) -> pa.Array:
        """Batch-encode chunks, concatenating them where safe, then split the ids back into chunks by byte offset."""
        data, bounds = unpack_rows(chunks, "u1")
        starts = bounds[:-1]
        continues_run = (data[starts] == _SPACE_BYTE) & self._opens_word[
            data[np.minimum(starts + 1, bounds[1:] - 1)]
        ]
        continues_run[::_CHUNKS_PER_RUN] = False
        runs = (
            pack_rows(data, np.append(starts[~continues_run], len(data)))
            .view(pa.string())
            .to_pylist()
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.concatenate(
            [
                np.array(encode([list(batch)])[0].ids, TOKEN_ID_DTYPE)
                for batch in batched(runs, _RUNS_PER_CALL)
            ]
        )
        return pack_rows(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )

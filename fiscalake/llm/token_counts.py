"""Cached token counting, so each distinct text is encoded only once per tokenizer."""

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.llm.corpus import filter_by_doc_ids, prepare_texts
from fiscalake.llm.words import SMALL_CHUNK_BYTES, sizes_to_offsets, split_batches
from fiscalake.operators.totals import group_for_lookup
from fiscalake.scratch import materialize
from fiscalake.sinks.table import Table

DEFAULT_TOKENIZER = "piece_bpe_32k.model"

# Tokenizer library for each vocabulary file extension.
_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}

# SentencePiece replaces spaces with this marker and prepends one to every text.
_SPACE_MARK = "▁"
_WORD_SEPARATOR = re.compile(f" (?<=[^ {_SPACE_MARK}] )(?!\\Z)")

# Number of slots in each task's cache of per-word token counts.
_WORD_CACHE_SIZE = 1 << 21

TokenCounter = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """Holds the contents of a vocabulary file, so only the driver needs access to the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | PathLike | None = None) -> "Tokenizer":
        """Load a `.model` or `.json` file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is none of {', '.join(_LIBRARIES)}")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the library name, library version and vocabulary."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def counter(self) -> TokenCounter:
        """Return a function that counts tokens per text, without special tokens or truncation."""
        return {
            "sentencepiece": _build_sentencepiece_counter,
            "tokenizers": _build_json_counter,
        }[self.library](self.content)


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: Table,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` for each document; both are 0 for null or empty text.

    `cache` is keyed by tokenizer digest and text digest. One text is encoded per missing digest, and
    the new counts are appended to the cache in a single write. Only digests are grouped, so heavily
    duplicated texts stay cheap. Duplicate cache entries are deduplicated on read.

    Texts are normalised before hashing and counting. By default this only replaces null with an empty
    string, because any further change (via `normalise`) can affect the counts. Null ids, duplicate ids
    and extra columns are handled as in `prepare_texts`.
    """
    texts = prepare_texts(documents)
    if normalise:
        texts = texts.withColumn(
            "text", F.coalesce(normalise(F.col("text")), F.lit(""))
        )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.select("doc_id", F.octet_length("text").alias("n_bytes"), digest),
        "digests",
    )

    def read_cached_counts() -> DataFrame:
        entries = cache.read().where(F.col("tokenizer") == tokenizer.digest)
        return group_for_lookup(
            entries, ["digest"], F.min("n_tokens").alias("n_tokens")
        )

    cache_misses = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if cache.exists():
        cache_misses = materialize(
            cache_misses.join(read_cached_counts(), "digest", "left_anti").select(
                "doc_id"
            ),
            "misses",
        )
    if not cache.exists() or not cache_misses.isEmpty():
        new_counts = _compute_token_counts(
            filter_by_doc_ids(texts, cache_misses).select(digest, "text"), tokenizer
        )
        cache.append(new_counts.withColumn("tokenizer", F.lit(tokenizer.digest)))
    return digests.join(read_cached_counts(), "digest").select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    library = tokenizer.library
    broadcast_content = texts.sparkSession.sparkContext.broadcast(tokenizer.content)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for chunk in split_batches(batches, SMALL_CHUNK_BYTES):
            counter = counter or Tokenizer(library, broadcast_content.value).counter()
            counts = pa.array(counter(chunk["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"digest": chunk["digest"], "n_tokens": counts})

    return texts.mapInArrow(count_batch_tokens, "digest binary, n_tokens long")


def _build_json_counter(content: bytes) -> TokenCounter:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        len(model.encode(text, add_special_tokens=False)) for text in texts
    ]


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def count(texts: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(texts, num_threads=1)]

    # Per-word counting is only valid if normalisation preserves the text and no piece spans a word boundary.
    probe = " A  ﬁ\t é\n "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    pieces = model.id_to_piece(list(range(len(model))))
    has_multiword_pieces = any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
    return (
        _with_word_cache(count)
        if preserves_text and not has_multiword_pieces
        else count
    )


def _with_word_cache(counter: TokenCounter) -> TokenCounter:
    """Wrap `counter` to encode only uncached words. The prepended marker replaces the space lost in splitting.

    The cache is a fixed-size table keyed by 64-bit word hashes. A slot collision evicts the existing entry.
    """
    cached_hashes = np.zeros(_WORD_CACHE_SIZE, np.int64)
    cached_counts = np.zeros(_WORD_CACHE_SIZE, np.int32)

    def count_with_cache(texts: list[str]) -> list[int]:
        words_per_text = [_WORD_SEPARATOR.split(text) for text in texts]
        words = list(chain.from_iterable(words_per_text))
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        slots = hashes % _WORD_CACHE_SIZE
        counts = cached_counts[slots]
        miss_indices = np.flatnonzero(cached_hashes[slots] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[miss_indices], return_index=True, return_inverse=True
        )
        new_counts = np.array(
            counter([words[i] for i in miss_indices[first_indices].tolist()]), np.int32
        )
        counts[miss_indices] = new_counts[inverse]
        insert_slots, insert_indices = np.unique(
            new_hashes % _WORD_CACHE_SIZE, return_index=True
        )
        cached_hashes[insert_slots], cached_counts[insert_slots] = (
            new_hashes[insert_indices],
            new_counts[insert_indices],
        )
        return np.diff(
            sizes_to_offsets(counts)[
                sizes_to_offsets(np.array([len(text) for text in words_per_text]))
            ]
        ).tolist()

    return count_with_cache

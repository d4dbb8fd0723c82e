"""Tokenize text with a pretrained subword vocabulary, caching results so each distinct word is encoded once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mainwatch.functions.batches import lengths_to_offsets, concat_ranges
from mainwatch.llm.arrays import factorize, segment_sums
from mainwatch.llm.words import WordSpans, to_bytes_list
from mainwatch.sources.filesystem import StoragePath

MAX_CACHED_WORDS = 2_000_000

_WORDS_PER_CALL = 256
_SEPARATOR = "`"
# Rank files have no pre-tokenizer pattern. This one splits text into bounded runs of letters, digits or other symbols.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"


def get_vocabulary_path(name: str) -> str:
    """Return the URI of a vocabulary file in the local directory given by ``TOKENIZER_DIR``."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


class Vocabulary:
    """A ``tokenizers`` JSON file or a ``.tiktoken`` rank file, read once and broadcast to the executors."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._kind = _TiktokenEncoder if uri.endswith(".tiktoken") else _JsonEncoder
        content = StoragePath(spark, uri).read()
        self._content = spark.sparkContext.broadcast(content)
        self.size = _get_cached_encoder(self._kind, content).size

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose word cache persists across tasks."""
        return _get_cached_encoder(self._kind, self._content.value)


def id_type(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def append_eos(
    ids: np.ndarray, lengths: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids, and return the ids and their offsets."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths_to_offsets(lengths + 1)


@lru_cache(maxsize=1)
def _get_cached_encoder(kind: type[Encoder], content: bytes) -> Encoder:
    return kind(content)


class Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    size: int

    def __init__(self) -> None:
        self._forget()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each full text with the underlying tokenizer."""
        encoded = [
            self._encode(text.decode(errors="replace")) for text in to_bytes_list(texts)
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def encode_words(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, caching up to ``MAX_CACHED_WORDS`` words keyed by their 64-bit hashes.

        For tokenizers that discard whitespace, this matches ``encode_texts`` at a fraction of the cost.
        """
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        unique_idx, codes = factorize(words.hashes)
        self._remember(words, unique_idx)
        spans = self._spans[
            np.searchsorted(self._hashes, words.hashes[unique_idx])
        ].take(codes, axis=0)
        return self._ids[concat_ranges(spans[:, 0], spans[:, 1])], segment_sums(
            spans[:, 1], words.offsets
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._spans = np.empty((0, 2), np.int32)

    def _remember(self, words: WordSpans, unique_idx: np.ndarray) -> None:
        hashes = words.hashes[unique_idx]
        cache_idx = np.searchsorted(self._hashes, hashes)
        is_new = (
            self._hashes.take(cache_idx, mode="clip") != hashes
            if len(self._hashes)
            else np.ones(len(hashes), bool)
        )
        encoded = [
            self._encode_each(batch)
            for batch in batched(words.spelled(unique_idx[is_new]), _WORDS_PER_CALL)
        ]
        if encoded:
            ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
            spans = np.column_stack(
                [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
            )
            self._hashes = np.insert(self._hashes, cache_idx[is_new], hashes[is_new])
            self._spans = np.insert(self._spans, cache_idx[is_new], spans, axis=0)
            self._ids = np.concatenate([self._ids, ids])

    def _encode(self, text: str) -> list[int]:
        raise NotImplementedError

    def _encode_each(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode(_SEPARATOR)
        self.size = self._tokenizer.get_vocab_size()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one tokenizer call, with a separator after each word.

        Falls back to one call per word if the separator's token id also appears elsewhere in the output.
        """
        joined = f" {_SEPARATOR} ".encode().join([*words, b""])
        ids = np.array(self._encode(joined.decode(errors="replace")), np.uint32)
        separator_idx = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_idx) != len(words):
            return self.encode_texts(pa.array(words))
        return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1


class _TiktokenEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.size = max(ranks.values()) + 1
        self._begins_word = np.zeros(self.size, bool)
        self._begins_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def _encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def _encode_each(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word with a single leading space."""
        ids = np.array(
            self._encode(b" ".join([b"", *words]).decode(errors="replace")), np.uint32
        )
        return ids, np.diff(np.flatnonzero(self._begins_word[ids]), append=len(ids))

"""Tokenize documents and split their token IDs into chunks that fit in a training sequence."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, posexplode
from tokenizers import Tokenizer

from tallymill.llm.words import (
    EncodedWords,
    to_list_array,
    regex_mask,
    lengths_to_offsets,
    to_struct_array,
    iter_slices,
)

# Token IDs are stored as binary, which Spark transfers much faster than arrays and data loaders can map directly.
TOKEN_DTYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000
_SPACING_SAMPLE = " It's 12  o'clock,\tsaid\r\nthe\vcafé\f. \n\n"
_PROSE_SAMPLE = "The McCoy, I. Ok, TOKENISERS. Déjà, x."
_LOWER_CASE_SAMPLE = [
    "the",
    "tokenisers",
    "cannot",
    string.ascii_lowercase,
    *string.ascii_lowercase,
]
_PLAIN_WORD = r"^\pL+[.,]?$"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id`` and split the IDs into chunks of at most ``max_tokens``.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). The tokenizer file is read on the driver and sent to the executors.

    Null or empty text produces one chunk containing only ``eos_id``. Every row is treated as a document, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    # Disable any truncation or padding configured in the file, since they would drop or add tokens.
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    tokenizer_json = json.dumps(config)

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Tokenizer.from_str(tokenizer_json))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _chunk_token_ids(*encoder.encode(text_slice), eos_id, max_tokens)
                    for text_slice in iter_slices(texts)
                ]
            )

    tokenize_udf = arrow_udf(
        tokenize_batches, "doc_tokens long, pieces array<binary>"
    ).asNondeterministic()
    tokenized = docs.select("doc_id", tokenize_udf("text").alias("tokens"))
    return tokenized.select(
        "doc_id", "tokens.doc_tokens", posexplode("tokens.pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


class Encoder:
    """Batch encoder that caches token IDs per word when the tokenizer treats whitespace only as a separator.

    If the tokenizer also ignores case and splits on punctuation, ``Word``, ``word,`` and ``word.`` share a cache entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        word_encoding = tokenizer.encode(
            _SPACING_SAMPLE.split(), is_pretokenized=True, add_special_tokens=False
        )
        self.ignores_spacing = word_encoding.ids == self._ids(_SPACING_SAMPLE).tolist()
        normalized = " ".join(
            _normalize_plain_words(pa.array(_PROSE_SAMPLE.split())).tolist()
        )
        self.ignores_style = (
            self._ids(normalized).tolist() == self._ids(_PROSE_SAMPLE).tolist()
        )
        self.for_lower_case = _strip_noop_steps(tokenizer)
        self.words = pa.array([], pa.string())
        self.spellings = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of the text boundaries."""
        if not self.ignores_spacing:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        words = EncodedWords.of(texts)
        pretokens = EncodedWords.of(
            _normalize_plain_words(words.vocabulary)
            if self.ignores_style
            else words.vocabulary
        )
        vocab_token_ids = to_list_array(
            *_concat_token_ids(
                self._spell(pretokens.vocabulary.cast(pa.string())), pretokens
            )
        )
        return _concat_token_ids(vocab_token_ids, words)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def _spell(self, vocabulary: pa.Array) -> pa.ListArray:
        # Arrow builds its hash table from the second argument, so pass the much smaller array there.
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        words = [self.words]
        token_ids = [self.spellings]
        is_lower_case = regex_mask(vocabulary, "^[a-z]+$")
        for tokenizer, mask in (
            (self.for_lower_case, is_lower_case),
            (self.tokenizer, ~is_lower_case),
        ):
            is_cache_miss = mask & (cache_indices < 0)
            cache_indices[is_cache_miss] = sum(map(len, words)) + np.arange(
                is_cache_miss.sum()
            )
            words.append(vocabulary.filter(is_cache_miss))
            token_ids.extend(_tokenize_words(tokenizer, words[-1]))
        words = pa.concat_arrays(words)
        token_ids = pa.concat_arrays(token_ids)
        self.words, self.spellings = (
            words[:MAX_CACHED_WORDS],
            token_ids[:MAX_CACHED_WORDS],
        )
        return token_ids.take(cache_indices)


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.ListArray]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        yield to_list_array(
            np.array(encoding.ids, TOKEN_DTYPE), lengths_to_offsets(lengths)
        )


def _strip_noop_steps(tokenizer: Tokenizer) -> Tokenizer:
    """Return a model-only tokenizer (twice as fast) if preprocessing is a no-op for a-z words, else the original."""
    model_only = Tokenizer(tokenizer.model)
    full_ids, model_only_ids = (
        next(_tokenize_words(variant, pa.array(_LOWER_CASE_SAMPLE)))
        for variant in (tokenizer, model_only)
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        model_only if full_ids == model_only_ids and not has_added_words else tokenizer
    )


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before a trailing comma or period in words matching ``_PLAIN_WORD``."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
    )
    return pc.if_else(regex_mask(words, _PLAIN_WORD), normalized, words)


def _concat_token_ids(
    vocab_token_ids: pa.ListArray, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's token IDs and return the concatenated IDs and the offsets of the text boundaries."""
    word_token_ids = vocab_token_ids.take(words.codes)
    return word_token_ids.values.to_numpy(), word_token_ids.offsets.to_numpy()[
        words.offsets
    ].astype(np.int64)


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int, max_tokens: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_tokens)
    chunk_offsets = lengths_to_offsets(n_chunks)
    chunk_lengths = np.full(chunk_offsets[-1], max_tokens)
    chunk_lengths[chunk_offsets[1:] - 1] = doc_lengths - (n_chunks - 1) * max_tokens
    byte_offsets = pa.array(
        lengths_to_offsets(chunk_lengths) * TOKEN_DTYPE.itemsize, pa.int32()
    )
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_lengths),
        [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
    )
    return to_struct_array(
        {"doc_tokens": doc_lengths, "pieces": to_list_array(chunks, chunk_offsets)}
    )

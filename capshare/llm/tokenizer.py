"""Tokenization with a ``tokenizers`` file, encoding each distinct pre-token only once.

BPE never merges across pre-token boundaries, and pre-tokens repeat heavily in a corpus. This module splits texts at the
byte level, only where a boundary is guaranteed: between a word and the space, newline or punctuation that follows it.
The library splits any remaining spans, such as mixed digits and letters. It also handles all normalisation and special
token matching, so the token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from capshare.llm.arrays import from_bytes, from_lists, to_bytes, to_lists
from capshare.llm.terms import Terms
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Maximum total size, in bytes, of the pre-tokens in an encoder's cache.
REMEMBERED_BYTES = 8 << 20
# Batch pre-tokens to amortise per-call overhead. No pre-token can contain the separator, since it would be split.
_PRE_TOKENS_PER_CALL, _SEPARATOR = 256, "~ ^"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;=?@"
_PROBE_TEXT = 'It\'s one,  two.\nThree!\n\n  "Four" (5x)\tcafé: né \n日本 語 a-b c/d e=f@g; h?\r\nEnd. '


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[tuple[str, dict]]:
    """Load and broadcast a tokenizer definition. Relative paths resolve against ``TOKENIZER_DIR``, if set.

    Raises ``ValueError`` if tokens can span word boundaries, as in a tokenizer without a pre-tokenizer.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(definition)
    probe = _PROBE_TEXT + " ".join(
        token.content for token in reference.get_added_tokens_decoder().values()
    )
    if (
        Encoder(definition).encode(pa.array([probe]))[0].tolist()
        != reference.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not encode words independently of each other")
    return spark.sparkContext.broadcast((definition, {}))


def get_encoder(
    tokenizer: Broadcast[tuple[str, dict]], special_strings_as_text: bool = False
) -> Encoder:
    """Return this process's encoder, stored on the broadcast value so later tasks on the worker reuse its cache."""
    definition, encoders = tokenizer.value
    if special_strings_as_text not in encoders:
        encoders[special_strings_as_text] = Encoder(definition, special_strings_as_text)
    return encoders[special_strings_as_text]


def split_into_pre_tokens(texts: pa.Array) -> Terms:
    """Split texts losslessly into spans that can be encoded independently. Nulls are treated as empty strings."""
    data, offsets = from_bytes(texts, np.uint8)
    padded = np.pad(data, 3)
    prev3 = padded[:-6]
    prev2 = padded[1:-5]
    prev1 = padded[2:-4]
    # In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 and E3.
    after_non_space = (
        _in_range(prev1, 0x21, 0x7E)
        | _in_range(prev2, 0xC3, 0xDF)
        | _in_range(prev3, 0xE4, 0xEF)
    )
    after_non_space |= prev3 == 0xE0
    line_ends = after_non_space & (data == ord("\n"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = line_ends | after_non_space & (data == ord(" "))
    is_boundary[1:-1] |= line_ends[:-1] & (
        _in_range(data[1:], 0x41, 0x7A) | _in_range(data[1:], 0xC3, 0xDF)
    )
    candidates = np.flatnonzero(
        _in_range(data, 0x21, 0x40) & _in_range(prev1 | 0x20, ord("a"), ord("z"))
    )
    is_boundary[candidates[np.isin(data[candidates], list(_PUNCTUATION))]] = True
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return Terms.of(
        to_bytes(data, starts, pa.string()), np.searchsorted(starts, offsets)
    )


class Encoder:
    """Per-worker tokenizer with a pre-token cache. Does not add special tokens, truncate or pad."""

    def __init__(self, definition: str, special_strings_as_text: bool = False) -> None:
        # Spark allocates a single core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_strings_as_text
        self.size = self.tokenizer.get_vocab_size()
        self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator = self.tokenizer.token_to_id(_SEPARATOR)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. Only uncached pre-tokens are passed to the tokenizer."""
        terms = split_into_pre_tokens(texts)
        # Probe the batch vocabulary with the cached terms: it is the smaller side, so its hash table is smaller.
        codes = pc.index_in(self._known, terms.vocabulary)
        cache_indices = np.full(len(terms.vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
        uncached = terms.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, to_lists(*self.encode_each(uncached))])
        if self._known.nbytes + uncached.nbytes <= REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return terms.spell(*from_lists(ids.take(cache_indices)))

    def encode_each(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's token ids as a ragged array, bypassing the cache."""
        strings = pre_tokens.to_numpy(zero_copy_only=False)
        chunks = [np.empty(0, np.int32)]
        for start in range(0, len(strings), _PRE_TOKENS_PER_CALL):
            joined = (
                _SEPARATOR.join(strings[start : start + _PRE_TOKENS_PER_CALL])
                + _SEPARATOR
            )
            (encoding,) = self.tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(chunks)
        ends = np.flatnonzero(ids == self._separator)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)

"""Tokenize batches of texts into dictionary-encoded terms, so that expensive work runs once per distinct term."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from capshare.llm.arrays import (
    byte_lengths,
    extend_hashes,
    list_bounds,
    prefix_sums,
    slices_by_size,
    take_lists,
)
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

_CHUNK_BYTES = 256 << 10


class Terms(NamedTuple):
    """Tokenized texts, stored as a ragged array of ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> Terms:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def spell(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a list of values per vocabulary term, return each text's concatenated values as a ragged array."""
        expanded, starts = take_lists(values, offsets, self.codes)
        return expanded, starts[self.bounds]

    def refine(self, subterms: Terms) -> Terms:
        """Given the subterms of each vocabulary term, return the texts split into those subterms."""
        return Terms(subterms.vocabulary, *self.spell(subterms.codes, subterms.bounds))


def split_on_spaces(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, dropping empty tokens. A null text yields no tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = byte_lengths(tokens) > 0
    return Terms.of(
        tokens if non_empty.all() else tokens.filter(non_empty),
        prefix_sums(non_empty)[list_bounds(token_lists)],
    )


def split_into_words(texts: pa.Array, characters: str = r"\pL") -> Terms:
    """Split texts into lowercase runs of ``characters`` (letters by default), keeping their combining marks."""
    tokens = split_on_spaces(texts)
    return tokens.refine(split_short_strings(tokens.vocabulary, characters))


def split_short_strings(strings: pa.Array, characters: str = r"\pL") -> Terms:
    """Like ``split_into_words``, but for short strings that rarely repeat."""
    separator_pattern = rf"[^{characters}\pM]\pM*|^\pM+"
    return split_on_spaces(
        pc.replace_substring_regex(pc.utf8_lower(strings), separator_pattern, " ")
    )


def chunk_vocabulary(vocabulary: pa.Array) -> Iterator[slice]:
    """Split a vocabulary into slices small enough for operations that use about 100 bytes per character."""
    return slices_by_size(byte_lengths(vocabulary) + 1, _CHUNK_BYTES)


def hash_terms(terms: pa.Array) -> np.ndarray:
    chunks = (
        terms[chunk].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        for chunk in chunk_vocabulary(terms)
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(chunks)),
        np.uint64,
        len(terms),
    )


def hash_ngrams(term_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` consecutive terms."""
    num_ngrams = max(len(term_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = extend_hashes(
            ngram_hashes, term_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes

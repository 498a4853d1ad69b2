"""Split texts into words on ASCII whitespace, and dictionary-encode and hash those words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.ragged import RaggedArray


class Words(NamedTuple):
    """A dictionary-encoded batch: its distinct words, and each text as indices into that array.

    This lets per-word computations run once per distinct word in the batch.
    """

    distinct: pa.StringArray
    texts: RaggedArray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words on ASCII whitespace."""
    return index_words(pc.ascii_split_whitespace(texts))


def index_words(lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of strings as ``Words``, dropping empty strings."""
    encoded = lists.flatten().dictionary_encode()
    texts = RaggedArray.from_lengths(
        encoded.indices.to_numpy(), lists.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    if is_word.all():
        return Words(encoded.dictionary, texts)
    new_indices = np.cumsum(is_word, dtype=np.int32) - 1
    return Words(
        encoded.dictionary.filter(is_word),
        texts.where(is_word[texts.values]).look_up(new_indices),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

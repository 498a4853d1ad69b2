"""Turning texts into the token ids of an existing tokenizer."""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import batched
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.ragged import RaggedArray
from ordermill.llm.words import Words, index_words, split_words

_SPACING_PROBE = " One two\tthree.\n\nfour's  5 (six)\x0bseven\x0c8\r\nnine "
_STRINGS_PER_CALL = 256

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_LOWERCASE_LETTERS = "".join(filter(str.islower, _LETTERS))
# An apostrophe is left out because it can belong to a word.
_PUNCTUATION = punctuation.replace("'", "")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Each word of Latin-1 letters in lower case, then its closing marks. Others stay whole."""
    is_simple = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
    )
    stems = pc.if_else(
        is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    marks = pc.if_else(is_simple, pc.utf8_ltrim(words, _LETTERS), "")
    in_turn = np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
    parts = pa.concat_arrays([stems, marks]).take(in_turn)
    offsets = np.arange(0, len(parts) + 1, 2, dtype=np.int32)
    return index_words(pa.ListArray.from_arrays(offsets, parts))


class TextEncoder:
    """Encodes documents with a ``tokenizers`` file, adds no special tokens and appends ``end_id``.

    The file is read where the job is submitted and travels to the executors inside this object.
    If the tokenizer drops white space, a text's ids are those of its words in turn. Each worker
    then remembers up to ``memo_bytes`` of words and asks the tokenizer only about new ones. If it
    also folds case and splits off punctuation, "Word," and "word" count as the same word.
    """

    def __init__(self, path: str, end_id: int, memo_bytes: int = 64 << 20) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memo_bytes = memo_bytes
        self.end_id = end_id
        self.id_limit = 1 + max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each non-null text, ending with the end id."""
        ids = (
            self._encode_by_word(texts) if self._drops_white_space else self._ask(texts)
        )
        ends = ids.offsets[1:]
        return RaggedArray.from_lengths(
            np.insert(ids.values, ends, self.end_id), ids.lengths + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        whole = self._ask(pa.array([_SPACING_PROBE])).values
        by_word = self._ask(pa.array(_SPACING_PROBE.split())).values
        return np.array_equal(whole, by_word) and all(
            text.split() == [text] for text in added
        )

    @cached_property
    def _keeps_plain_words(self) -> bool:
        """Whether a word of small Latin-1 letters reaches the model whole, letter by letter."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_LOWERCASE_LETTERS * 8, "plain", *_LOWERCASE_LETTERS])
        agree = np.array_equal(self._ask(probe).values, self._ask_model(probe).values)
        return agree and not any(text.isalpha() for text in added)

    @cached_property
    def _folds_case_and_splits_marks(self) -> bool:
        """Whether the tokenizer itself cuts words as ``_stems_and_marks`` does."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return all(
            text.lstrip(_LETTERS).lstrip(_PUNCTUATION) for text in added
        ) and all(
            self._pieces(stem + marks)
            == self._pieces(stem.lower()) + self._pieces(marks)
            for stem in (_LETTERS, "A", "é")
            for marks in (_PUNCTUATION, *_PUNCTUATION, "...")
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Each small letter as the model is given it, which may be one character for each byte."""
        return {
            ord(letter): "".join(self._pieces(letter)) for letter in _LOWERCASE_LETTERS
        }

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _ask_model(self, words: pa.Array) -> RaggedArray:
        """Skips normalising and splitting, which take most of the time that a word costs."""
        plain = words.to_numpy(zero_copy_only=False)
        spelling = self._spelling
        tokens = map(
            self._tokenizer.model.tokenize, (word.translate(spelling) for word in plain)
        )
        return RaggedArray.from_lists(
            [[token.id for token in word] for word in tokens], self.id_type
        )

    def _ask(self, strings: pa.Array) -> RaggedArray:
        rows = [
            encoding.ids
            for some in batched(
                strings.to_numpy(zero_copy_only=False), _STRINGS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]
        return RaggedArray.from_lists(rows, self.id_type)

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        words = split_words(texts)
        ids = words.texts.expand(self._ids_of(words.distinct))
        held = self._memo_words, self._memo_ids.values, self._memo_ids.offsets
        if sum(part.nbytes for part in held) > self._memo_bytes:
            self._forget()
        return ids

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        parts = (
            _split_trailing_punctuation(words)
            if self._folds_case_and_splits_marks
            else None
        )
        entries = self._remember(words if parts is None else parts.distinct)
        ids = self._memo_ids.take(entries)
        return ids if parts is None else parts.texts.expand(ids)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """The memo's entry for each of the distinct words, after adding those that it lacks."""
        wanted_as = (
            pc.index_in(self._memo_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(wanted_as >= 0)
        entries = np.full(len(words), -1)
        entries[wanted_as[hits]] = hits
        is_plain = (
            np.asarray(pc.match_substring_regex(words, "^[a-z]+$"))
            & self._keeps_plain_words
        )
        for is_meant, ask in ((is_plain, self._ask_model), (~is_plain, self._ask)):
            missing = np.flatnonzero(is_meant & (entries < 0))
            entries[missing] = len(self._memo_words) + np.arange(len(missing))
            new_words = words.take(missing).cast(pa.string())
            self._memo_ids = self._memo_ids.followed_by(ask(new_words))
            self._memo_words = pa.concat_arrays([self._memo_words, new_words])
        return entries

    def _forget(self) -> None:
        self._memo_words = pa.array([], pa.string())
        self._memo_ids = RaggedArray.from_lists([], self.id_type)

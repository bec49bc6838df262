"""Calls a tokenizer of the tokenizers library once per distinct word instead of once per word."""

from __future__ import annotations

import os
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lexishard.llm import flat
from lexishard.llm.words import WHITE_SPACE, Words

MAX_CACHE_BYTES = 32 << 20
WORDS_PER_STRING = 256
STRINGS_PER_CALL = 32

_WORD_SEPARATOR = "\n"
_STOPS = ".,;:!?"
_IS_STOP = bytes(chr(byte) in _STOPS for byte in range(256))
_PROBE_WORDS = ["It's", "42,", "(na\xefve)", "\u0301", "words."]


class CachingTokenizer:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    Many tokenizers drop white space, part words from their punctuation and encode each on its own.
    For these, the ids of words are kept in a cache of bounded size. Any other tokenizer is given
    whole texts. Which kind it is shows in how it cuts up a few probes.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_word = self._reads_word_by_word()
        self._folds_case = self._pieces(ascii_uppercase) == self._pieces(
            ascii_uppercase.lower()
        )
        if self._by_word:
            self._library.add_special_tokens([_WORD_SEPARATOR])
        suffix = getattr(self._library.model, "end_of_word_suffix", None) or ()
        vocabulary = self._library.get_vocab().items()
        self._closing_ids = np.array(
            [at for token, at in vocabulary if token.endswith(suffix)]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of the texts. Null has no ids."""
        if not self._by_word:
            return self._call(texts.fill_null("").to_pylist())
        words = Words.of(_separate_punctuation(texts))
        distinct = words.to_arrow().dictionary_encode()
        forms = distinct.dictionary.cast(pa.large_string())
        if self._folds_case:
            forms = pc.if_else(pc.utf8_is_alpha(forms), pc.ascii_lower(forms), forms)
        forms = forms.dictionary_encode()
        entries = self._entries_for(forms.dictionary)[forms.indices.to_numpy()]
        by_word = self._ids.take(entries).take(distinct.indices)
        self._evict()
        return by_word.values.to_numpy(), by_word.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _pieces(self, text: str) -> list[str]:
        normaliser = self._library.normalizer
        splitter = self._library.pre_tokenizer
        text = normaliser.normalize_str(text) if normaliser is not None else text
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _reads_word_by_word(self) -> bool:
        gaps, pieces = WHITE_SPACE.decode(), self._pieces
        added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        alone = [piece for word in _PROBE_WORDS for piece in pieces(word)]
        return (
            self._library.token_to_id(_WORD_SEPARATOR) is None
            and not any(
                token.isalpha() or set(token) & set(gaps + _STOPS) for token in added
            )
            and all(
                pieces(gap + gap.join(_PROBE_WORDS) + 2 * gap) == alone for gap in gaps
            )
            and all(
                pieces(f"an{stop}end") == pieces(f"an {stop}end") for stop in _STOPS
            )
        )

    def _call(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for start in range(0, len(strings), STRINGS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                strings[start : start + STRINGS_PER_CALL], add_special_tokens=False
            )
        ]
        offsets = flat.lengths_to_offsets(
            np.array([len(ids) for ids in id_lists], np.int64)
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]),
            offsets,
        )

    def _entries_for(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words in the cache, after adding those that it lacks."""
        asked = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(asked >= 0)
        entries = np.full(len(words), -1)
        entries[asked[hits]] = hits
        self._uses[hits] += 1

        is_letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        plain, mixed = (
            np.flatnonzero((entries < 0) & kind) for kind in (is_letters, ~is_letters)
        )
        missing = np.append(plain, mixed)
        entries[missing] = len(self._words) + np.arange(len(missing))
        new_ids = [
            self._encode_letters(words.take(plain)),
            self._encode_any(words.take(mixed)),
        ]
        self._words = pa.concat_arrays([self._words, words.take(missing)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.ones(len(missing), np.int32))
        return entries

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """If each word closes with the one end-of-word token it has, none needs a separator."""
        if len(self._closing_ids):
            ids = self._call(_runs(words, " "))[0]
            ends = np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
            if len(ends) == len(words):
                return flat.to_list_array(ids, np.append(0, ends))
        return self._encode_any(words)

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        """Follow each word by a token that none can hold, which takes about twice as long."""
        ids = self._call(_runs(words, _WORD_SEPARATOR))[0]
        is_separator = ids == self._library.token_to_id(_WORD_SEPARATOR)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return flat.to_list_array(ids[~is_separator], np.append(0, ends))

    def _evict(self) -> None:
        """Halve a full cache, keeping the words that were asked for most often."""
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            kept = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._ids = self._words.take(kept), self._ids.take(kept)
            self._uses = self._uses[kept]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Put a space between a letter and a stop, so that "word", "word," and "word." share ids."""
    data, offsets = flat.unpack(texts)
    stops = np.flatnonzero(np.frombuffer(data.tobytes().translate(_IS_STOP), bool))
    before = data[stops - 1] | 0x20
    stops = stops[(before >= ord("a")) & (before <= ord("z"))]
    return flat.pack(
        np.insert(data, stops, ord(" ")), offsets + np.searchsorted(stops, offsets)
    )


def _runs(words: pa.Array, separator: str) -> list[str]:
    spelled = words.to_numpy(zero_copy_only=False).tolist()
    return [
        separator.join([*spelled[start : start + WORDS_PER_STRING], ""])
        for start in range(0, len(spelled), WORDS_PER_STRING)
    ]

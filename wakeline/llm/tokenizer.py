"""Token ids for batches of texts, with every distinct word encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.arrays import (
    buffers_to_binary_array,
    lengths_to_offsets,
    binary_array_to_buffers,
)

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 32
# While it works, the tokenizer takes over a kilobyte for each piece.
_PIECES_PER_CALL = 1024

_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())
_BYTE_VALUES = np.arange(256)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_ENDS_WORD = (_BYTE_VALUES < 0x80) & ~_IS_ALPHANUMERIC
# In UTF-8, every white space character beyond ASCII starts with one of these four bytes.
_STARTS_VISIBLE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


class BatchEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    A byte-level tokenizer never merges across the word boundaries of its split pattern. So texts
    are cut at places that are sure to be such boundaries, and the tokenizer sees only the pieces
    that are new. Other tokenizers, and texts that contain an added token, are encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        settings = json.loads(self._definition)
        self._cuts_at_words = _is_plain_byte_level(settings)
        self._added_tokens = [
            token["content"] for token in settings.get("added_tokens", [])
        ]
        self._known = pa.record_batch(
            {"piece": _EMPTY_BINARY_ARRAY, "ids": _EMPTY_BINARY_ARRAY}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for; byte-level tokens have a character for each."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts as one array of 32-bit integers, and each text's bounds in it."""
        data, offsets = binary_array_to_buffers(texts)
        cuts = self._cuts(texts, data, offsets)
        pieces = buffers_to_binary_array(data, cuts).dictionary_encode()
        encoded = self._ids(pieces.dictionary).cast(pa.large_binary())
        ids, ends = binary_array_to_buffers(encoded.take(pieces.indices))
        return ids.view("<u4"), ends[np.searchsorted(cuts, offsets)] // 4

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_cut = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            before, after = data[:-1], data[1:]
            is_cut[1:-1] = _IS_ALPHANUMERIC[before] & _ENDS_WORD[after]
            is_cut[:-2] |= (before == ord(" ")) & _STARTS_VISIBLE[after]
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_cut[offsets[row] : offsets[row + 1]] = False
        is_cut[offsets] = True
        return np.flatnonzero(is_cut)

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """The packed ids of each of some distinct pieces."""
        # Searching this way round builds a hash table of the batch, which is the smaller side.
        places = pc.index_in(self._known["piece"], pieces)
        cached = places.drop_null().to_numpy()
        is_new = np.ones(len(pieces), bool)
        is_word = self._is_word(pieces)
        is_new[cached] = False
        words = np.flatnonzero(is_new & is_word)
        others = np.flatnonzero(is_new & ~is_word)
        together = map(self._encode_together, _batch_pieces(pieces.take(words)))
        apart = map(self._encode_apart, _batch_pieces(pieces.take(others)))
        new = np.append(words, others)
        new_ids = pa.concat_arrays([_EMPTY_BINARY_ARRAY, *together, *apart])

        ids = pa.concat_arrays([self._known["ids"].filter(places.is_valid()), new_ids])
        self._remember(pa.record_batch({"piece": pieces.take(new), "ids": new_ids}))
        return ids.take(np.argsort(np.append(cached, new)))

    def _remember(self, encoded: pa.RecordBatch) -> None:
        # Frequent words come early, so a cache that is full needs no eviction.
        if len(self._known) < _MAX_CACHED_PIECES:
            is_short = pc.less_equal(
                pc.binary_length(encoded["piece"]), _MAX_CACHED_PIECE_BYTES
            )
            self._known = pa.concat_batches([self._known, encoded.filter(is_short)])

    def _is_word(self, pieces: pa.Array) -> np.ndarray:
        """Which pieces begin with a space and a visible sign, so nothing before can affect them."""
        data, offsets = binary_array_to_buffers(pieces)
        first = data[offsets[:-1]]
        second = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_word = self._cuts_at_words & (first == ord(" ")) & _STARTS_VISIBLE[second]
        for token in self._added_tokens:
            is_word &= ~pc.match_substring(pieces, token).to_numpy(zero_copy_only=False)
        return is_word

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """A text costs as much as a word does, so words go as one and are told apart by length."""
        data, offsets = binary_array_to_buffers(words)
        (ids,) = self._tokenize([data.tobytes()])
        return buffers_to_binary_array(
            ids,
            4 * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _encode_apart(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in self._tokenize(pieces.to_pylist())], pa.binary()
        )

    def _tokenize(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]


def _batch_pieces(pieces: pa.Array) -> Iterator[pa.Array]:
    return (
        pieces.slice(at, _PIECES_PER_CALL)
        for at in range(0, len(pieces), _PIECES_PER_CALL)
    )


def _is_plain_byte_level(settings: Mapping) -> bool:
    """Whether a tokenizer splits by the usual pattern, and its tokens spell out every byte."""
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not (splitter.get("add_prefix_space") or settings.get("normalizer"))
        and not any(map(model.get, extras))
        and not any(
            " " in token["content"] for token in settings.get("added_tokens", [])
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )

"""Token ids from a tokenizer's file, with each distinct word encoded only once."""

import json
import os
from abc import ABC, abstractmethod
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ferryline.llm.arrays import (
    Columns,
    binary_array,
    lengths_to_offsets,
    run_starts,
    take_rows,
    text_bytes,
)
from ferryline.llm.words import is_space

ID_TYPE = np.dtype("<u4")
# Remembering this many words takes a worker about 70 MB.
REMEMBERED_WORDS = 500_000
MAX_CACHED_SEGMENT_BYTES = 64
# A word by itself takes the tokenizer twice as long, so new ones are joined to texts of this size.
JOINED_BYTES = 1024
TEXTS_PER_CALL = 16


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, or else in the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class CachingEncoder(ABC):
    """Cuts texts where no token can span the cut, and remembers the ids of the parts."""

    def __init__(self) -> None:
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Columns:
        """The ids of all texts, and the offset of each text's. A null text is empty."""
        data, text_offsets = text_bytes(texts)
        is_cut = self._can_cut(data)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        parts = binary_array(data, cuts).dictionary_encode()
        encoded, sizes = text_bytes(self._ids_of(parts.dictionary))
        ids, offsets = take_rows(
            encoded.view(ID_TYPE), sizes // ID_TYPE.itemsize, parts.indices.to_numpy()
        )
        return ids, offsets[np.searchsorted(cuts, text_offsets)]

    @abstractmethod
    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        """For each place from 0 to the end, whether a token is sure to end there."""

    @abstractmethod
    def _tokenise(self, parts: pa.Array) -> pa.Array:
        """Each part's ids as bytes."""

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """Each part's ids as bytes. Only those that aren't remembered are tokenised."""
        found = pa.array(
            list(map(self._remembered.get, _to_pylist(parts))), pa.binary()
        )
        if not found.null_count:
            return found
        new = parts.filter(found.is_null())
        ids = self._tokenise(new)
        is_short = pc.binary_length(new).to_numpy() <= MAX_CACHED_SEGMENT_BYTES
        self._remembered.update(
            compress(zip(_to_pylist(new), _to_pylist(ids)), is_short.tolist())
        )
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words turn up early, so the newest make room.
            while len(self._remembered) > REMEMBERED_WORDS * 3 // 4:
                self._remembered.popitem()
        return pc.replace_with_mask(found, found.is_null(), ids)


class TextEncoder(CachingEncoder):
    """Gives the ids that a ``tokenizers`` file gives with ``add_special_tokens=False``.

    A byte-level tokenizer never lets a token run from a word into the white space after it, so a
    text can be cut there and its parts looked up. Any other tokenizer is given whole texts. With
    ``specials_as_text``, the string of a special token is encoded like any other text.
    """

    def __init__(self, definition: bytes, specials_as_text: bool = False):
        super().__init__()
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        return _word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)

    def _tokenise(self, parts: pa.Array) -> pa.Array:
        """Parts are joined only where they could be cut again, so no token lies in two of them."""
        data, offsets = text_bytes(_decode_utf8(parts))
        starts = offsets[:-1]
        opens = run_starts(starts // JOINED_BYTES) | ~self._can_cut(data)[starts]
        texts = _to_pylist(
            binary_array(data, np.append(starts[opens], len(data))).view(pa.string())
        )
        by_text = [
            np.array(encoding.ids, ID_TYPE)
            for first in range(0, len(texts), TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[first : first + TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        ids = np.concatenate(by_text)
        if self._by_word:
            id_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets
            )
        else:
            id_offsets = lengths_to_offsets(np.array([len(some) for some in by_text]))
        return binary_array(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)


def _to_pylist(values: pa.Array) -> list:
    """Like ``to_pylist``, without an Arrow scalar for every value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _decode_utf8(parts: pa.Array) -> pa.Array:
    """Byte strings as text, with U+FFFD for what isn't UTF-8."""
    try:
        return parts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([part.decode(errors="replace") for part in _to_pylist(parts)])


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id stands for, if its token has one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added.content.encode())
    return sizes


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether the tokens spell out a text byte for byte, and none runs on past a word's end."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """For each place from 0 to the end, whether ASCII white space follows a word there."""
    padded = np.pad(data, (3, 1))
    space = is_space(padded)
    # Other white space is encoded in two bytes from C2, or in three from E1 to E3.
    may_be_space = (padded[1:-2] == 0xC2) | (
        (padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3)
    )
    return space[3:] & ~space[2:-1] & ~may_be_space

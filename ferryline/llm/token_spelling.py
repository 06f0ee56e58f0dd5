"""Encoders and id-to-bytes mappings for byte-level and SentencePiece tokenizers."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ferryline.llm.arrays import binary_array, lengths_to_offsets
from ferryline.llm.tokens import ID_TYPE, CachingEncoder, TextEncoder

# Sentinel for unknown and control tokens. This byte is invalid in UTF-8, so it never matches text.
NO_TEXT = b"\xff"

_SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to the code point of the same value.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_level_encoder(definition: bytes) -> TextEncoder:
    """Build an encoder from a ``tokenizers`` file, treating special tokens as plain text."""
    return TextEncoder(definition, specials_as_text=True)


def byte_level_spellings(definition: bytes) -> pa.Array:
    """Return the bytes for each token id in a byte-level ``tokenizers`` file."""
    config = json.loads(definition)
    if (config.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level one")
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    unicode_to_byte = dict(enumerate(non_printable, 256))
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(i) or NO_TEXT for i in range(max(id_to_bytes) + 1)]
    )


def piece_spellings(model: bytes) -> pa.Array:
    """Return the bytes for each token id in a SentencePiece model."""
    processor = SentencePieceProcessor(model_proto=model)

    def decode_piece(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return NO_TEXT
        return piece.replace(_SPACE_MARK, " ").encode()

    return pa.array(map(decode_piece, range(len(processor))), pa.binary())


class PieceEncoder(CachingEncoder):
    """Caching SentencePiece encoder for texts that already include their leading space.

    If the model preserves all spaces and they only occur at the start of pieces, texts are split
    before each run of spaces. Otherwise, texts are encoded whole.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = self._processor.normalize("a").startswith(_SPACE_MARK)
        self._lone_space = [self._processor.piece_to_id(_SPACE_MARK)]
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        preserves_spaces = self._processor.normalize(" a  ").count(_SPACE_MARK) == 3
        self._by_word = preserves_spaces and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        space_mask = np.pad(data == ord(" "), 1)
        return space_mask[1:] & ~space_mask[:-1] & self._by_word

    def _tokenise(self, segments: pa.Array) -> pa.Array:
        """Encode space-prefixed segments, stripping the space if the model adds its own."""
        texts = pc.binary_slice(segments, int(self._adds_space), 2**31).to_numpy(
            zero_copy_only=False
        )
        encoded = self._processor.encode(texts.tolist(), num_threads=1)
        encoded = [ids or self._lone_space for ids in encoded]
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return binary_array(ids.view(np.uint8), offsets * ID_TYPE.itemsize)

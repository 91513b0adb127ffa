"""Load a SentencePiece BPE model and split texts into pre-tokens that its pieces never cross."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from accountloom.llm.batches import binary_array, sizes_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARK = "▁"
"""SentencePiece's space marker. A literal marker in the input is treated as a space."""

# Protobuf field numbers and enum values used in the model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX, _USER_SYMBOLS, _BYTE_FALLBACK = 3, 2, 24, 31, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts."""

    distinct: pa.Array
    indices: np.ndarray
    """Index into ``distinct`` for each occurrence, in order."""
    bounds: np.ndarray
    """Offsets into ``indices``: text ``i`` spans ``bounds[i]:bounds[i + 1]``."""


@dataclass(frozen=True)
class PieceModel:
    """A serialized model. It is shipped with the tasks, so only the client needs the file."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` unless it is a BPE model with byte fallback that prepends a space,
        applies no other normalization, and has no piece that spans two words.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = cls(Path(path).read_bytes())
        fields = _parse_protobuf_fields(model.content)
        trainer, normalizer = (
            _parse_protobuf_fields(fields.get(field, b""))
            for field in (_TRAINER, _NORMALIZER)
        )
        is_supported = (
            trainer.get(_MODEL_TYPE) == _BPE
            and trainer.get(_BYTE_FALLBACK)
            and not (trainer.get(_SPACE_AS_SUFFIX) or trainer.get(_USER_SYMBOLS))
            and normalizer.get(_DUMMY_PREFIX, True)
            and not (
                normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True)
            )
            and not any(" " in piece.lstrip(" ") for piece in model.text_pieces())
        )
        if not is_supported:
            raise ValueError(
                f"{path} is not a byte-fallback BPE model that keeps text unchanged"
            )
        return model

    def processor(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(model_proto=self.content)

    def text_pieces(self) -> dict[str, int]:
        """Map each piece that can match text to its id, with space markers replaced by spaces."""
        model = self.processor()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }


def pre_tokenize(texts: Sequence[bytes]) -> PreTokens:
    """Prepend a space to each non-empty text, then split before every run of spaces."""
    prefixed = [
        text and b" " + text.replace(SPACE_MARK.encode(), b" ") for text in texts
    ]
    joined = b"".join(prefixed)
    text_offsets = sizes_to_offsets([len(text) for text in prefixed])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(joined, token_offsets).dictionary_encode()
    bounds = np.searchsorted(token_offsets, text_offsets)
    return PreTokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping the last value for each field number."""
    fields, offset = {}, 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field], offset = message[offset : offset + size], offset + size
    return fields

"""Encode documents as SentencePiece token ids, and decode token ids to text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    iter_chunks,
    select_id_and_text,
    list_array,
    map_batches,
)
from accountloom.llm.piece_lattice import PieceLattice
from accountloom.llm.piece_model import SPACE_MARK, PieceModel, pre_tokenize

_CHUNK_SIZE = 2 << 20
_UNKNOWN_TEXT = " ⁇ "
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match the ``sentencepiece`` library's, without BOS or EOS tokens; control strings in
    the input are treated as plain text. ``round_trip`` indicates whether decoding reproduces the
    input. It is false only for text containing U+2581, which SentencePiece treats as a space.

    Null text is treated as empty and produces no ids. Duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = decoder = None
        for chunk in iter_chunks(batches, _CHUNK_SIZE):
            lattice = lattice or PieceLattice(model)
            decoder = decoder or _Decoder(model)
            ids = _encode(lattice, chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(
                        decoder.decode(ids), chunk["text"].fill_null("")
                    ),
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string and control tokens are skipped. A null, unknown or
    out-of-range id decodes to `` ⁇ ``, and each invalid UTF-8 byte to U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = None
        for chunk in iter_chunks(batches, column="ids"):
            decoder = decoder or _Decoder(model)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": decoder.decode(chunk["ids"])}
            )

    df = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_batches(df, decode_batches, "doc_id long, text string")


def _encode(lattice: PieceLattice, texts: pa.Array) -> pa.ListArray:
    """Segment each distinct pre-token once and reuse its ids for every occurrence."""
    pre_tokens = pre_tokenize(as_bytes(texts))
    words = [
        word.decode(errors="replace") for word in pre_tokens.distinct.to_numpy(False)
    ]
    occurrences = list_array(*lattice.segment(words)).take(pre_tokens.indices)
    return list_array(
        occurrences.values, occurrences.offsets.to_numpy()[pre_tokens.bounds]
    )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        processor = model.processor()

        def get_surface_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            return b"" if processor.is_control(piece_id) else piece.encode()

        self.unknown = processor.unk_id()
        surfaces = [
            get_surface_bytes(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        surfaces[self.unknown] = _UNKNOWN_TEXT.encode()
        self.surfaces = pa.array(surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(list_array(self.surfaces.take(ids), offsets), b"")
        return pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())


def _decode_utf8(spelt: bytes) -> str:
    space_marker = SPACE_MARK.encode()
    text_bytes = spelt.removeprefix(space_marker).replace(space_marker, b" ")
    try:
        return text_bytes.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", text_bytes.decode(errors="surrogateescape")
        )

"""Count tokens per document without encoding the full text.

Pieces never cross pre-token boundaries, so a document's token count is the sum of frequency times
piece count over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in
the corpus and joined to the frequencies. Frequent pre-tokens (the head) are the hot keys of that
join, so they are joined map-side against a bounded lookup table; the rest (the tail) are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from accountloom.llm.batches import (
    as_bytes,
    select_id_and_text,
    map_batches,
    map_chunks,
)
from accountloom.llm.features import DOCUMENT_KEY, collect_frequent_rows
from accountloom.llm.piece_model import PieceModel, pre_tokenize
from accountloom.sources.scratch import materialize

TOKEN_LIMIT = 4096

HEAD_SIZE = 500_000
"""Maximum number of pre-tokens in the head lookup table sent to the tasks."""

HEAD_BYTES = 64
"""Maximum length in bytes of a pre-token in the head."""

_CHUNK_SIZE = 4 << 20
_MIN_CHUNK_FREQUENCY = 2


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    limit: int = TOKEN_LIMIT,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each full text.

    Counts match the ``sentencepiece`` library, excluding BOS and EOS tokens. Null text is treated
    as empty and has no tokens. Duplicate rows produce one output row, other columns are ignored,
    and empty input produces no rows.
    """
    texts = select_id_and_text(docs, F.hash("text").alias("text_hash"))
    head = collect_frequent_rows(
        materialize(_with_piece_counts(_count_repeated_pre_tokens(texts), model)),
        head_size,
    )
    frequencies = _count_tail_pre_tokens(
        texts, head["pre_token"].combine_chunks(), head["pieces"].to_numpy()
    )

    # Pre-tokens too long for the head may still be hot keys, so partition them by document.
    partition_key = F.when(F.length("pre_token") <= HEAD_BYTES, F.hash("pre_token"))
    partitioned = frequencies.repartition(
        partition_key.otherwise(F.hash(*DOCUMENT_KEY))
    )
    piece_counts = _with_piece_counts(
        partitioned.sortWithinPartitions("pre_token"), model
    )
    return (
        piece_counts.groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(times * nvl(pieces, 1)) div count(n_bytes) AS n_tokens"),
        )
        .select(
            "doc_id",
            "n_bytes",
            "n_tokens",
            (F.col("n_tokens") > limit).alias("over_limit"),
        )
    )


def _count_repeated_pre_tokens(texts: DataFrame) -> DataFrame:
    """Return ``(pre_token, count)`` for head candidates: short pre-tokens repeated in a chunk."""

    def count_repeated(chunk: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = pre_tokenize(as_bytes(chunk["text"]))
        counts = np.bincount(pre_tokens.indices, minlength=len(pre_tokens.distinct))
        is_short = pc.binary_length(pre_tokens.distinct).to_numpy() <= HEAD_BYTES
        counts_batch = pa.record_batch(
            {"pre_token": pre_tokens.distinct, "count": counts}
        )
        return counts_batch.filter(
            pa.array(is_short & (counts >= _MIN_CHUNK_FREQUENCY))
        )

    schema = "pre_token binary, count long"
    partial_counts = map_chunks(
        texts.select("text"), count_repeated, schema, _CHUNK_SIZE
    )
    return partial_counts.groupBy("pre_token").agg(F.sum("count").alias("count"))


def _count_tail_pre_tokens(
    texts: DataFrame, head: pa.Array, head_piece_counts: np.ndarray
) -> DataFrame:
    """Count the occurrences (``times``) per document of each ``pre_token`` outside the head.

    Each document also gets one row with a null pre-token. That row holds ``n_bytes`` and, in
    ``times``, the total piece count of the document's head pre-tokens.
    """

    def count_frequencies(chunk: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = pre_tokenize(as_bytes(chunk["text"]))
        # Head pre-tokens missing from this chunk are written to a dummy slot at the end.
        lookup = np.zeros(len(pre_tokens.distinct) + 1, np.int64)
        lookup[pc.index_in(head, pre_tokens.distinct).fill_null(-1).to_numpy()] = (
            head_piece_counts
        )
        piece_counts = lookup[pre_tokens.indices]
        rows = np.arange(chunk.num_rows)
        doc_indices = np.repeat(rows, np.diff(pre_tokens.bounds))
        head_sums = np.bincount(doc_indices, piece_counts, len(rows)).astype(np.int64)
        tail_keys = (doc_indices << 32 | pre_tokens.indices)[piece_counts == 0]
        tail_keys, tail_counts = np.unique(tail_keys, return_counts=True)
        n_bytes = pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64())
        return pa.record_batch(
            {
                **{
                    name: chunk[name].take(np.append(rows, tail_keys >> 32))
                    for name in DOCUMENT_KEY
                },
                "n_bytes": pa.concat_arrays(
                    [n_bytes, pa.nulls(len(tail_keys), pa.int64())]
                ),
                "pre_token": pa.concat_arrays(
                    [
                        pa.nulls(len(rows), pa.binary()),
                        pre_tokens.distinct.take(tail_keys & 0xFFFFFFFF),
                    ]
                ),
                "times": np.append(head_sums, tail_counts),
            }
        )

    schema = "doc_id long, text_hash int, n_bytes long, pre_token binary, times long"
    return map_chunks(texts, count_frequencies, schema, _CHUNK_SIZE)


def _with_piece_counts(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``pieces``, the piece count of ``pre_token``, encoding each value once per batch."""

    def append_piece_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = None
        for batch in batches:
            processor = processor or model.processor()
            encoded = batch["pre_token"].dictionary_encode()
            piece_counts = _count_pieces(processor, encoded.dictionary).take(
                encoded.indices
            )
            yield batch.append_column("pieces", piece_counts)

    return map_batches(df, append_piece_counts, f"{df.schema.toDDL()}, pieces long")


def _count_pieces(processor: SentencePieceProcessor, pre_tokens: pa.Array) -> pa.Array:
    # SentencePiece adds the leading space itself, except to empty text; a lone space is one piece.
    words = [
        pre_token[1:].decode(errors="replace") for pre_token in pre_tokens.to_pylist()
    ]
    encoded = processor.encode(words, num_threads=1) if words else []
    return pa.array([len(pieces) or 1 for pieces in encoded], pa.int64())

"""Remove passages that are exact or near duplicates of text in an earlier document.

1. **Seed.** Join on shared k-mers to find matches with earlier documents; see ``seeds`` for exact
   duplicates and ``dense_seeds`` for near duplicates.
2. **Chain.** Build collinear chains from the matches of each document pair, with gap penalties.
3. **Align.** Fetch the source excerpt for each chain and run a word-level alignment, unless
   ``alignment_bounds`` proves that the chain cannot produce a passage.

Every exact duplicate that meets the minimum length is found. A near duplicate always shares dense
seeds with its source, at least seven under the default rules. It is aligned if the source is the
first document to contain two of those seeds that are close together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from accountloom.llm.alignment_bounds import Spans, find_alignment_candidates
from accountloom.llm.batches import (
    as_bytes,
    binary_array,
    sizes_to_offsets,
    iter_chunks,
    select_id_and_text,
    list_array,
    map_chunks,
    expand_run_lengths,
)
from accountloom.llm.chaining import (
    align_runs,
    find_collinear_chains,
    extend_matches,
    find_long_spans,
)
from accountloom.llm.dense_seeds import find_dense_matches
from accountloom.llm.seeds import (
    SeedConfig,
    find_seed_matches,
    with_excerpts,
    with_join_key,
)
from accountloom.llm.words import split_words
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize_with_shuffle_cleanup

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_WORDS_PER_MARK = 8
"""Interval, in words, between the marks that excerpt boundaries are rounded to."""
_EXCERPT_BATCH_BYTES = 1 << 18

_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "matches": pa.binary(),
        "first_mark": pa.int32(),
        "last_mark": pa.int32(),
    }
)
_PASSAGE_TYPE = pa.struct(
    {
        "first_word": pa.int32(),
        "n_words": pa.int32(),
        "source_id": pa.int64(),
        "identity": pa.float64(),
    }
)
_CUT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class PassageRules(SeedConfig):
    """Thresholds for a duplicate passage: its length and the share of words matching the source."""

    min_identity_percent: int = 80
    max_gap: int = 100
    """Maximum number of words between consecutive matches in a chain."""

    @property
    def dense_seed_words(self) -> int:
        """The largest k for which every passage shares at least two k-mers with its source."""
        # Edits split the matching words into runs, and a run has k - 1 fewer k-mers than words.
        lengths = range(self.min_words, self.min_words + 100)
        worst_cases = (
            (length, length * (100 - self.min_identity_percent) // 100)
            for length in lengths
        )
        return (
            max(
                min(
                    (length - edits - 2) // (edits + 1) for length, edits in worst_cases
                ),
                0,
            )
            + 1
        )


def repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find and remove the passages each document shares with a document of smaller ``doc_id``.

    Returns ``doc_id``, ``has_repeats``, ``removed_words``, the ``passages`` (each with a
    zero-based ``first_word``, ``n_words``, ``source_id`` and ``identity``) and the remaining
    ``text``. Words are split on ASCII whitespace and compared with A-Z lowercased. The first
    document containing a passage keeps it, and a text is not compared with itself.

    Texts without duplicate passages, including null and empty texts, are unchanged. Duplicate rows
    each get the same result, rows with a null id are unchanged, other columns are ignored, and
    empty input returns no rows.
    """
    return _with_cuts(_with_chains(select_id_and_text(docs), rules), rules).selectExpr(
        "doc_id",
        "cut.text IS NOT NULL AS has_repeats",
        "cut.removed_words",
        "cut.passages",
        "coalesce(cut.text, text) AS text",
    )


def cut_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove :func:`repeated_passages` from ``text``, preserving all other columns.

    A document is dropped if the removal leaves it with no words. Different texts with the same id
    are not compared with each other, and each has only its own passages removed.
    """
    other_columns = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    originals = with_join_key(select_id_and_text(docs, other_columns.alias("rest")))
    # Compare hashes with XOR: an equality would become a join key and reshuffle the texts.
    chained = (
        _with_chains(select_id_and_text(docs), rules)
        .withColumn("text_hash", F.xxhash64("text"))
        .dropDuplicates(["key", "text_hash"])
        .join(originals.selectExpr("key", "rest", "xxhash64(text) AS own_hash"), "key")
        .where("text_hash ^ own_hash = 0")
    )
    deduplicated = _with_cuts(chained, rules).where("cut.text IS DISTINCT FROM ''")
    return deduplicated.selectExpr("rest.*", "coalesce(cut.text, text) AS text").to(
        docs.schema
    )


def _with_chains(texts: DataFrame, rules: PassageRules) -> DataFrame:
    dense_matches = find_dense_matches(texts, rules.dense_seed_words, rules.max_gap)
    chains = _build_chains(
        stack([dense_matches, find_seed_matches(texts, rules)]), rules
    )
    chains = with_excerpts(
        materialize_with_shuffle_cleanup(_marks_to_byte_ranges(chains, texts)),
        "source_id",
        texts,
    )
    chains_by_doc = chains.groupBy(F.col("doc_id").alias("target_id")).agg(
        F.collect_set(F.struct("source_id", "matches", "excerpt")).alias("chains")
    )
    joined = with_join_key(texts).join(
        chains_by_doc, F.col("key") == F.col("target_id"), "left"
    )
    return joined.withColumnRenamed("holder_id", "doc_id")


def _build_chains(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return one row per chain, with its excerpt range and source positions relative to it."""
    match = F.struct("position", "source_position")
    # The lists are bounded: a document pair has at most a few matches per seed of one document.
    doc_pairs = matches.groupBy("doc_id", "source_id").agg(
        F.collect_list(match).alias("matches")
    )

    def chain_matches(chunk: pa.RecordBatch) -> pa.RecordBatch:
        fields = [
            field.to_numpy().tolist() for field in chunk["matches"].flatten().flatten()
        ]
        all_matches = list(zip(*fields))
        pair_offsets = sizes_to_offsets(chunk["matches"].value_lengths().to_numpy())
        row_indices, sizes, flat_positions = [], [], []
        for row_index, (start, stop) in enumerate(pairwise(pair_offsets.tolist())):
            pair_matches = sorted(set(all_matches[start:stop]))
            for indices in find_collinear_chains(pair_matches, rules.max_gap):
                row_indices.append(row_index)
                sizes.append(len(indices))
                for index in indices:
                    flat_positions += pair_matches[index]
        positions = np.array(flat_positions, np.int32).reshape(-1, 2)
        offsets = sizes_to_offsets(sizes)
        first_marks = (
            np.maximum(positions[offsets[:-1], 1] - rules.min_words, 0)
            // _WORDS_PER_MARK
        )
        end_positions = (
            positions[offsets[1:] - 1, 1] + rules.seed_words + rules.min_words
        )
        positions[:, 1] -= np.repeat(first_marks, sizes) * _WORDS_PER_MARK
        ids = chunk.select(["doc_id", "source_id"]).take(row_indices).columns
        packed = binary_array(positions.tobytes(), offsets * positions[0].nbytes)
        last_marks = -(-end_positions // _WORDS_PER_MARK)
        return pa.record_batch(
            [*ids, packed, first_marks, last_marks], schema=_CHAIN_SCHEMA
        )

    return map_chunks(
        doc_pairs,
        chain_matches,
        from_arrow_schema(_CHAIN_SCHEMA),
        size=1 << 17,
        column="matches",
    )


def _marks_to_byte_ranges(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each chain's marks with the ``first_byte`` and ``n_bytes`` of its excerpt."""

    def compute_mark_offsets(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_bytes = as_bytes(chunk["text"])
        words = split_words(text_bytes)
        mark_counts = -(-words.counts // _WORDS_PER_MARK)
        row_indices, mark_indices = expand_run_lengths(mark_counts)
        starts = words.starts[
            words.bounds[row_indices] + mark_indices * _WORDS_PER_MARK
        ]
        offsets = np.insert(
            starts, mark_counts.cumsum(), [*map(len, text_bytes)]
        ).astype(np.int32)
        offset_lists = list_array(offsets, sizes_to_offsets(mark_counts + 1))
        return pa.record_batch({"source_id": chunk["doc_id"], "marks": offset_lists})

    mark_offsets = map_chunks(
        texts, compute_mark_offsets, "source_id long, marks array<int>"
    )
    return skew_join(chains, mark_offsets.hint("merge"), "source_id").selectExpr(
        "doc_id",
        "source_id",
        "matches",
        "marks[least(first_mark, size(marks) - 1)] AS first_byte",
        "marks[least(last_mark, size(marks) - 1)] - first_byte AS n_bytes",
    )


def _with_cuts(df: DataFrame, rules: PassageRules) -> DataFrame:
    """Add the passage removal result as ``cut``; ``cut.text`` is null if nothing was removed."""

    def compute_cuts(texts: pa.Array, chain_lists: pa.Array) -> pa.Array:
        cuts = []
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts, "chains": chain_lists})]
        ):
            text_bytes = as_bytes(chunk["text"])
            pairs = zip(text_bytes, _prune_chains(text_bytes, chunk["chains"], rules))
            cuts += [
                _remove_passages(text, chains, rules) if chains else (None, 0, [])
                for text, chains in pairs
            ]
        return pa.array(cuts, _CUT_TYPE)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    cut_udf = F.arrow_udf(compute_cuts, from_arrow_type(_CUT_TYPE)).asNondeterministic()
    candidate_text = F.when(F.col("doc_id") == F.col("target_id"), F.col("text"))
    return df.withColumn("cut", cut_udf(candidate_text, "chains"))


def _prune_chains(
    texts: Sequence[bytes], chain_lists: pa.Array, rules: PassageRules
) -> list[list]:
    """Return the chains for each text, dropping those that cannot produce a passage."""
    words = split_words(texts)
    chains_by_text = [[] for _ in texts]
    row_indices, _ = expand_run_lengths(
        chain_lists.value_lengths().fill_null(0).to_numpy()
    )
    chains = pa.RecordBatch.from_struct_array(chain_lists.flatten()).append_column(
        "owner", row_indices
    )
    for chunk in iter_chunks([chains], _EXCERPT_BATCH_BYTES, "excerpt"):
        excerpts = chunk["excerpt"].dictionary_encode()
        sources = split_words(as_bytes(excerpts.dictionary))
        source_indices = excerpts.indices.to_numpy()
        text_pos, source_pos = (
            np.frombuffer(b"".join(as_bytes(chunk["matches"])), np.int32)
            .reshape(-1, 2)
            .T
        )
        offsets = sizes_to_offsets(pc.binary_length(chunk["matches"]).to_numpy())[
            :-1
        ] // (2 * text_pos.itemsize)
        # The minimum and maximum shift of its matches bound where an excerpt can align in the text.
        min_shift, max_shift = (
            op.reduceat(text_pos - source_pos, offsets)
            for op in (np.minimum, np.maximum)
        )
        text_starts, text_stops = (
            words.bounds[chunk["owner"].to_numpy() + step] for step in (0, 1)
        )
        starts = text_starts + np.maximum(min_shift, 0)
        stops = np.minimum(
            text_starts + max_shift + sources.counts[source_indices], text_stops
        )
        spans = Spans(words.hashes, starts, stops - starts)
        source_spans = Spans(
            sources.hashes,
            sources.bounds[source_indices],
            sources.counts[source_indices],
        )
        candidates = find_alignment_candidates(
            spans, source_spans, rules.min_words, rules.min_identity_percent
        )
        for chain in chunk.take(candidates).to_pylist():
            chains_by_text[chain["owner"]].append(chain)
    return chains_by_text


def _remove_passages(text: bytes, chains: Sequence[dict], rules: PassageRules) -> tuple:
    words = text.lower().split()
    is_removed, passages = bytearray(len(words)), []
    for chain in sorted(
        chains, key=lambda c: (-len(c["matches"]), c["source_id"], c["matches"])
    ):
        matches = np.frombuffer(chain["matches"], np.int32).reshape(-1, 2).tolist()
        margin = rules.min_words + rules.seed_words
        if (
            0
            not in is_removed[max(matches[0][0] - margin, 0) : matches[-1][0] + margin]
        ):
            continue
        source_words = chain["excerpt"].lower().split()
        exact_spans = extend_matches(words, source_words, matches)
        runs = list(align_runs(words, source_words, exact_spans))
        similar_spans = find_long_spans(
            runs, rules.min_words, rules.min_identity_percent
        )
        for span in similar_spans + exact_spans:
            length = span.stop - span.start
            if length >= rules.min_words and 0 in is_removed[span.start : span.stop]:
                is_removed[span.start : span.stop] = b"\1" * length
                passages.append((span.start, length, chain["source_id"], span.identity))
    if not passages:
        return None, 0, []
    words_with_spaces = _WORD_AND_SPACE.findall(text)
    remaining = b"".join(
        word for word, removed in zip(words_with_spaces, is_removed) if not removed
    )
    return (
        remaining.rstrip().decode(errors="replace"),
        sum(is_removed),
        sorted(passages),
    )

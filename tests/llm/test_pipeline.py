"""Test each corpus pipeline stage on sample documents with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq

from accountloom.llm.piece_model import PieceModel
from accountloom.sources.raw import read_table
from accountloom.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import add_duplicates_and_conflicting_columns, collect_by_doc_id
from tests.support import read_rows


def test_each_stage_removes_expected_content(spark, small_dir):
    english_texts = [
        row["text"] for row in read_rows(small_dir, "documents") if row["lang"] == "en"
    ]
    words = [
        word
        for word in dict.fromkeys(" ".join(english_texts).lower().split())
        if word.isalpha()
    ]
    first, second, third, fourth = (
        words[start : start + 300] for start in range(0, 1200, 300)
    )
    benchmark_item = read_rows(small_dir, "benchmark")[0]["text"]
    cases = {
        "clean": first,
        "no letters": ["404", "..."],
        "copy": first,
        "near copy": first[:-3],
        "shares a passage": second + first[100:160],
        "leaks": [*third, benchmark_item],
        "also clean": fourth,
    }
    case_names_by_id = dict(enumerate([*cases, "null"], start=1000))
    texts = [*map(" ".join, cases.values()), None]
    sample_df = read_table(spark, small_dir, "documents")
    injected_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in zip(case_names_by_id, texts)
    ]
    docs_df = add_duplicates_and_conflicting_columns(
        sample_df.union(spark.createDataFrame(injected_rows, sample_df.schema))
    )

    expected_dtypes = docs_df.dtypes
    dropped_by_stage = []
    for _, stage in STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == expected_dtypes
        dropped_df = (
            input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .filter("doc_id >= 1000")
        )
        dropped_by_stage.append(
            {case_names_by_id[row.doc_id] for row in dropped_df.collect()}
        )
    assert dropped_by_stage == [
        {"no letters", "null"},
        {"copy", "near copy"},
        set(),
        {"leaks"},
    ]

    retained_rows = collect_by_doc_id(docs_df)
    tokenizer = PieceModel.load().processor()
    assert (retained_rows[1004].text, retained_rows[1004].n_chars) == (
        " ".join(second),
        len(" ".join(second)),
    )
    assert len(retained_rows) > 0.8 * sample_df.count()
    encoded_rows = collect_by_doc_id(STAGES[-1][1](spark, docs_df, small_dir))
    assert {
        doc_id: tokenizer.decode(row.ids) for doc_id, row in encoded_rows.items()
    } == {doc_id: row.text for doc_id, row in retained_rows.items()}


def test_handles_empty_tables(spark, small_dir, tmp_path):
    for table_name in ("documents", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([], schema), tmp_path / f"{table_name}.parquet"
        )
    assert run(spark, str(tmp_path)).isEmpty()

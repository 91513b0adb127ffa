"""Test running corpus jobs through the CLI."""

from accountloom import cli
from accountloom.llm import jobs
from accountloom.registry import collect_module_jobs
from tests.support import read_rows


def test_corpus_job_writes_result_table(spark, small_dir, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    arguments = ["chat_pages", "--input", small_dir, "--output", store.location]
    assert cli.main(arguments, collect_module_jobs(jobs)) == 0
    turn_count = (
        store.table("results/chat_pages").read().selectExpr("sum(n_turns)").first()[0]
    )
    assert turn_count == len(read_rows(small_dir, "conversations"))

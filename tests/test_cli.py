"""The job catalogue and the command line."""

from __future__ import annotations

from dialtone.__main__ import main
from dialtone.jobs import catalogue


def test_catalogue_names_every_job_once():
    jobs = catalogue()
    assert {"monthly_call_counts", "pair_call_counts", "ingest_call_stream", "call_graph_pagerank"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "monthly_call_counts" in out and "calls_upsert" in out

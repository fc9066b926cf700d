"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from servicebay import Store
from servicebay.cli import main
from servicebay.jobs import all_jobs
from tests import garage as g


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, tmp_path):
    visits = [g.visit("H0001"), g.visit("H0002", date(2016, 3, 2))]
    source = g.write_sample_tables(tmp_path, service_history=visits)
    output = tmp_path / "invoices"
    main(
        [
            "invoice",
            str(source),
            "--as-of=2016-03-01",
            "--per-visit",
            f"--output={output}",
        ]
    )
    assert pq.read_table(output)["service_id"].to_pylist() == ["H0001"]


def test_write_job_updates_specified_store(spark, tmp_path, capsys):
    source = g.write_sample_tables(
        tmp_path, write_requests=g.make_requests(("book_visit", g.visit("H0001")))
    )
    main(["book_services", str(source), f"--store={tmp_path / 'store'}"])
    assert "accepted" in capsys.readouterr().out
    assert Store(spark, tmp_path / "store").read("service_history").count() == 1

"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from callweave.cli import find_jobs, main
from tests.small_world import BIRCH, ELM, FIR
from tests.support import collect_sorted_rows


def test_runs_job_and_saves_result(spark, world_dir, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("callweave.cli.build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    options = [
        "--warehouse-dir",
        warehouse.root,
        "--since",
        "2016-01-01",
        "--save-to",
        output_path,
    ]
    main(["stage_companies", world_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(output_path), "companyid") == [
        (BIRCH,),
        (ELM,),
        (FIR,),
    ]
    assert warehouse.company.exists()


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []

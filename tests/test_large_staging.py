"""Tests that large datasets are staged as compressed JSON Lines."""

import gzip
import json
from pathlib import Path

from callweave.loaders.transcripts import parse_staged, store_staged
from callweave.plans.statements import build_transcripts
from callweave.sources.tables import Sources
from tests.revised_calls import STATEMENT_COUNT, write_revised_calls
from tests.support import collect_sorted_rows


def test_statements_above_threshold_are_staged_as_gzipped_jsonl(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "callweave.loaders.transcripts.MAX_PLAIN_STATEMENTS", STATEMENT_COUNT - 1
    )
    sources = Sources.at(spark, write_revised_calls(tmp_path / "sources"))
    transcripts = build_transcripts(sources, sources["transcript_detail"])
    store_staged(warehouse, transcripts)

    assert not list(Path(warehouse.path("staged")).rglob("*.json"))
    paths = Path(warehouse.path("staged/statements")).rglob("*.json.gz")
    lines = [
        line
        for path in paths
        for line in gzip.decompress(path.read_bytes()).decode().splitlines()
    ]
    columns = warehouse.staged("statements").schema.names
    assert [list(json.loads(line)) for line in lines if "café" in line] == [
        columns
    ] * STATEMENT_COUNT
    parsed_df = parse_staged(warehouse).statements()
    assert collect_sorted_rows(parsed_df, *columns) == collect_sorted_rows(
        transcripts.statements(), *columns
    )

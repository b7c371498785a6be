"""Tests that speaker merges persist across subsequent loads. All names and text are synthetic."""

import pytest
from callweave.jobs.identities import merge_participant_identities
from callweave.loaders.graph import verify_graph
from callweave.plans.aliases import resolve_aliases
from callweave.storage.table import Table
from callweave.streaming.passages import stream_participation_edges
from tests.small_world import ALDER, listing, sources
from tests.support import make_df, collect_sorted_rows

LISTINGS = [listing(1, 100, ALDER), listing(2, 200, ALDER)]
PASSAGES = [(11, 1, 1, 6, "a"), (12, 1, 2, 8, "b"), (21, 2, 1, 7, "c")]
SPEAKERS = [(11, "Kim"), (12, "Sam"), (21, "KIM")]


def read_speaker_nodes_and_edges(warehouse):
    nodes_df, edges_df = warehouse.graph(["Participant", "PARTICIPATED_IN"]).values()
    return collect_sorted_rows(nodes_df.drop("description")), collect_sorted_rows(
        edges_df
    )


def test_second_merge_remaps_aliases_and_recovers_from_outage(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("made-up outage")

    initial_dir = sources(tmp_path / "one", LISTINGS, PASSAGES, SPEAKERS)
    merge_participant_identities(spark, initial_dir, warehouse.root)
    # ID 7 is no longer in the sources, so only the stored aliases link it to the new canonical (lowest) ID.
    updated_dir = sources(
        tmp_path / "two", LISTINGS, [*PASSAGES[:2], (21, 2, 1, 5, "c")], SPEAKERS
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "delete", raise_connection_error)
        merge_participant_identities(spark, updated_dir, warehouse.root)
    verify_graph(warehouse.graph() | warehouse.links())

    merge_participant_identities(spark, updated_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.aliases()) == [(6, 5), (7, 5)]
    assert read_speaker_nodes_and_edges(warehouse) == (
        [(5, "Kim"), (8, "Sam")],
        [(5, 100), (5, 200), (8, 100)],
    )
    assert collect_sorted_rows(warehouse.links()["SPOKEN_BY"]) == [
        (11, 5),
        (12, 8),
        (21, 5),
    ]


@pytest.mark.parametrize("streamed_first", [False, True])
def test_participation_stream_uses_canonical_ids_after_merge(
    spark, tmp_path, warehouse, streamed_first
):
    source_dir = sources(tmp_path / "sources", LISTINGS, PASSAGES, SPEAKERS)
    if streamed_first:
        assert (7, 200) in collect_sorted_rows(
            stream_participation_edges(spark, source_dir, warehouse.root)
        )
    warehouse.participant_merges.replace(
        make_df(spark, "person_id bigint, canonical_id bigint", [(7, 6)])
    )
    edges_df = stream_participation_edges(spark, source_dir, warehouse.root)
    assert collect_sorted_rows(edges_df) == [(6, 100), (6, 200), (8, 100)]


def test_chained_and_conflicting_merges_resolve_to_one_canonical_id(spark):
    links_df = make_df(
        spark,
        "a bigint, b bigint",
        [(9, 8), (8, 7), (9, 3), (20, 10), (20, 10), (30, 30)],
    )
    assert collect_sorted_rows(resolve_aliases(links_df)) == [
        (7, 3),
        (8, 3),
        (9, 3),
        (20, 10),
    ]

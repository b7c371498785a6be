"""Deduplication results are hash-joined to the texts only when the hash table is known to fit in a task."""

import pytest

from callweave.llm.line_dedup import drop_repeated_lines
from callweave.llm.simhash import drop_near_duplicates
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_near_duplicates])
def test_oversized_hash_table_falls_back_to_sort_merge_join(
    spark, monkeypatch, operator
):
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id % 9, 40)}\nshared line")
            for doc_id in range(20)
        ],
    )
    hash_join_df = operator(docs)
    monkeypatch.setattr("callweave.llm.text_joins.MAX_HASH_TABLE_BYTES", 100)
    merge_join_df = operator(docs)
    assert "ShuffledHashJoin" in get_physical_plan(hash_join_df)
    assert "SortMergeJoin" in get_physical_plan(
        merge_join_df
    ) and "HashJoin" not in get_physical_plan(merge_join_df)
    assert collect_sorted_rows(merge_join_df) == collect_sorted_rows(hash_join_df)

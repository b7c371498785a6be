"""Tests for the corpus pipeline on a small synthetic corpus with one targeted case per stage."""

import re

import pytest

import corpus_pipeline
from callweave.storage.scratch import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_env_folder_or_skip, make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(500, 30).replace("\n", " ")
FOOTER = generate_text(501, 8).replace("\n", " ")


def generate_single_line_text(seed, n_words=150):
    return generate_text(seed, n_words).replace("\n", " ")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    get_env_folder_or_skip("TOKENIZER_DIR")
    texts = {
        doc_id: generate_single_line_text(doc_id) + f"\n{FOOTER}" * (doc_id < 12)
        for doc_id in range(40)
    }
    texts |= {
        doc_id: " | ".join(generate_single_line_text(doc_id).split())
        for doc_id in range(40, 55)
    }
    texts |= {
        60: texts[20],
        61: generate_single_line_text(61, 30_000),
        62: generate_single_line_text(61, 30_000) + " more",
        63: None,
        64: "",
    }
    texts[65] = f"{generate_single_line_text(65)} {BENCHMARK_ITEM}"
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
        if text != ""
    ]
    tables = {
        "documents": make_df(
            spark,
            SCHEMA,
            [
                *rows,
                rows[21],
                (64, "", "xx", None, 0),
                (None, generate_single_line_text(66), None, None, None),
            ],
        ),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n < 40)) for n in range(0, 55, 2)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_every_stage_produces_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        "row",
        "score",
        "n_lines",
        "leaks",
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results.append(docs_df.toArrow())
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in results
    ]
    assert (
        ids_by_stage[0]
        == ids_by_stage[1]
        == [None, *sorted([*range(40), 21]), 60, 61, 62, 65]
    )
    assert (
        3,
        generate_single_line_text(3),
        len(generate_single_line_text(3)),
    ) in collect_sorted_rows(results[1], "doc_id", "text", "n_chars")
    assert ids_by_stage[2] == [None, *range(40), 61, 65]
    assert ids_by_stage[3] == ids_by_stage[4] == [None, *range(40), 61]
    assert all(
        len(packed_ids) == 4 * n_tokens > 0
        for n_tokens, packed_ids in collect_sorted_rows(
            results[4], "n_tokens", "token_ids"
        )
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(results[4])


def test_dedup_stages_keep_one_copy_of_heavily_duplicated_text(spark, corpus_dir):
    duplicated_text = (
        f"{generate_single_line_text(70)}\n{generate_single_line_text(71)}"
    )
    docs_df = make_df(
        spark,
        SCHEMA,
        [
            (doc_id, duplicated_text, None, "web", len(duplicated_text))
            for doc_id in range(5, 20)
        ],
    )
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [(5, duplicated_text)]


def test_every_stage_accepts_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, SCHEMA, []), corpus_dir).count() == 0


def test_downstream_stages_accept_all_null_rows(spark, corpus_dir):
    nulls_df = make_df(spark, SCHEMA, [(None,) * 5])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_sorted_rows(stage(spark, nulls_df, corpus_dir)) == [(None,) * 5]
    assert collect_sorted_rows(
        corpus_pipeline.tokenize(spark, nulls_df, corpus_dir), "n_tokens"
    ) == [(0,)]


def test_stages_shuffle_text_at_most_once_and_never_sort_it(spark, corpus_dir, capsys):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id != 21"
    )
    operators_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).explain("formatted")
        operators_by_stage.append(
            re.findall(
                r"\) (Exchange|Sort)\nInput .*\b(?:text|row)#", capsys.readouterr().out
            )
        )
    assert operators_by_stage == [[], ["Exchange"], ["Exchange"], [], []]

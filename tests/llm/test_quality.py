"""Tests for the co-trained quality classifier. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, concat, explode, lit, when

from callweave.llm.quality import drop_low_quality, score_quality, train_quality
from callweave.llm.queries import quality_scores, read_table
from callweave.llm.training import held_out
from callweave.llm.words import word_hashes
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string, lang string"


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def generate_low_quality_text(seed, separator):
    return f" {separator} ".join(generate_text(seed, 80).split())


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, pipe-separated spam, and entirely unlabelled tilde-separated spam from the same link farm."""
    texts = [generate_text(seed, 80) for seed in range(200)]
    texts += [
        generate_low_quality_text(seed, "|" if seed < 260 else "~")
        for seed in range(200, 320)
    ]
    hosts = ["essays.library.test"] * 200 + ["cheap-link-farm.invalid"] * 120
    return make_df(
        spark,
        SCHEMA,
        [(n, text, f"site{n % 3}.{hosts[n]}", "xx") for n, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def few_labels(spark):
    valid_labels = [
        (doc_id, int(doc_id < 200)) for doc_id in (*range(30), *range(200, 220))
    ]
    return labels(
        spark, [*valid_labels, (0, 1), (31, None), (None, 0), (32, 7), (999, 0)]
    )


@pytest.fixture(scope="module")
def model(corpus, few_labels):
    return train_quality(
        with_conflicting_columns(corpus, "label", "tags", "content"),
        few_labels,
        confidence=0.9,
    )


def test_co_training_detects_unlabelled_spam_variant(corpus, few_labels, model):
    def collect_content_scores(quality_model):
        return [
            row.content_score
            for row in score_quality(
                corpus.filter("doc_id >= 260"), quality_model
            ).collect()
        ]

    baseline_model = train_quality(corpus, few_labels, rounds=0)
    assert all(model.pseudo_labels.values()) and not any(
        baseline_model.pseudo_labels.values()
    )
    assert (
        max(collect_content_scores(model))
        < 0.1
        < min(collect_content_scores(baseline_model))
    )
    assert collect_sorted_rows(drop_low_quality(corpus, model), "doc_id") == [
        (doc_id,) for doc_id in range(200)
    ]


def reference_content_features(text):
    char_counts = Counter(map(ord, text + "\n"))
    hashes = word_hashes([text])[0].tolist()
    n_chars = char_counts.total()
    n_lines = char_counts[ord("\n")]
    n_fields = n_lines + char_counts[ord(" ")]
    frequencies = [0.0] * (160 + 64)
    for code_point, count in char_counts.items():
        frequencies[code_point if code_point < 128 else 128 + code_point % 32] += (
            count / n_chars
        )
    for word_hash in hashes:
        frequencies[160 + word_hash % 64] += 0.25 / len(hashes)
    frequencies += [
        sum(a == b for a, b in zip(hashes, hashes[lag:])) / len(hashes)
        for lag in (1, 2)
    ]
    compression_ratio = len(zstandard.compress(text.encode(), 1)) / (
        len(text.encode()) + 10
    )
    log_stats = [*0.25 * np.log([n_chars / 1_000, n_fields / n_lines / 40])]
    log_stats += [
        *np.log(
            [
                n_chars / n_fields / 6,
                (len(hashes) + 1) / (n_fields + 1),
                compression_ratio,
            ]
        )
    ]
    quadratic_terms = [a * b for i, a in enumerate(log_stats) for b in log_stats[i:]]
    return np.array(
        [*np.sqrt(frequencies), *np.multiply(0.25, log_stats + quadratic_terms)],
        np.float16,
    )


def test_scores_match_per_document_reference(corpus, model):
    docs_df = corpus.withColumn("text", concat("text", lit(" Größe größe 語")))
    for row in score_quality(docs_df, model).collect():
        content_logit = model.views["content"](reference_content_features(row.text))
        metadata_logit = np.log(row.metadata_score / (1 - row.metadata_score))
        logits = np.array(
            [
                content_logit,
                model.combination(np.array([content_logit, metadata_logit])),
            ]
        )
        assert [row.content_score, row.score] == pytest.approx(
            1 / (1 + np.exp(-logits))
        )


def test_each_view_depends_only_on_its_own_columns(corpus, model):
    def collect_scores(view, **overrides):
        docs_df = corpus.withColumns(
            {name: lit(value) for name, value in overrides.items()}
        )
        return [
            score
            for _, score in collect_sorted_rows(
                score_quality(docs_df, model), "doc_id", f"{view}_score"
            )
        ]

    assert (
        collect_scores("metadata", text="other words")
        == collect_scores("metadata")
        != collect_scores("metadata", source="other")
    )
    assert (
        collect_scores("content", source="other")
        == collect_scores("content")
        != collect_scores("content", text="other words")
    )


def test_supports_custom_metadata_columns(spark, corpus, few_labels):
    out_links = when(col("doc_id") < 200, 3.0).otherwise(col("doc_id") + 900.0)
    pages_df = corpus.withColumns({"out.links": out_links, "row": col("doc_id") < 200})
    quality_model = train_quality(
        pages_df, few_labels, metadata=["out.links", "row"], rounds=0
    )
    scores = collect_sorted_rows(
        score_quality(pages_df.drop("source"), quality_model),
        "doc_id",
        "metadata_score",
    )
    assert all((score > 0.5) == (doc_id < 200) for doc_id, score in scores)
    edge_case_values = explode(lit([None, float("nan"), float("inf"), -1.0, 0.0]))
    scores = collect_sorted_rows(
        score_quality(
            pages_df.limit(1).withColumn("out.links", edge_case_values), quality_model
        ),
        "score",
    )
    assert len(scores) == 5 and all(0 <= score <= 1 for (score,) in scores)
    with pytest.raises(ValueError, match="content view"):
        train_quality(pages_df, few_labels, metadata=["Text"])


def test_handles_edge_case_rows(spark, model):
    clean_text = generate_text(900, 80)
    texts = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text),
        (5, generate_text(901, 90_000)),
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [
            *texts,
            (6, clean_text + generate_low_quality_text(902, "|") * 2_000),
        ]
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "score", "keep", "row", "tags"
    )
    assert collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score")[
        1:4
    ] == [(1, 0), (2, 0), (3, 0)]
    assert collect_sorted_rows(drop_low_quality(docs_df, model), "doc_id", "score") == [
        (n, "extra") for n in (None, 4, 4, 5)
    ]


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_missing_class_skips_training_and_keeps_documents_with_words(spark, known):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    quality_model = train_quality(docs_df, labels(spark, known))
    assert quality_model is None and collect_sorted_rows(
        drop_low_quality(docs_df, quality_model), "doc_id"
    ) == [(1,)]


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 50)), (2, generate_low_quality_text(2, "|"))]
    )
    scores = collect_sorted_rows(
        score_quality(
            docs_df, train_quality(docs_df, labels(spark, [(1, 1), (2, 0)]), rounds=1)
        ),
        "score",
    )
    assert all(0 <= score <= 1 for (score,) in scores)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pairs = collect_sorted_rows(scored_df.filter("held_out"), "quality", "keep")
    outcomes = Counter(quality == keep for quality, keep in pairs)
    assert outcomes[True] > 0.97 * outcomes.total()


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_quality = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    relabelled_df = read_table(spark, tiny_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    relabelled_df.write.parquet(str(tmp_path / "labels.parquet"))
    original_scores, relabelled_scores = (
        collect_sorted_rows(quality_scores(spark, str(data_dir)), "doc_id", "score")
        for data_dir in (tiny_dir, tmp_path)
    )
    assert (
        dict(original_scores) == pytest.approx(dict(relabelled_scores))
        and len({score for _, score in original_scores}) > 2
    )

"""Tests for language identification on the sample corpus and two synthetic languages."""

import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql.functions import avg, col, when

from callweave.llm.language import (
    Calibration,
    calibrate,
    identify_languages,
    train_dictionaries,
)
from callweave.llm.queries import document_languages, read_table
from callweave.llm.training import held_out
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LANGUAGES = {"soft": SYLLABLES, "harsh": "krz prš čt vl šk dž zd tr ščy gry".split()}


@pytest.fixture(scope="module")
def dictionaries(spark):
    languages = list(LANGUAGES) * 30
    rows = [
        (seed, generate_text(seed, 100, LANGUAGES[lang]), lang)
        for seed, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (70, "unlabelled", None),
        (71, None, "soft"),
        (72, "123", "digits"),
        (None, "no id", "none"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows),
        "label",
        "words",
    )
    return train_dictionaries(docs_df, dictionary_bytes=4_000)


def test_dictionaries_are_bounded_and_exist_only_for_languages_with_letters(
    dictionaries,
):
    assert dictionaries.keys() == LANGUAGES.keys()
    assert all(3_900 < len(content) <= 4_001 for content in dictionaries.values())


def test_handles_edge_case_rows(spark, dictionaries):
    soft_text, harsh_text = (
        generate_text(100, 30, syllables) for syllables in LANGUAGES.values()
    )
    mostly_harsh_text = (
        f"{generate_text(1, 20_000)} {generate_text(2, 80_000, LANGUAGES['harsh'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (4, soft_text.upper()),
        (5, harsh_text),
        (5, harsh_text),
        (None, mostly_harsh_text),
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "language"),
        dictionaries,
    ).toArrow()
    expected = [
        (None, "harsh"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "soft"),
        (5, "harsh"),
        (5, "harsh"),
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "language")
        == collect_sorted_rows(result, "doc_id", "best_language")
        == expected
    )
    assert [
        round(score, 2) for _, score in collect_sorted_rows(result, "doc_id", "score")
    ] == [1, 0, 0, 0, 1, 1, 1]


def test_low_margin_is_undetermined_and_ties_break_alphabetically(spark, dictionaries):
    result_df = identify_languages(
        documents(spark, [(1, "совсем другой язык")]), dictionaries
    )
    assert collect_sorted_rows(
        result_df, "language", "best_language", "margin", "score"
    ) == [("und", "harsh", 0, 0.5)]


def test_handles_empty_training_set_single_language_and_empty_input(
    spark, dictionaries
):
    assert (
        train_dictionaries(
            make_df(spark, "doc_id bigint, text string, lang string", [])
        )
        == {}
    )
    docs_df = documents(spark, [(1, "words")])
    assert collect_sorted_rows(
        identify_languages(docs_df, {}), "language", "score"
    ) == [("und", 0)]
    assert collect_sorted_rows(
        identify_languages(docs_df, {"only": b" a "}), "language", "score"
    ) == [("only", 1)]
    assert identify_languages(documents(spark, []), dictionaries).count() == 0


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    pairs = collect_sorted_rows(
        held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    outcomes = Counter(actual == predicted for actual, predicted in pairs)
    assert outcomes[True] > 0.97 * outcomes.total()


def test_accuracy_on_short_texts(spark, dictionaries):
    rows = [
        (seed, generate_text(seed, 4, LANGUAGES[lang]))
        for seed, lang in enumerate(list(LANGUAGES) * 50, start=200)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, rows), dictionaries),
        "doc_id",
        "best_language",
    )
    assert sum(lang == list(LANGUAGES)[seed % 2] for seed, lang in predictions) >= 98


def reference_compressed_size(text, dictionary):
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=3,
        window_log=20,
        hash_log=16,
        chain_log=17,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    normalized = "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    ).encode()
    blocks = (
        normalized[start : start + 8_192] for start in range(0, len(normalized), 8_192)
    )
    return sum(len(compress(bytes(8) + b" " + block + bytes(64))) for block in blocks)


def test_predictions_match_per_document_reference(spark, dictionaries):
    texts = [
        f"{generate_text(n, n * n)} 42 {generate_text(n, (60 - n) ** 2, LANGUAGES['harsh'])}".title()
        for n in range(61)
    ]
    for row in identify_languages(
        documents(spark, enumerate(texts)), dictionaries
    ).collect():
        (best_size, best_lang), (second_size, _) = sorted(
            (reference_compressed_size(row.text, dictionaries[lang]), lang)
            for lang in LANGUAGES
        )
        score = 1 / (1 + (1 + (second_size - best_size) / best_size**0.5) ** -8)
        assert (row.best_language, row.margin, row.score) == pytest.approx(
            (best_lang, 1 - best_size / second_size, score)
        )


@pytest.mark.parametrize("right_in_ten", [7, 9])
def test_mean_calibrated_score_approximates_accuracy(spark, dictionaries, right_in_ten):
    languages = list(LANGUAGES)
    rows = [
        (
            n,
            generate_text(n, 40, LANGUAGES[languages[n % 2]]),
            languages[(n + (n // 2 % 10 >= right_in_ten)) % 2],
        )
        for n in range(300, 500)
    ]
    edge_case_rows = [
        (1, None, "soft"),
        (2, "12", "harsh"),
        (3, "a", None),
        (4, "a", "other"),
        (None, "a", "soft"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, lang string", rows + edge_case_rows
    )
    calibration = calibrate(
        with_conflicting_columns(docs_df, "label", "losses"), dictionaries
    )
    result_df = identify_languages(
        docs_df.filter("doc_id >= 300"), dictionaries, calibration=calibration
    )
    assert result_df.agg(avg("score")).first()[0] == pytest.approx(
        right_in_ten / 10, abs=0.03
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "soft"), (2, "word", "other")]])
def test_calibration_falls_back_to_default_without_valid_rows(
    spark, dictionaries, rows
):
    docs_df = make_df(spark, "doc_id bigint, text string, lang string", rows)
    assert calibrate(docs_df, dictionaries) == calibrate(docs_df, {}) == Calibration()


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_dir, tmp_path):
    altered_lang = when(held_out(), "made up").otherwise(col("lang"))
    relabelled_df = read_table(spark, tiny_dir, "documents").withColumn(
        "lang", altered_lang
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(document_languages(spark, tiny_dir))

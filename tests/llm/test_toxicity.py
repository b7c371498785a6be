"""Tests for the string kernel and the toxicity classifier. The insulting sentences are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from callweave.llm.queries import read_table, toxicity_scores
from callweave.llm.string_kernel import (
    DECAY,
    MAX_GAPS,
    ORDER,
    Landmarks,
    Sentences,
    Strings,
)
from callweave.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from callweave.llm.training import LinearModel, held_out
from callweave.llm.words import chunk_texts
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

INSULTS = ["dimwit", "numbskull", "blockhead", "nitwit"]
KERNEL_INPUTS = ["dimwit", "dimxwit", "a dim wit", "ab", "blockhead dimwit", "aaaaaaaa"]


def generate_sentence(seed, word):
    return f"{generate_text(seed, 3)} {word} {generate_text(-seed, 3)}".replace(
        ".", ""
    ).replace("\n", " ")


@pytest.fixture(scope="module")
def model():
    """Return a toxicity model trained on labelled sentences."""
    rng = random.Random(1)
    words = [
        rng.choice(INSULTS) if seed % 4 == 0 else generate_text(seed + 9_000, 1)
        for seed in range(1_200)
    ]
    texts = [generate_sentence(seed, word) for seed, word in enumerate(words)]
    return fit_toxicity(texts, [int(seed % 4 == 0) for seed in range(1_200)])


def reference_kernel(left, right):
    def extract_features(string):
        padded, weights = f" {string} ", Counter()
        for indices in combinations(range(len(padded)), ORDER):
            if (gaps := indices[-1] - indices[0] + 1 - ORDER) <= MAX_GAPS:
                weights["".join(padded[index] for index in indices)] += DECAY**gaps
        return weights

    right_features = extract_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in extract_features(left).items()
    )


def test_kernel_and_landmark_features_match_reference_kernel():
    expected = np.array(
        [
            [reference_kernel(left, right) for right in KERNEL_INPUTS]
            for left in KERNEL_INPUTS
        ]
    )
    landmarks = Landmarks(KERNEL_INPUTS)
    assert landmarks.kernel(KERNEL_INPUTS) == pytest.approx(expected)
    assert landmarks.features(KERNEL_INPUTS) @ landmarks.features(
        KERNEL_INPUTS
    ).T == pytest.approx(expected, abs=1e-3)


def test_expansion_matches_weighted_features():
    landmarks = Landmarks(KERNEL_INPUTS[:3])
    weights = np.array([0.5, -2.0, 1.0])
    assert Strings.of(KERNEL_INPUTS).evaluate(
        landmarks.expand(weights)
    ) == pytest.approx(landmarks.features(KERNEL_INPUTS) @ weights, 1e-4)


def test_document_scores_match_reference_kernel(spark):
    landmarks = Landmarks(KERNEL_INPUTS[:3])
    weights = np.array([0.5, -0.2, 1.0])
    rng = random.Random(2)
    gram = [
        [reference_kernel(left, right) for right in KERNEL_INPUTS[:3]]
        for left in KERNEL_INPUTS[:3]
    ]
    dual_coefs = np.linalg.solve(gram, landmarks.features(KERNEL_INPUTS[:3]) @ weights)
    vocabulary = "dimwit dimxwit dim wit dimwich kind words blockhead".split()
    texts = [
        [" ".join(rng.sample(vocabulary, 2)) for _ in range(rng.randint(1, 5))]
        for _ in range(30)
    ]

    def compute_margin(sentence):
        return (
            dual_coefs
            @ [reference_kernel(sentence, landmark) for landmark in KERNEL_INPUTS[:3]]
            - 1
        )

    docs = documents(spark, enumerate(map(". ".join, texts)))
    scored_df = score_toxicity(
        docs,
        ToxicityModel(
            landmarks.expand(weights), -1.0, LinearModel(np.array([0.5]), 0.2)
        ),
    )
    max_margins = np.array([max(map(compute_margin, text)) for text in texts])
    expected = 1 / (1 + np.exp(-0.5 * max_margins - 0.2))
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected, abs=1e-4)


def test_sentences_are_normalized():
    (chunk,) = chunk_texts(
        ["So, D I M w i t. Next one\nn.i.t.w.1.t?! a", None, "b " + "word " * 13]
    )
    sentences = Sentences.split(chunk)
    texts = [sentences.text(index) for index in range(len(sentences.rows))]
    assert texts == [
        "so dimwit",
        "next one",
        "nitwt",
        "a",
        "b" + " word" * 11,
        "word word",
    ]
    assert sentences.rows.tolist() == [0, 0, 0, 0, 2, 2]


def test_collapses_repeated_letters_and_maps_lookalikes_only_next_to_letters():
    (chunk,) = chunk_texts(["Sooo o0ld 1337 $5 b-b-b@d d d d"])
    assert Sentences.split(chunk).text(0) == "so old bad d"


def test_consecutive_duplicate_words_count_once_per_sentence():
    landmarks = Landmarks(["dimwit"])
    expansion = landmarks.expand(landmarks.features(["dimwit"])[0])
    (chunk,) = chunk_texts(
        ["dimwich. dimwich dimwich dimwich. dimwich or dimwich", "dimwich", "..."]
    )
    sentences = Sentences.split(chunk)
    single, repeated, nonadjacent, _ = sentences.evaluate(expansion)
    assert repeated > 2 * single > 0
    assert sentences.evaluate_without_echoes(expansion) == pytest.approx(
        [single, single, nonadjacent, single]
    )


@pytest.mark.parametrize(
    "insult",
    [
        "DIMWIT",
        "d i m w i t",
        "n.u.m.b.s.k.u.l.l",
        "blockxhead",
        "numb skull",
        "blockheead",
        "nuxmbskuzll",
        "nixtwzit",
        "dimxzwit",
        "niiiitwiiiittt",
        "n1tw1t",
        "bl0ckh3@d",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    scores = model.assess(
        [generate_sentence(5_000, insult), generate_sentence(5_000, "harmless")]
    )[0]
    assert scores[0] > 0.5 > scores[1]


@pytest.mark.parametrize("clean_words", [50, 500, 20_000])
def test_document_score_is_max_sentence_score_regardless_of_length(model, clean_words):
    clean_sentences = [
        generate_sentence(seed, "fine")
        for seed in range(7_000, 7_000 + clean_words // 7)
    ]
    insults = [
        generate_sentence(seed, INSULTS[seed % 4]) for seed in range(6_000, 6_012)
    ]
    texts = [
        ". ".join([*clean_sentences[:3], insult, *clean_sentences[3:]])
        for insult in insults
    ]
    scores, _, toxic_sentence_counts = model.assess(texts)
    assert scores == pytest.approx(
        np.maximum(model.assess(insults)[0], model.assess(clean_sentences)[0].max())
    )
    assert (scores >= 0.5).all() and (toxic_sentence_counts == 1).all()


def test_scores_edge_case_rows(spark, model):
    long_text = generate_text(1, 80_000)
    toxic_text = f"{long_text}\n" + ". ".join(
        generate_sentence(seed, "blockhead") for seed in range(3)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "123 !!"),
        (4, long_text),
        (5, toxic_text),
        (None, "you nitwit"),
        (None, "you nitwit"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    ).toArrow()
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert collect_sorted_rows(scored, "doc_id", "score", "n_sentences")[2:5] == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, None), (None, 0), (3, 0), (9, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "you nitwit"), (2, "hello there"), (3, None)])
    untrained_model = train_toxicity(
        docs, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, untrained_model), "score")
        == [(0.0,)] * 3
    )
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_fitting_very_short_texts_gives_finite_scores():
    assert np.isfinite(
        fit_toxicity(["a", "b", ""], [1, 0, 0]).assess(["a", "something else"])[0]
    ).all()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = toxicity_scores(spark, sample_dir)
    confusion_matrix = Counter(
        collect_sorted_rows(
            scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)

"""Tests that evaluate the models on held-out data. All transcript text is synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from callweave.definitions import build_definition_query
from callweave.learning.classification import (
    SPEAKER_ROLES,
    _build_sector_labels,
    predict_company_sector,
    predict_speaker_type,
)
from callweave.learning.embeddings import embed_nodes, graph_node_embeddings
from callweave.learning.recommendations import recommend_analyst_coverage
from callweave.learning.text_classifier import TextClassifier
from callweave.sources.schemas import ANALYSTS, EXECUTIVES, OPERATOR
from callweave.sources.tables import Sources
from tests.small_world import TABLES
from tests.support import (
    run_sql_definition,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_sources,
)

THEMES = [
    ["ore", "smelter", "drilling", "reserve"],
    ["loan", "deposit", "credit", "mortgage"],
    ["cloud", "licence", "churn", "seat"],
]


def test_predicts_speaker_types_for_held_out_passages(spark, sample_dir, warehouse):
    predictions = collect_sorted_rows(
        predict_speaker_type(spark, sample_dir, warehouse.root)
    )
    assert [row[:3] for row in predictions] == collect_sorted_rows(
        run_sql_definition(sample_dir, "passages_to_classify")
    )
    assert {row[3] for row in predictions} == set(SPEAKER_ROLES)

    outcomes = defaultdict(list)
    for _, held_out, actual, predicted in predictions:
        if held_out and actual in SPEAKER_ROLES:
            outcomes[actual].append(actual == predicted)
            outcomes[None].append(actual == predicted)
    accuracy = {role: mean(correct) for role, correct in outcomes.items()}
    assert accuracy[None] >= 0.8 and min(accuracy.values()) >= 0.6
    report_df = spark.read.parquet(warehouse.path("reports/speaker_type_accuracy"))
    assert dict(
        collect_sorted_rows(report_df, "actual_type", "accuracy")
    ) == pytest.approx(accuracy)

    model = TextClassifier.load(warehouse.path("models/speaker_type/1"))
    scored_df = model.with_evidence(
        make_df(spark, "text string", [("Please press star to join the queue.",)])
    )
    assert collect_sorted_rows(scored_df.select(model.best_class(col("evidence")))) == [
        (OPERATOR,)
    ]


def test_held_out_labels_do_not_leak_into_speaker_model(spark, tmp_path):
    texts = [
        "why though?",
        "sales rose",
        "why though?",
        "why though?",
        "",
        None,
        "sales rose",
    ]
    roles = [ANALYSTS, EXECUTIVES, OPERATOR, OPERATOR, OPERATOR, OPERATOR, None]
    versions = [1, 1, 2, 2, 2, 2, 1]
    tables = {
        "transcript_detail": [(2, 2, 1, "Alder", "Call", date(2022, 1, 1), None)],
        "transcript_component": [
            (n, versions[n], n, None, text) for n, text in enumerate(texts)
        ],
        "component_person": [(n, "Kim", role) for n, role in enumerate(roles)],
    }
    predictions_df = predict_speaker_type(spark, write_sources(tmp_path, tables))
    predicted = dict(
        collect_sorted_rows(predictions_df, "transcriptcomponentid", "predicted_type")
    )
    assert predicted.pop(4) in (ANALYSTS, EXECUTIVES)
    assert predicted == {2: ANALYSTS, 3: ANALYSTS, 6: EXECUTIVES}


def test_predicts_sectors_for_held_out_companies(spark, sample_dir):
    predictions = collect_sorted_rows(predict_company_sector(spark, sample_dir))
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        run_sql_definition(sample_dir, "companies_to_classify")
    )
    assert (
        mean(actual == predicted for _, actual, predicted in predictions if actual)
        >= 0.7
    )


@pytest.mark.parametrize(
    ("tags", "predicted"), [([(5, 3)], None), ([(5, 3), (1, 2)], "2")]
)
def test_only_sectors_seen_in_training_are_predicted(spark, tmp_path, tags, predicted):
    predictions_df = predict_company_sector(
        spark, write_sources(tmp_path, {**TABLES, "company_industry": tags})
    )
    expected = [(2, None), (4, None), (5, "7"), (6, None)]
    assert collect_sorted_rows(predictions_df.filter("companyid > 1")) == [
        (*company, predicted) for company in expected
    ]


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, sample_dir, warehouse
):
    coverage = defaultdict(list)
    for analyst, company, _, first_date, _ in collect_sorted_rows(
        run_sql_definition(sample_dir, "coverage")
    ):
        coverage[analyst].append((first_date or date.min, company))
    held_out = {
        analyst: max(entries)[1]
        for analyst, entries in coverage.items()
        if len(entries) >= 3
    }
    train_coverage = {
        analyst: {company for _, company in entries} - {held_out.get(analyst)}
        for analyst, entries in coverage.items()
    }
    analyst_counts = Counter(
        company for companies in train_coverage.values() for company in companies
    )
    popularity_ranking = sorted(
        analyst_counts, key=lambda company: (-analyst_counts[company], company)
    )

    recommended = defaultdict(list)
    recommendations = collect_sorted_rows(
        recommend_analyst_coverage(spark, sample_dir, warehouse.root)
    )
    for analyst, rank, company, held_out_company in recommendations:
        recommended[analyst].append(company)
        assert (rank, held_out_company) == (
            len(recommended[analyst]),
            held_out[analyst],
        )
    candidates = {
        analyst: [
            company
            for company in popularity_ranking
            if company not in train_coverage[analyst]
        ]
        for analyst in held_out
    }
    for analyst, companies in candidates.items():
        assert (
            len(set(recommended[analyst]) & set(companies))
            == len(recommended[analyst])
            == 10
        )

    hit_rates = {
        "similar_companies": mean(
            company in recommended[analyst] for analyst, company in held_out.items()
        ),
        "most_followed": mean(
            company in candidates[analyst][:10] for analyst, company in held_out.items()
        ),
    }
    assert (
        hit_rates["similar_companies"] >= 0.25
        and hit_rates["similar_companies"] > hit_rates["most_followed"]
    )
    report_df = spark.read.parquet(warehouse.path("reports/coverage_hit_rate"))
    assert dict(collect_sorted_rows(report_df, "method", "hit_rate")) == pytest.approx(
        hit_rates
    )


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    call_dates = {1: date(2020, 1, 1), 2: date(2020, 1, 1), 3: None, 4: None}
    attendance = [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8), (4, 9)]
    tables = {
        "transcript_detail": [
            (n, n, n, "Name", "Call", call_date, None)
            for n, call_date in call_dates.items()
        ],
        "transcript_component": [
            (n, call, n, analyst, "why?")
            for n, (call, analyst) in enumerate(attendance)
        ],
        "component_person": [(n, None, ANALYSTS) for n in range(len(attendance))],
    }
    recommendations_df = recommend_analyst_coverage(
        spark, write_sources(tmp_path, tables)
    )
    assert collect_sorted_rows(recommendations_df) == [(7, 1, 2, 2), (7, 2, 4, 2)]


def test_company_weight_is_square_root_of_version_count(spark, tmp_path):
    version_counts = {1: 1, 2: 9, 3: 100, 4: 400}
    listings = [
        (n, n, company, None, None, None, None)
        for company, count in version_counts.items()
        for n in range(count)
    ]
    sources = Sources.at(
        spark, write_sources(tmp_path, {"transcript_detail": listings})
    )
    weights = dict(
        collect_sorted_rows(
            _build_sector_labels(sources).groupBy("companyid").sum("weight")
        )
    )
    assert weights == pytest.approx({1: 1, 2: 3, 3: 10, 4: 20})


def test_embeddings_predict_held_out_edges(spark, sample_dir):
    rng = random.Random(6)
    edges = collect_sorted_rows(
        run_sql(
            sample_dir,
            f"SELECT -person_id, keydevid FROM ({build_definition_query('attendance')})",
        )
    )
    rng.shuffle(edges)
    held_out_edges = edges[: len(edges) // 10]
    train_edges = edges[len(edges) // 10 :]
    nodes_df = make_df(
        spark, "node bigint", {(node,) for edge in edges for node in edge}
    )
    vectors = dict(
        collect_sorted_rows(
            embed_nodes(
                nodes_df, make_df(spark, "src bigint, dst bigint", train_edges), 32, 4
            )
        )
    )
    calls = sorted({call for _, call in edges})
    ranked_correctly = [
        np.dot(vectors[person], vectors[call])
        > np.dot(vectors[person], vectors[rng.choice(calls)])
        for person, call in held_out_edges
    ]
    assert mean(map(bool, ranked_correctly)) >= 0.8


def test_every_company_call_and_speaker_has_unit_norm_embedding(spark, world_dir):
    vectors = collect_sorted_rows(graph_node_embeddings(spark, world_dir, dimensions=8))
    assert Counter(label for label, _, _ in vectors) == {
        "Company": 4,
        "ECC": 5,
        "Participant": 2,
    }
    assert np.linalg.norm(
        [vector for _, _, vector in vectors], axis=1
    ) == pytest.approx(1, rel=1e-5)

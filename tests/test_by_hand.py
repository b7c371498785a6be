"""Tests of analytics and audits against hand-computed results. All names and texts are synthetic."""

from datetime import UTC, date, datetime
from math import log, sqrt

import pytest

from callweave.analytics import tone, transcripts
from callweave.audits import load_losses, source_quality
from tests.small_world import (
    ALDER,
    BIRCH,
    CEDAR,
    DOGWOOD,
    ELM,
    FIR,
    KIM,
    LEE,
    SAM,
    TABLES,
)
from tests.support import collect_sorted_rows, write_sources

FEBRUARY, SEPTEMBER, OCTOBER = (date(2020, month, 1) for month in (2, 9, 10))
JANUARY = date(2021, 1, 5)
ANSWER = "Margin fell; margin slipped"
SPEAKERS = {
    KIM: ("Kim", "Executives"),
    SAM: ("Sam", "Analysts"),
    LEE: ("Lee", "Analysts"),
}
PASSAGES = [
    (11, 1, 1, KIM, "Sales rose"),
    (12, 1, 2, SAM, "draft"),
    (13, 1, 3, KIM, ANSWER),
    (21, 2, 1, KIM, "Sales rose"),
    (22, 2, 2, SAM, "Inflation?"),
    (41, 4, 1, KIM, "Sales grew, sales fell"),
    (42, 4, 2, SAM, "Tariffs tough?"),
    (43, 4, 5, LEE, None),
    (51, 5, 1, KIM, "supply-chain"),
    (52, 5, 2, LEE, "margin"),
    (61, 6, 1, KIM, "beat"),
]
ONE_YEAR_TABLES = TABLES | {
    "transcript_detail": [
        *(
            (n, 100, ALDER, "Alder", "Q4 2019 Earnings Call", FEBRUARY, "10:00:00")
            for n in (1, 2, 3)
        ),
        (4, 200, ALDER, "Alder Inc", "Q3 2020 Earnings Call", OCTOBER, "10:00:00"),
        (5, 300, BIRCH, "Birch", "Investor Day", SEPTEMBER, "10:00:00"),
        (6, 400, ALDER, "Alder", "Q1 2021 Earnings Call", JANUARY, None),
    ],
    # Version 2 is published exactly a day after its call, version 3 a second later, and version 4 before its call.
    "transcript": [
        (1, datetime(2020, 2, 1, 12, tzinfo=UTC)),
        (2, datetime(2020, 2, 2, 10, tzinfo=UTC)),
        (3, datetime(2020, 2, 2, 10, 0, 1, tzinfo=UTC)),
        (4, datetime(2020, 10, 1, 9, 59, 30, tzinfo=UTC)),
        (5, None),
        (6, None),
    ],
    "transcript_component": PASSAGES,
    "component_person": [
        (component_id, *SPEAKERS[person_id])
        for component_id, _, _, person_id, _ in PASSAGES
    ],
}


def bm25(doc_freq, term_freq, doc_length):
    """Return the BM25 score for the test corpus of eight statements with text and seventeen terms in total."""
    idf = log(1 + (8 - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * doc_length * 8 / 17))
    )


SMALL_WORLD_EXPECTED_ROWS = {
    source_quality.speaker_conflicts: [
        (KIM, 1, 3, 3, "Kim", "Executives"),
        (SAM, 2, 2, 2, "Sam", "Analysts"),
    ],
    source_quality.symbol_audit: [
        (ALDER, 3, "AD", "AAAA", 0),
        (BIRCH, 1, "BIR", None, 0),
        (CEDAR, 1, "CED", None, 0),
        (DOGWOOD, 1, "DOG", None, 0),
        (ELM, 1, "ELM", None, 0),
        (FIR, 2, "", None, 0),
    ],
    source_quality.unique_key_violations: [
        ("call_owner", "100", 2),
        ("call_owner", "600", 2),
        ("company_name", "1", 3),
        ("listing", "11/1", 2),
        ("listing", "20/2", 2),
        ("passage_speaker", "111", 3),
    ],
    load_losses.skipped_edges: [
        ("PARTICIPATED_IN", SAM, 700, False),
        ("WAS_GIVEN_AT", 701, 700, True),
    ],
}


@pytest.fixture(scope="module")
def year_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("year"), ONE_YEAR_TABLES)


def test_tone_accepts_word_lists_of_any_length_and_case(spark, year_dir):
    negative_words = ["SALES", *(f"unused{index}" for index in range(50_000))]
    scored_df = tone.call_tone(
        spark, year_dir, positive_words=[], negative_words=negative_words
    ).filter("tone IS NOT NULL")
    assert collect_sorted_rows(scored_df, "keydevid", "positive", "negative") == [
        (100, 0, 1),
        (200, 0, 2),
    ]

"""A small hand-written dataset in which each row covers one rule. All names and texts are synthetic."""

from datetime import UTC, date, datetime

from tests.support import write_sources

ALDER, BIRCH, CEDAR, DOGWOOD, ELM, FIR = range(1, 7)
KIM, SAM, LEE, OLA = 7, 8, 9, 10

EARLY = datetime(2015, 1, 1, tzinfo=UTC)
LATE = datetime(2021, 1, 1, tzinfo=UTC)
EDGE_CASE_TEXT = ' Välkomna, "alla"\r\n\\ 🙂\u2028'

TABLES = {
    "transcript_detail": [
        (10, 100, ALDER, "Alder", "Q1 draft", date(2014, 3, 31), "23:30:00"),
        (11, 100, ALDER, "Alder Inc", "Q1 final", date(2014, 3, 31), "23:30:00"),
        (11, 100, ALDER, "Alder Inc", "Q1 final", date(2014, 3, 31), "23:30:00"),
        # A joint call, and one version listed under two calls.
        (11, 100, BIRCH, "Birch", "Q1 final", date(2014, 3, 31), "23:30:00"),
        (20, 200, BIRCH, "Birch", "New Year call", date(2014, 1, 1), "09:00:00"),
        (20, 250, BIRCH, "Birch", "", date(2014, 4, 1), "00:00:00"),
        # Cedar's only call is on the cutoff date, and Dogwood has a null city.
        (30, 300, CEDAR, "Cedar", "Boundary only", date(2014, 1, 1), "10:00:00"),
        (40, 400, DOGWOOD, "Dogwood", "No city", date(2015, 6, 1), "12:00:00"),
        (50, 500, ALDER, "Old Alder", "Too old", date(2013, 12, 31), "12:00:00"),
        (60, 600, DOGWOOD, "Dogwood", "No time", date(2016, 10, 1), None),
        (60, 600, ELM, "Elm", "No time", date(2016, 10, 1), None),
        (69, 700, BIRCH, "Birch", "Withdrawn title", date(2016, 12, 31), "08:00:00"),
        (70, 700, BIRCH, "Birch", None, date(2016, 12, 31), "08:00:00"),
        # One of Fir's rows has a null call id, so the company is marked as failed.
        (80, None, FIR, "Fir", "No call id", date(2017, 2, 1), "08:00:00"),
        (81, 800, FIR, "Fir", "Sound call", date(2017, 5, 1), "08:00:00"),
        (82, 900, FIR, "Fir", "Bad time", date(2017, 8, 1), "24:00:00"),
        (90, 950, None, None, "No company", date(2018, 1, 1), "08:00:00"),
    ],
    "company_symbol": [
        (ALDER, "AAAA", 1),
        (ALDER, "AL", 1),
        (ALDER, "AD", 1),
        (ALDER, "A", 0),
        (ALDER, None, 1),
        (BIRCH, "BIR", 1),
        (CEDAR, "CED", 1),
        (DOGWOOD, "DOG", 1),
        (ELM, "ELM", 1),
        (FIR, "", 1),
        (FIR, "F", 1),
        (None, "X", 1),
    ],
    "company_profile": [
        (ALDER, "Lund", 1, 1),
        (BIRCH, "Oslo", 2, 2),
        (CEDAR, "Lund", 1, 1),
        (DOGWOOD, None, 1, 1),
        (ELM, "Umeå", 1, 1),
        (FIR, "Oslo", 1, 2),
    ],
    "country_geo": [(1, "Sweden"), (2, "Norway")],
    "company_industry": [
        (ALDER, 1),
        (ALDER, 2),
        (BIRCH, 2),
        (BIRCH, 3),
        (CEDAR, 2),
        (DOGWOOD, 2),
        (ELM, 3),
        (FIR, 3),
        (FIR, None),
    ],
    "industry_sic": [
        (1, "0100", None),
        (2, "2800", "Chemicals"),
        (3, "7372", "Software"),
    ],
    # Version 60 was never published, and version 11 was published years after its call.
    "transcript": [
        (11, LATE),
        (70, None),
        *((version, EARLY) for version in (10, 20, 30, 40, 50, 80, 81)),
    ],
    "transcript_component": [
        (101, 10, 1, KIM, "draft opening"),
        (102, 10, 2, SAM, "draft question"),
        (103, 10, 3, KIM, None),
        (111, 11, 1, KIM, EDGE_CASE_TEXT),
        (112, 11, 2, SAM, "final question without a speaker row"),
        (201, 20, 1, None, ""),
        (601, 60, 1, LEE, "unpublished"),
        (701, 70, None, SAM, "null"),
        (801, 80, 1, OLA, "belongs to no call"),
        (811, 81, 1, OLA, "withheld with its company"),
    ],
    "component_person": [
        (101, "Kim", "Executives"),
        (102, "Sam", "Analysts"),
        (103, "Kim", "Executives"),
        (111, None, "Analysts"),
        (111, "Kim", "Operator"),
        (111, "Kim", "Executives"),
        (201, "Operator", "Operator"),
        (601, "Lee", "Analysts"),
        (701, "Sam R", "Executives"),
        (801, "Ola", "Executives"),
        (811, "Ola", "Executives"),
    ],
    "failed_company_log": [
        (1, 1, " 001\r"),
        (2, 1, "2.0"),
        (3, 2, "2"),
        (4, 1, "999"),
        (5, 1, None),
    ],
    "call_feed": [
        (1, 1.0, "100", "Stored already", "2020-01-01T00:00:00Z"),
        (2, 3.0, "1000", "Unknown company", "2020-01-01T00:00:00Z"),
        (3, 2.0, "1000", None, "2020-01-01T00:00:00Z"),
        (4, 2.0, " 1000.0 ", "First usable", "2020-12-31T23:59:59Z"),
        (5, 1.0, "1000", "Too late", None),
    ],
    "statement_feed": [
        (
            1,
            '{"c_transcriptcomponentid": 102, "keydevid": 200, "componenttext": "outvoted"}',
        ),
        (
            2,
            '{"c_transcriptcomponentid": "102", "keydevid": 404, "c_componentorder": 2}',
        ),
        (
            3,
            '{"c_transcriptcomponentid": 103, "transcriptpersonname": "Kim", "c_componentorder": 3.0}',
        ),
        (
            4,
            '{"c_transcriptcomponentid": 999, "keydevid": 100, "componenttext": "new"}',
        ),
        (5, '{"c_transcriptcomponentid": 201, "componenttext": "cut o'),
    ],
}


def listing(version_id, call_id, company_id, title="Call"):
    """Return a row of ``transcript_detail``."""
    return version_id, call_id, company_id, "Name", title, date(2020, 1, 1), "08:00:00"


def sources(folder, listings, components, speakers):
    """Write this dataset with the given transcripts instead, all published and with executive speakers."""
    tables = {
        "transcript_detail": listings,
        "transcript": {(row[0], None) for row in listings},
        "transcript_component": components,
        "component_person": [
            (component_id, name, "Executives") for component_id, name in speakers
        ],
    }
    return write_sources(folder, TABLES | tables)

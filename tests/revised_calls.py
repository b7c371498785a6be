"""Source data with three transcript versions per call. All names and texts are synthetic."""

from datetime import date
from pathlib import Path

from tests.small_world import ALDER, TABLES
from tests.support import write_sources

CALLS, POSITIONS = 30, 40
STATEMENT_COUNT = CALLS * POSITIONS


def write_revised_calls(folder: Path) -> str:
    """Write a source folder in which two thirds of the transcript components are superseded."""
    version_ids = range(3 * CALLS)
    component_ids = range(3 * STATEMENT_COUNT)
    tables = {
        "transcript_detail": [
            (n, n // 3, ALDER, "Alder", "Call", date(2020, 1, 1), None)
            for n in version_ids
        ],
        "transcript": [(n, None) for n in version_ids],
        "transcript_component": [
            (n, n // POSITIONS, n % POSITIONS, n % 4, f"café {n}")
            for n in component_ids
        ],
        "component_person": [
            (n, f"Speaker {n % 2}", "Executives") for n in component_ids
        ],
    }
    return write_sources(folder, TABLES | tables)

"""NumPy helpers for many short runs stored contiguously in one flat array."""

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    return np.arange(len(values)) - np.repeat(*runs(values))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))

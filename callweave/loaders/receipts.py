"""Track the inputs and outputs of a completed load step, so that the next run can skip it.

The state is written last. If a step is interrupted, or another job later writes to its tables, the
warehouse no longer matches the recorded state and the step runs in full.
"""

from collections.abc import Mapping, Sequence

from callweave.loaders.run import Run
from callweave.storage.table import Table


class StepState:
    """The last recorded state of a ``step``, checked against its source ``fingerprints`` and its ``tables``.

    It is ``intact`` if the tables are unchanged since the step finished, and ``current`` if the source
    files and the period are also unchanged.
    """

    def __init__(
        self,
        run: Run,
        step: str,
        fingerprints: Mapping[str, int],
        tables: Sequence[Table],
    ):
        self._stored = run.warehouse.table(
            f"control/receipts/{step}", "inputs string, parts string"
        )
        self._inputs = "\n".join(
            f"{name}={value}"
            for name, value in {**fingerprints, "since": run.since}.items()
        )
        self._tables = tables
        last_state = self._stored.read().first() if self._stored.exists() else None
        self.intact = last_state is not None and last_state.parts == self._parts()
        self.current = self.intact and last_state.inputs == self._inputs

    def sign(self) -> None:
        """Record that the step has finished."""
        params = {"inputs": self._inputs, "parts": self._parts()}
        self._stored.replace(
            self._stored.spark.sql("SELECT :inputs AS inputs, :parts AS parts", params)
        )

    def _parts(self) -> str:
        return "\n".join(folder for table in self._tables for folder in table.folders())

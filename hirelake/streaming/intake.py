"""Appending candidate sign-ups from a stream, each exactly once.

Every micro-batch goes through the same append as the batch intake, into
the same candidate table. A replayed batch finds its submissions already
recorded and appends nothing, so an intake_id keeps its id across restarts
and re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.jobs.intake import append_signups, appended_candidates, rejected_signups
from hirelake.sources.stored import StoredTables


class StreamedIntake:
    """Candidate appends fed by a stream of sign-ups."""

    def __init__(self, store: StoredTables, candidates: DataFrame):
        self.store = store
        self.candidates = candidates

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_signups(self.store, self.candidates, batch)

    def read(self) -> DataFrame:
        return appended_candidates(self.store)

    def rejected(self) -> DataFrame:
        return rejected_signups(self.store)

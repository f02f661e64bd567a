"""Applying the application change feed as a stream.

Every batch keeps its latest change per application, in a partition of its own.
The applications after the feed are the landed ones with the latest change over
all batches. So a change arriving late, or delivered twice, never overrides a
newer one, a repeated batch changes nothing, and there is no lateness limit
beyond which records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.plans.changes import latest_changes, merge_changes
from hirelake.sources.stored import StoredTables

LAYER, CHANGES, APPLICATIONS = "streams", "application_changes", "applications"
CHANGE_SCHEMA = ("app_id bigint, changed_at timestamp, change_id bigint, op string, candidate_id bigint, "
                 "role_level string, applied_date date, decision_date date, expected_salary decimal(12,2)")


class StreamedApplications:
    """The applications table, kept current from the change stream."""

    def __init__(self, store: StoredTables, applications: DataFrame):
        self.store = store
        self.applications = applications

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write_batch(latest_changes(batch), LAYER, CHANGES, batch_id)

    def read(self) -> DataFrame:
        """The applications as they are after all batches."""
        return merge_changes(self.applications, self.store.read_or_empty(LAYER, CHANGES, CHANGE_SCHEMA))

    def refresh(self) -> DataFrame:
        """Store the current applications as a table, without those deleted, and read it."""
        self.store.write(self.read(), LAYER, APPLICATIONS)
        return self.store.read(LAYER, APPLICATIONS)

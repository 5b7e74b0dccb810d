"""Bookmarks that track the silver job's incremental progress for each entity."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.sources.folders import Journal, Location
from tillhouse.sources.tables import WriteTransaction


class Bookmark:
    """Incremental processing state for one entity. Each entity has its own journal and advances independently.

    ``updated_at`` is the high-water mark of accepted records, and ``ingested_through`` is the ingestion
    timestamp up to which bronze has been read. Both start as None and never decrease.
    """

    def __init__(
        self, spark: SparkSession, bookmark_dir: Location, entity_name: str
    ) -> None:
        self._journal = Journal(spark, f"{os.fspath(bookmark_dir)}/{entity_name}")

    @property
    def finished_runs(self) -> int:
        return self._journal.state.get("finished_runs", 0)

    @property
    def updated_at(self) -> datetime | None:
        return self._time("updated_at")

    @property
    def ingested_through(self) -> datetime | None:
        return self._time("ingested_through")

    @property
    def claimed_through(self) -> datetime | None:
        """The upper bound of the bronze range claimed by an unfinished run, if any."""
        return self._time("claimed_through")

    def claim(self, ingested_through: datetime) -> None:
        """Pin the next run's input range before it writes, so that a restart reprocesses exactly the same rows."""
        self._update(claimed_through=_max_timestamp(ingested_through))

    def current_run(self) -> WriteTransaction:
        """Return the current run's write transaction, which stays the same until the bookmark advances.

        The writer ID includes this bookmark's unique ID, so tables accept run 1 again after the bookmark is reset.
        """
        if not self._journal.state:
            self._update()
        return WriteTransaction(
            f"bookmark {self._journal.state['id']}", self.finished_runs + 1
        )

    def advance(self, max_updated_at: datetime | None) -> None:
        """Mark the current run as finished, given the maximum ``updated_at`` of the records it accepted."""
        self._update(
            finished_runs=self.finished_runs + 1,
            updated_at=_max_timestamp(self.updated_at, max_updated_at),
            ingested_through=_max_timestamp(
                self.ingested_through, self.claimed_through
            ),
            claimed_through=None,
        )

    def _update(self, **changes: object) -> None:
        self._journal.commit({"id": uuid4().hex} | self._journal.state | changes)

    def _time(self, key: str) -> datetime | None:
        iso_timestamp = self._journal.state.get(key)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _max_timestamp(*timestamps: datetime | None) -> str | None:
    utc_timestamps = [ts.astimezone(UTC) for ts in timestamps if ts is not None]
    return max(utc_timestamps).isoformat() if utc_timestamps else None

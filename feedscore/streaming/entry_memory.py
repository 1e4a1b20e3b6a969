"""Memory of the entries that a stream has passed on, as long as their feeds deliver them.

A feed lists an entry in every poll until newer ones push it out. The time of its last delivery
is thus what tells whether it can come again, not its publication date: each delivery moves the
entry's timer, and once the feed has dropped it the timer runs out and the state is freed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class EntryMemory(StatefulProcessor):
    """Passes the earliest row of every entry that isn't remembered."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.delivered = handle.getValueState("delivered", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.delivered.get()
        first, latest = None, known[0] if known else None
        for row in rows:
            order = (row.fetched_at, row.fetch_id)
            if first is None or order < first[0]:
                first = order, row
            at = int(row.fetched_at.timestamp() * 1000)
            latest = at if latest is None else max(latest, at)
        if not known or latest > known[0]:
            if known:
                self.handle.deleteTimer(known[0])
            self.handle.registerTimer(latest)
            self.delivered.update((latest,))
        if not known:
            yield first[1]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.delivered.clear()
        return iter(())

    def close(self) -> None:
        pass

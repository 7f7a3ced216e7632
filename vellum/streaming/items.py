"""State of streamed items while their events arrive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vellum.operators.responses import DONE, FUNCTION_DELTA

ITEM_SCHEMA = "item_id string, kind string, pieces int, complete boolean, text string"


class ItemAssembler(StatefulProcessor):
    """Keeps each item's pieces until it is finished, or until no event of it has come for ``patience`` milliseconds.

    An item that came out is remembered for as long, so that copies of its events don't start it anew.
    """

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.item = handle.getValueState("item", "places array<int>, deltas array<string>, is_call boolean, end int, is_out boolean, timer long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:
            return
        places, deltas, is_call, end, is_out, timer = self.item.get() if self.item.exists() else ([], [], False, None, False, None)
        pieces, last = dict(zip(places, deltas)), 0
        for event in rows:
            last = max(last, int(event.received_at.timestamp() * 1000))
            if event.event_type == DONE:
                end = event.seq
            else:
                pieces[event.seq] = event.delta
                is_call = is_call or event.event_type == FUNCTION_DELTA
        if timer is not None:
            self.handle.deleteTimer(timer)
        timer = max(last + self.patience, timer or 0)
        self.handle.registerTimer(timer)
        if not is_out and end is not None and len(pieces) == end and all(i in pieces for i in range(end)):
            yield self._finished(key, pieces, is_call, end)
            is_out = True
        if is_out:
            pieces = {}
        self.item.update((list(pieces), list(pieces.values()), is_call, end, is_out, timer))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        places, deltas, is_call, end, is_out, _ = self.item.get()
        if not is_out:
            yield self._finished(key, dict(zip(places, deltas)), is_call, end)
        self.item.clear()

    def close(self) -> None:
        pass

    @staticmethod
    def _finished(key: tuple, pieces: dict[int, str | None], is_call: bool, end: int | None) -> Row:
        whole = end is not None and all(i in pieces for i in range(len(pieces)))
        text = "".join(pieces[i] or "" for i in sorted(pieces))
        return Row(item_id=key[0], kind="function_call" if is_call else "text", pieces=len(pieces), complete=whole, text=text)

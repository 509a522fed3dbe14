"""Keyed state that holds a signal back for some time after it was last published.

A group is a bucket of many pairs of a user and a product, and its state lists those that are
held back: calls cost far more than pairs do, so there is one for each bucket and not for each
pair. ``held_back`` is the group function of ``applyInPandasWithState``. It imports nothing
from this package, so it can be shipped to the executors by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

HELD_OUTPUT = "user_id string, product_id string, at long"
HELD_STATE = "user_ids array<string>, product_ids array<string>, published array<long>"
HOUR_MS = 3_600_000


def held_back(seconds: int) -> Callable:
    """Pass on each pair's first time (epoch seconds), and each later one that comes ``seconds``
    or more after the last one passed on."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = {(user, product): at for user, product, at in zip(*state.get)} if state.exists else {}
        passed = []
        if not state.hasTimedOut:
            # Equal rows of the micro-batch are one; only distinct ones are kept in memory.
            rows = set().union(*(zip(frame["at"].tolist(), frame["user_id"], frame["product_id"]) for frame in frames))
            for at, *pair in sorted(rows):
                last = held.get(tuple(pair))
                if last is None or at - last >= seconds:
                    held[tuple(pair)] = at
                    passed.append((*pair, at))
        # No later row lies before the watermark, so pairs whose time is over by then are forgotten.
        now = state.getCurrentWatermarkMs()
        held = {pair: at for pair, at in held.items() if (at + seconds) * 1000 > now}
        if held:
            state.update(([user for user, _ in held], [product for _, product in held], list(held.values())))
            # At full hours, so that a bucket is looked through once an hour at most.
            state.setTimeoutTimestamp(((min(held.values()) + seconds) * 1000 // HOUR_MS + 1) * HOUR_MS)
        elif state.exists:
            state.remove()
        if passed:
            yield pd.DataFrame(passed, columns=["user_id", "product_id", "at"])

    return run

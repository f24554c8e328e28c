"""Keyed state that follows each sensor's readings in ``seq`` order, however files arrive.

A sensor's readings pass through a small machine (its last temperature and the timer
that is armed). They are kept in blocks of ``seq``, each with the machine's state
before and after it. New readings go into their blocks, and the machine runs again
over those. Where it leaves a block in another state than before, the next block
follows, until states agree. Readings in order thus touch the newest block only, and a
late file costs its own blocks and hardly more. What a block reports is compared
with what it has reported before: new alerts are given out, void ones withdrawn.
New readings are put into their blocks as they come, and alerts leave block by block,
so a task holds one block at a time, however many readings a sensor has. Each look into
the state is a message to Spark, so what is known or just came is not asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from larkspur.operators.running import DEFAULT_CHUNK_WIDTH
from larkspur.streaming.packed import READINGS, pack, unpack

# New readings that are put into their blocks at once, alerts that leave at once, readings that
# are Python objects at once, and new readings that are few enough to stay at hand.
ARRIVED, LEAVING, STEPS, AT_HAND = 1 << 20, 1 << 17, 1 << 16, 1 << 16
# The machine's state: the last temperature (none before the first reading) and the armed timer.
STATE = "temperature double, armed_seq long, armed_at long"
START = (None, None, None)

JUMPS = "seq long, sensor_id string, prev_temperature double, temperature double, holds boolean"
TIMERS = ("armed_seq long, sensor_id string, armed_at long, fired_at long, holds boolean, latest long")


def jumps(state: tuple, readings: np.ndarray, threshold: float) -> tuple[tuple, list[np.ndarray]]:
    """Readings that differ from the one before by more than ``threshold``: seq, the value before, and theirs."""
    now = readings["temperature"]
    before = np.concatenate([[np.nan if state[0] is None else state[0]], now[:-1]])
    at = np.flatnonzero(np.abs(now - before) > threshold)
    return (float(now[-1]), None, None), [readings["seq"][at], before[at], now[at]]


def rises(state: tuple, readings: np.ndarray, interval: int) -> tuple[tuple, list[np.ndarray]]:
    """Timers that fire (seq and time of arming, time due): a rise arms one if none is armed, a fall
    deletes it, and it is due ``interval`` seconds later, at the first reading of that time or after."""
    last, armed_seq, armed_at = state
    fired = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(readings), STEPS):
        part, found = readings[start:start + STEPS], []
        for seq, ts, temperature in zip(*(part[c].tolist() for c in ("seq", "ts", "temperature"))):
            if armed_seq is not None and armed_at + interval <= ts:
                found.append((armed_seq, armed_at))
                armed_seq = armed_at = None
            if last is not None and temperature < last:
                armed_seq = armed_at = None
            elif last is not None and temperature > last and armed_seq is None:
                armed_seq, armed_at = seq, ts
            last = temperature
        fired.append(np.array(found, np.int64).reshape(-1, 2))
    seqs, times = np.concatenate(fired).T
    return (last, armed_seq, armed_at), [seqs, times, times + interval]


class OrderedAlerts(StatefulProcessor):
    """Runs ``machine(state, readings, limit)`` over each sensor's readings in seq order.

    With ``timers``, a row without ``holds`` also tells the timer that is armed
    now and the sensor's latest event time.
    """

    def __init__(self, machine, limit: float, columns: list[str], width: int, timers: bool):
        self.machine, self.limit, self.columns, self.width, self.timers = machine, limit, columns, width, timers

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.readings = handle.getMapState("readings", "block long, part long", "rows binary")
        self.marks = handle.getMapState("marks", "block long",
                                        f"parts long, before struct<{STATE}>, after struct<{STATE}>")
        self.given = handle.getMapState("given", "block long", "seqs binary")
        self.latest = handle.getValueState("latest", "ts long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        marks = {k[0]: (parts, tuple(before), tuple(after)) for k, (parts, before, after) in self.marks.iterator()}
        parts, latest, at_hand = self._arrive(rows, {block: m[0] for block, m in marks.items()})
        arrived = {block for block, n in parts.items() if block not in marks or n > marks[block][0]}
        blocks, first, todo = sorted(parts), min(arrived), set(arrived)
        state = max(((b, m[2]) for b, m in marks.items() if b < first), default=(0, START), key=lambda x: x[0])[1]
        out = []
        for block in blocks[blocks.index(first):]:
            if block in arrived or marks[block][1] != state:
                readings = at_hand.pop(block, None)
                if readings is None or parts[block] > 1:
                    readings = self._block(block, parts[block])
                before, (state, found) = state, self.machine(state, readings, self.limit)
                self.marks.updateValue((block,), (parts[block], before, state))
                out.append(self._changes(block, found, block in marks))
                if sum(len(columns[0]) for columns in out) > LEAVING:
                    yield self._frame(key[0], out)
                    out = []
            elif not todo:
                state = marks[blocks[-1]][2]
                break
            else:
                state = marks[block][2]
            todo.discard(block)
        if self.timers:
            known = self.latest.get()
            latest = max(latest, known[0]) if known else latest
            self.latest.update((latest,))
            yield pd.DataFrame([(state[1], key[0], state[2], None, None, latest)], columns=self.columns, dtype=object)
        if any(len(columns[0]) for columns in out):
            yield self._frame(key[0], out)

    def _arrive(self, rows: Iterator[pd.DataFrame],
                parts: dict[int, int]) -> tuple[dict[int, int], int, dict[int, np.ndarray]]:
        """Put new readings into their blocks; the number of parts of each block, the greatest
        ts, and by block the parts put last, if they are few."""
        latest, open_, at_hand = None, [], {}

        def put() -> None:
            new = np.concatenate(open_)
            new = new[np.argsort(new["seq"], kind="stable")]
            blocks, starts = np.unique(new["seq"] // self.width, return_index=True)
            at_hand.clear()
            for block, part in zip(blocks.tolist(), np.split(new, starts[1:])):
                self.readings.updateValue((block, parts.get(block, 0)), (part.tobytes(),))
                parts[block] = parts.get(block, 0) + 1
                if len(new) <= AT_HAND:
                    at_hand[block] = part
            open_.clear()

        for new in map(unpack, rows):
            open_.append(new)
            latest = int(new["ts"].max()) if latest is None else max(latest, int(new["ts"].max()))
            if sum(map(len, open_)) >= ARRIVED:
                put()
        if open_:
            put()
        return parts, latest, at_hand

    def _block(self, block: int, parts: int) -> np.ndarray:
        readings = np.concatenate([np.frombuffer(self.readings.getValue((block, part))[0], READINGS)
                                   for part in range(parts)])
        return readings if parts == 1 else readings[np.argsort(readings["seq"], kind="stable")]

    def _changes(self, block: int, found: list[np.ndarray], known: bool) -> list[np.ndarray]:
        """What the block reports now, and with false for ``holds`` what it no longer does.
        Only a ``known`` block, through which the machine has run before, has reported anything."""
        given = self.given.getValue((block,)) if known else None
        if given or len(found[0]):
            self.given.updateValue((block,), (found[0].astype(np.int64).tobytes(),))
        if not given:
            return [*found, np.ones(len(found[0]), bool)]
        void = np.setdiff1d(np.frombuffer(given[0], np.int64), found[0])
        holds = np.arange(len(found[0]) + len(void)) < len(found[0])
        return [np.append(found[0], void), *(np.append(x, np.zeros(len(void), x.dtype)) for x in found[1:]), holds]

    def _frame(self, sensor: str, changes: list[list[np.ndarray]]) -> pd.DataFrame:
        seq, *rest = map(np.concatenate, zip(*changes))
        return pd.DataFrame(dict(zip(self.columns, (seq, sensor, *rest, None))))

    def close(self) -> None:
        pass


def _alerts(readings: DataFrame, machine, limit: float, schema: str, width: int, timers: bool) -> DataFrame:
    columns = [c.split()[0] for c in schema.split(", ")]
    return pack(readings).groupBy("sensor_id").transformWithStateInPandas(
        OrderedAlerts(machine, limit, columns, width, timers), schema, "Update", "None")


def jump_alert_changes(readings: DataFrame, threshold: float, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Stream of alerts for readings that differ from the sensor's previous one by more than
    ``threshold``; where ``holds`` is false, an earlier alert of that seq is void."""
    rows = readings.filter("temperature is not null").select("seq", "sensor_id", F.lit(0).cast("long").alias("ts"), "temperature")
    return _alerts(rows, jumps, threshold, JUMPS, width, timers=False)


def rising_alert_changes(readings: DataFrame, interval: int, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Stream of fired timers (see ``rises``), with ``holds`` as above. A row of each
    sensor of the batch has no ``holds``: it tells its armed timer, if any, and latest event time."""
    rows = readings.filter("ts is not null and temperature is not null").select("seq", "sensor_id", "ts", "temperature")
    return _alerts(rows, rises, interval, TIMERS, width, timers=True)

"""Event-time order on a stream: a keyed process that releases each key's rows in (time, tie) order.

Spark hands a keyed processor its rows in arrival order, in micro-batches. Patterns defined on event-time order
(adjacent failed logins, the first payment after an order) need the rows sorted. :class:`OrderedBuffer` keeps waiting
rows in state. When the watermark passes them, each key's rows are released in (time, tie) order to ``release`` (a
subclass hook), and ``expire`` lets the subclass close deadlines that the watermark has passed. The subclass keeps a small
state of its own (a picklable value) per key between releases.

A call to the state store costs far more than a row, so keys share their calls: Spark groups the rows by shards of keys
(see :func:`eventlens.streaming.keyed.keyed_process`), and the buffer keeps one timer per shard and stores its rows in
sorted blocks. Releasing merges the blocks and holds only a few of them at a time, however many rows a key has.
"""

from __future__ import annotations

import heapq
import pickle
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Rows sorted together as they arrive, rows stored as one value, and rows released together.
RUN_ROWS, BLOCK_ROWS, RELEASE_ROWS = 50_000, 2_000, 20_000


class OrderedBuffer(StatefulProcessor):
    """Base processor: buffer rows, release them in (``ts``, ``tie``) order as the watermark passes them."""

    output_columns: Sequence[str] = ()
    #: The key columns; set by ``keyed_process``.
    keys: Sequence[str] = ()

    def __init__(self, ts: str, tie: str, fields: Sequence[str]) -> None:
        self.ts, self.tie, self.fields = ts, tie, list(fields)

    # ---- subclass hooks ------------------------------------------------------------------------------

    def initial(self):
        return None

    def release(self, key, state, rows: list[dict]) -> tuple[object, list[tuple]]:
        raise NotImplementedError

    def expire(self, key, state, watermark: int) -> tuple[object, list[tuple]]:
        return state, []

    def deadline(self, state) -> int | None:
        """The next time at which ``expire`` has something to close, even if no further row comes."""
        return None

    # ---- processor ----------------------------------------------------------------------------------

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.blocks = handle.getMapState("blocks", "number long", "rows binary")
        # Sorted runs of blocks, each block with its first time and number; the next number; when the timer fires.
        self.index = handle.getValueState("index", "blob binary")
        self.states = handle.getValueState("states", "blob binary")

    def _load_index(self) -> tuple[list[list[tuple[int, int]]], int, int | None]:
        return pickle.loads(self.index.get()[0]) if self.index.exists() else ([], 0, None)

    def _save_index(self, runs: list, number: int, armed: int | None, wake: int | None) -> None:
        """Keep the index and see that the timer fires at ``wake`` or before."""
        if wake is not None and (armed is None or wake < armed):
            self.handle.registerTimer(wake)
            armed = wake
        self.index.update((pickle.dumps((runs, number, armed)),))

    def _frame(self, rows: list[tuple]) -> pd.DataFrame:
        cols = list(zip(*rows)) if rows else [[] for _ in self.output_columns]
        return pd.DataFrame({n: pd.Series(c, dtype=object) for n, c in zip(self.output_columns, cols)})

    def _write_block(self, number: int, rows: list[tuple]) -> None:
        self.blocks.updateValue((number,), (pickle.dumps([list(c) for c in zip(*rows)]),))

    def _sorted_rows(self, frames: list[pd.DataFrame]) -> list[tuple]:
        """The rows as tuples of time, tie, key and fields, in (time, tie) order."""
        rows = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        rows = rows.astype({self.ts: "int64", self.tie: "int64"}).sort_values([self.ts, self.tie], kind="stable")
        keys = [rows[k].astype(object).where(rows[k].notna(), None).tolist() for k in self.keys]
        return list(zip(rows[self.ts].tolist(), rows[self.tie].tolist(), zip(*keys), *(rows[f].tolist() for f in self.fields)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        runs, number, armed = self._load_index()
        frames: list[pd.DataFrame] = []
        for pdf in chain(rows, [None]):
            if pdf is not None and len(pdf):
                frames.append(pdf)
            if frames and (pdf is None or sum(map(len, frames)) >= RUN_ROWS):
                run, arrived = [], self._sorted_rows(frames)
                for i in range(0, len(arrived), BLOCK_ROWS):
                    self._write_block(number, arrived[i:i + BLOCK_ROWS])
                    run.append((arrived[i][0], number))
                    number += 1
                runs += [run] if run else []
                frames = []
        self._save_index(runs, number, armed, min((run[0][0] for run in runs), default=None))
        return iter([])

    def _passed(self, run: list[tuple[int, int]], watermark: int) -> Iterator[tuple]:
        """Take a run's rows up to the watermark out of the state, in order, block by block."""
        while run and run[0][0] <= watermark:
            number = run[0][1]
            rows = list(zip(*pickle.loads(self.blocks.getValue((number,))[0])))
            cut = bisect_right(rows, watermark, key=itemgetter(0))
            if cut < len(rows):
                self._write_block(number, rows[cut:])
                run[0] = (rows[cut][0], number)
            else:
                self.blocks.removeKey((number,))
                del run[0]
            yield from rows[:cut]

    def _release_all(self, states: dict, rows: list[tuple]) -> list[tuple]:
        by_key: dict[tuple, list[dict]] = {}
        names = (self.ts, self.tie, *self.fields)
        for t, tie, key, *values in rows:
            by_key.setdefault(key, []).append(dict(zip(names, (t, tie, *values))))
        out = []
        for key, own in by_key.items():
            states[key], emitted = self.release(key, states[key] if key in states else self.initial(), own)
            out += emitted
        return out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        runs, number, _ = self._load_index()
        states = pickle.loads(self.states.get()[0]) if self.states.exists() else {}
        rows: list[tuple] = []
        for row in heapq.merge(*(self._passed(run, watermark) for run in runs), key=itemgetter(0, 1)):
            # Rows of one time are released together.
            if len(rows) >= RELEASE_ROWS and row[0] != rows[-1][0]:
                out, rows = self._release_all(states, rows), []
                if out:
                    yield self._frame(out)
            rows.append(row)
        out = self._release_all(states, rows)
        wake = []
        for name, state in list(states.items()):
            due = self.deadline(state)
            if due is not None and due <= watermark:
                state, emitted = self.expire(name, state, watermark)
                out += emitted
                due = self.deadline(state)
            if due is not None:
                wake.append(due)
            if state == self.initial():
                del states[name]
            else:
                states[name] = state
        self.states.update((pickle.dumps(states),))
        runs = [run for run in runs if run]
        self._save_index(runs, number, None, min(wake + [run[0][0] for run in runs], default=None))
        if out:
            yield self._frame(out)

    def close(self) -> None:
        pass


class RepeatedFailures(OrderedBuffer):
    """``n`` adjacent rows of a key (in event-time order) that all satisfy the condition, within ``within_ms``.

    State: the last ``n - 1`` released rows. Output: key, the first row's tie id, and the ``n`` times.
    """

    output_columns = ("user_id", "first_login_id", "fail_ts")

    def __init__(self, n: int = 3, within_ms: int = 10_000, event_field: str = "event_type",
                 failure: str = "fail", ts: str = "ts", tie: str = "login_id") -> None:
        super().__init__(ts, tie, [event_field])
        self.n, self.within_ms, self.event_field, self.failure = n, within_ms, event_field, failure

    def initial(self):
        return []

    def release(self, key, state, rows):
        recent = list(state)
        out = []
        for r in rows:
            recent.append((r[self.ts], r[self.tie], r[self.event_field] == self.failure))
            recent = recent[-self.n:]
            if len(recent) == self.n and all(f for _, _, f in recent) and recent[-1][0] - recent[0][0] < self.within_ms:
                out.append((key[0], recent[0][1], [t for t, _, _ in recent]))
        return recent[-(self.n - 1):] if self.n > 1 else [], out


class FirstFollower(OrderedBuffer):
    """Pairs each start row with the key's first later end row within ``within_ms``; starts whose first later
    end row is missing or too late time out at ``start + within``. Other rows are skipped.

    State: the pending start rows. Output: key, status (``matched`` or ``timeout``), start id, start time,
    user, end id, end time (null on timeout) and the deadline.
    """

    output_columns = ("order_id", "status", "create_id", "create_ts", "user_id", "pay_id", "pay_ts", "deadline")

    def __init__(self, within_ms: int = 15 * 60_000, start: str = "create", end: str = "pay",
                 ts: str = "ts", tie: str = "event_id") -> None:
        super().__init__(ts, tie, ["event_type", "user_id"])
        self.within_ms, self.start, self.end = within_ms, start, end

    def initial(self):
        return []

    def release(self, key, state, rows):
        pending = list(state)
        out = []
        for r in rows:
            kind = r["event_type"]
            if kind == self.start:
                pending.append((r[self.ts], r[self.tie], r["user_id"]))
            elif kind == self.end:
                for t, i, u in pending:
                    deadline = t + self.within_ms
                    if r[self.ts] - t < self.within_ms:
                        out.append((key[0], "matched", i, t, u, r[self.tie], r[self.ts], deadline))
                    else:
                        out.append((key[0], "timeout", i, t, u, None, None, deadline))
                pending = []
        return pending, out

    def expire(self, key, state, watermark):
        # A pending start whose deadline the watermark has passed can no longer get an end row in time.
        keep, out = [], []
        for t, i, u in state:
            if t + self.within_ms <= watermark:
                out.append((key[0], "timeout", i, t, u, None, None, t + self.within_ms))
            else:
                keep.append((t, i, u))
        return keep, out

    def deadline(self, state):
        return min((t + self.within_ms for t, _, _ in state), default=None)


class FailureTimeouts(OrderedBuffer):
    """Runs of fewer than ``n`` adjacent failures that time out: every failure opens a run; a following failure
    before the deadline extends it, a run reaching ``n`` rows is a full match, any other row before the
    deadline breaks it, and a row at or after the deadline, or the watermark passing it, times it out.

    State: the open runs. Output: key, first id, run length, first and last time, deadline.
    """

    output_columns = ("user_id", "first_login_id", "n_fails", "first_ts", "last_ts", "timeout_ts")

    def __init__(self, n: int = 3, within_ms: int = 10_000, event_field: str = "event_type", failure: str = "fail",
                 ts: str = "ts", tie: str = "login_id") -> None:
        super().__init__(ts, tie, [event_field])
        self.n, self.within_ms, self.event_field, self.failure = n, within_ms, event_field, failure

    def initial(self):
        return []

    def release(self, key, state, rows):
        runs = list(state)
        out = []
        for r in rows:
            t, failed = r[self.ts], r[self.event_field] == self.failure
            still = []
            for start, first_id, count, last in runs:
                if t >= start + self.within_ms:
                    out.append((key[0], first_id, count, start, last, start + self.within_ms))
                elif failed and count + 1 < self.n:
                    still.append((start, first_id, count + 1, t))
            runs = still
            if failed:
                runs.append((t, r[self.tie], 1, t))
        return runs, out

    def expire(self, key, state, watermark):
        keep, out = [], []
        for start, first_id, count, last in state:
            if start + self.within_ms <= watermark:
                out.append((key[0], first_id, count, start, last, start + self.within_ms))
            else:
                keep.append((start, first_id, count, last))
        return keep, out

    def deadline(self, state):
        return min((start + self.within_ms for start, *_ in state), default=None)


class PeriodicReport(OrderedBuffer):
    """A report ``interval_ms`` after a row that finds no report pending, with the key's count of rows up to
    the report time. State: (rows so far, pending report time). Output: key, report time, count."""

    output_columns = ("user_name", "report_ts", "cnt")

    def __init__(self, interval_ms: int = 5_000, ts: str = "ts", tie: str = "seq") -> None:
        super().__init__(ts, tie, [])
        self.interval_ms = interval_ms

    def initial(self):
        return (0, None)

    def release(self, key, state, rows):
        count, pending = state
        out = []
        for r in rows:
            if pending is not None and r[self.ts] > pending:
                out.append((key[0], pending, count))
                pending = None
            if pending is None:
                pending = r[self.ts] + self.interval_ms
            count += 1
        return (count, pending), out

    def expire(self, key, state, watermark):
        count, pending = state
        if pending is not None and pending <= watermark:
            return (count, None), [(key[0], pending, count)]
        return state, []

    def deadline(self, state):
        return state[1]


class MovingAverage(OrderedBuffer):
    """For every row, the integer mean time of the key's latest ``size`` rows up to it in event-time order.

    State: the times of the last ``size - 1`` released rows. Output: tie id, key, time, mean (rounded down).
    """

    output_columns = ("seq", "user_name", "ts", "avg_ts")

    def __init__(self, size: int = 3, ts: str = "ts", tie: str = "seq") -> None:
        super().__init__(ts, tie, [])
        self.size = size

    def initial(self):
        return []

    def release(self, key, state, rows):
        recent = list(state)
        out = []
        for r in rows:
            recent = (recent + [r[self.ts]])[-self.size:]
            out.append((r[self.tie], key[0], r[self.ts], sum(recent) // len(recent)))
        return recent[-(self.size - 1):] if self.size > 1 else [], out


class OneToOneMatcher(OrderedBuffer):
    """Two-input keyed process: match left and right events one-to-one per key, each side waiting ``wait_ms``.

    Input rows carry ``side`` (0 left, 1 right), ``ts`` and ``seq``. In (ts, side, seq) order, an event matches the
    oldest waiting event of the other side or waits itself; one that waited longer than ``wait_ms`` is reported
    unmatched. State: the waiting events of each side. Output: key, ``status`` (matched, right_missing, left_missing),
    ``left_seq``, ``right_seq``, ``report_ts`` (the later time of a match, else the event's time plus the wait).
    """

    def __init__(self, key: str, wait_ms: int) -> None:
        super().__init__("ts", "seq", ["side"])
        self.wait_ms = wait_ms
        self.output_columns = (key, "status", "left_seq", "right_seq", "report_ts")

    def initial(self):
        return [], []

    def _unmatched(self, key, side: int, t: int, seq: int) -> tuple:
        ids = ("right_missing", seq, None) if side == 0 else ("left_missing", None, seq)
        return (key[0], *ids, t + self.wait_ms)

    def release(self, key, state, rows):
        waiting, out = [deque(side) for side in state], []
        for r in sorted(rows, key=lambda r: (r["ts"], r["side"], r["seq"])):
            t, side, seq = r["ts"], int(r["side"]), r["seq"]
            other = waiting[1 - side]
            while other and other[0][0] + self.wait_ms < t:
                out.append(self._unmatched(key, 1 - side, *other.popleft()))
            if other:
                before, partner = other.popleft()
                out.append((key[0], "matched", *((seq, partner) if side == 0 else (partner, seq)), max(t, before)))
            else:
                waiting[side].append((t, seq))
        return tuple(map(list, waiting)), out

    def expire(self, key, state, watermark):
        # Rows still to come are later than the watermark, so too late for events whose wait ends there.
        over = [(side, t, seq) for side in (0, 1) for t, seq in state[side] if t + self.wait_ms <= watermark]
        keep = tuple([e for e in side if e[0] + self.wait_ms > watermark] for side in state)
        return keep, [self._unmatched(key, *e) for e in over]

    def deadline(self, state):
        return min((t + self.wait_ms for side in state for t, _ in side), default=None)


class ArrivalOrder(StatefulProcessor):
    """Base processor for count windows in arrival order: each micro-batch's rows of a key are handled in
    ``seq`` order right away (no timers); a picklable state carries over between batches. On a stream whose
    ``seq`` rises from batch to batch this equals the batch result."""

    output_columns: Sequence[str] = ()

    def __init__(self, seq: str, fields: Sequence[str]) -> None:
        self.seq, self.fields = seq, list(fields)

    def initial(self):
        return None

    def step(self, key, state, rows: list[dict]) -> tuple[object, list[tuple]]:
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "blob binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.seq, kind="mergesort")
        state = pickle.loads(self.state.get()[0]) if self.state.exists() else self.initial()
        records = batch[[self.seq, *self.fields]].to_dict("records")
        state, out = self.step(key, state, records)
        self.state.update((pickle.dumps(state),))
        if out:
            cols = list(zip(*out))
            yield pd.DataFrame({n: pd.Series(c, dtype=object) for n, c in zip(self.output_columns, cols)})

    def close(self) -> None:
        pass


class CountBlocks(ArrivalOrder):
    """Integer mean of ``ts`` over each complete block of ``n`` rows per key. State: (rows so far, block sum)."""

    output_columns = ("user_name", "block", "avg_ts")

    def __init__(self, n: int = 5, seq: str = "seq", ts: str = "ts") -> None:
        super().__init__(seq, [ts])
        self.n, self.ts = n, ts

    def initial(self):
        return (0, 0)

    def step(self, key, state, rows):
        count, total = state
        out = []
        for r in rows:
            count += 1
            total += int(r[self.ts])
            if count % self.n == 0:
                out.append((key[0], count // self.n, total // self.n))
                total = 0
        return (count, total), out


class SlidingCount(ArrivalOrder):
    """At every ``slide``-th row of a key, the greatest ``ts`` of its last ``size`` rows and the oldest row's
    ``url``. State: the row count and the last ``size - 1`` rows."""

    output_columns = ("seq", "user_name", "url", "max_ts")

    def __init__(self, size: int = 10, slide: int = 2, seq: str = "seq", ts: str = "ts", url: str = "url") -> None:
        super().__init__(seq, [ts, url])
        self.size, self.slide, self.ts, self.url = size, slide, ts, url

    def initial(self):
        return (0, [])

    def step(self, key, state, rows):
        count, recent = state
        recent = list(recent)
        out = []
        for r in rows:
            count += 1
            recent = (recent + [(int(r[self.ts]), r[self.url])])[-self.size:]
            if count % self.slide == 0:
                out.append((r[self.seq], key[0], recent[0][1], max(t for t, _ in recent)))
        return (count, recent[-(self.size - 1):]), out


class ExpiringCount(ArrivalOrder):
    """Running count per key that starts over when a row arrives ``ttl_us`` or more after the key's previous
    row on the arrival clock; every row renews the time to live. State: (count, previous clock)."""

    output_columns = ("seq", "user_name", "cnt")

    def __init__(self, ttl_us: int = 86_400_000_000, seq: str = "seq", clock: str = "ingest_us") -> None:
        super().__init__(seq, [clock])
        self.ttl_us, self.clock = ttl_us, clock

    def initial(self):
        return (0, None)

    def step(self, key, state, rows):
        count, previous = state
        out = []
        for r in rows:
            now = int(r[self.clock])
            count = 1 if previous is None or now - previous >= self.ttl_us else count + 1
            previous = now
            out.append((r[self.seq], key[0], count))
        return (count, previous), out

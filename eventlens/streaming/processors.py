"""Keyed state processors for ``applyInPandasWithState`` with event-time timeouts.

Micro-batches do not arrive in event-time order, so each processor keeps a
per-key buffer and releases rows only once the watermark has passed them: no
earlier row can still arrive (it would be late and is dropped).  Released rows
are handled in ``(time, tie columns)`` order, which makes the result the same
as the batch analysis however the input is cut into micro-batches.  A timeout
at the latest buffered time wakes an idle key when the watermark moves on, and
state is removed once nothing can change the key's result any more.

A call into Python costs milliseconds and a key's own work microseconds, so
:func:`by_hash` hands many keys to one call and keeps their states in one row.
Where all keys can be worked on as columns of one table, :func:`by_table` does so.

Times cross into Python as ``bigint`` microseconds (``_us``) so that no
session time zone is involved; rows at or after the end-of-input time are
ignored.  Spark watermarks and timeouts are in milliseconds.
"""

from __future__ import annotations

import bisect
import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from eventlens.streaming.replay import END_OF_INPUT_US

_L, _S = T.LongType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _watermark_us(state: GroupState) -> int:
    return int(state.getCurrentWatermarkMs()) * 1000


def _timeout_after_us(state: GroupState, us: int) -> None:
    """Wake the key once the watermark is past ``us`` (Spark fires when the watermark exceeds the timeout)."""
    state.setTimeoutTimestamp(max(int(us // 1000), int(state.getCurrentWatermarkMs()) + 1))


def _fresh(batches: Iterator[Mapping], columns: list[str], watermark_us: int) -> list[tuple]:
    """This call's rows as tuples of ``columns`` (``_us`` first), without late and end-of-input rows.

    Most keys bring a handful of rows per call, so plain lists cost far less
    than building and sorting a pandas frame per key.
    """
    out: list[tuple] = []
    for batch in batches:
        out.extend(zip(*[_list(batch[c]) for c in columns]))
    return [r for r in out if watermark_us <= r[0] < END_OF_INPUT_US]


def _columns(rows: list[tuple], schema: T.StructType) -> dict[str, tuple]:
    """A processor's output: its rows by column."""
    return dict(zip(schema.fieldNames(), zip(*rows)))


def _list(values) -> list:
    return [None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in values]


def _split(rows: list[tuple], watermark_us: int) -> tuple[list[tuple], list[tuple]]:
    """(rows the watermark has passed, rows still open) of time-sorted ``rows``."""
    i = 0
    while i < len(rows) and rows[i][0] < watermark_us:
        i += 1
    return rows[:i], rows[i:]


# --- many keys to a call --------------------------------------------------------------------

#: Groups that keys are dealt to by their hash. A checkpoint's state depends on it.
KEY_GROUPS = 1024

#: The pickled states and timeouts of a group's keys.
GROUP_STATE = _schema(("keys", T.BinaryType()))


class KeyState:
    """One key's share of its group's state, with the part of ``GroupState`` that processors use."""

    def __init__(self, watermark_ms: int, value: tuple | None = None):
        self.watermark_ms, self.get, self.timeout_ms = watermark_ms, value, None

    @property
    def exists(self) -> bool:
        return self.get is not None

    def update(self, value: tuple) -> None:
        self.get = value

    def remove(self) -> None:
        self.get = None

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark_ms

    def setTimeoutTimestamp(self, at: int) -> None:
        self.timeout_ms = at


def by_hash(process: Callable, keys: list[str], columns: list[str], output: T.StructType) -> Callable:
    """``process`` for each key of a group that has new rows or whose timeout the watermark has passed."""
    def process_group(_, batches, state: GroupState):
        wm = int(state.getCurrentWatermarkMs())
        saved = pickle.loads(state.get[0]) if state.exists else {}
        arrived: dict[tuple, list[tuple]] = {}
        for batch in batches:
            rows = zip(*[_list(batch[c].tolist()) for c in columns])
            for key, row in zip(zip(*[_list(batch[k].tolist()) for k in keys]), rows):
                arrived.setdefault(key, []).append(row)
        for key, (_value, timeout) in saved.items():
            if timeout is not None and timeout < wm:
                arrived.setdefault(key, [])
        out: dict[str, list] = {name: [] for name in output.fieldNames()}
        for key, rows in arrived.items():
            own = KeyState(wm, saved.pop(key, (None, None))[0])
            for part in process(key, iter([dict(zip(columns, zip(*rows)))] if rows else []), own):
                for name, values in part.items():
                    out[name].extend(values)
            if own.exists:
                saved[key] = own.get, own.timeout_ms
        if saved:
            state.update((pickle.dumps(saved, protocol=5),))
            timeouts = [timeout for _value, timeout in saved.values() if timeout is not None]
            if timeouts:
                state.setTimeoutTimestamp(max(min(timeouts), wm + 1))
        elif state.exists:
            state.remove()
        if out[output.fieldNames()[0]]:
            # As objects, so that whole numbers beside nulls stay exact.
            yield pd.DataFrame(out, dtype=object)

    return process_group


# --- all keys of a group in one table -------------------------------------------------------

#: Groups of keys that are handled as tables: a call costs tens of milliseconds, however many rows it has.
TABLE_GROUPS = 256

#: Rows gathered before they are summed up, so that a busy group takes no more memory than its result.
FOLD_ROWS = 1_000_000


def by_table(process: Callable) -> Callable:
    """``process(batches, state)`` for whole groups: it handles the keys of a group together, as columns."""
    def process_group(_, batches, state: GroupState):
        wm = int(state.getCurrentWatermarkMs())
        own = KeyState(wm, pickle.loads(state.get[0]) if state.exists else None)
        yield from process(batches, own)
        if own.exists:
            state.update((pickle.dumps(own.get, protocol=5),))
            if own.timeout_ms is not None:
                state.setTimeoutTimestamp(max(own.timeout_ms, wm + 1))
        elif state.exists:
            state.remove()

    return process_group


def _joined(frames: list[pd.DataFrame]) -> pd.DataFrame:
    filled = [f for f in frames if len(f)]
    return pd.concat(filled, ignore_index=True) if filled else frames[0]


def _whole(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """``rows`` with whole numbers in ``columns``, which arrive as floats where some are null."""
    return rows.astype({c: "Int64" for c in columns if rows[c].dtype.kind == "f"})


# --- adjacent pairs (sign-in failures) ------------------------------------------------------

PAIR_OUTPUT = _schema(("user_id", _L), ("first_us", _L), ("first_ip", _S), ("second_us", _L), ("second_ip", _S))


def adjacent_failures(max_gap_us: int, inclusive: bool, tie_on_type: bool):
    """Processor emitting adjacent failure pairs per user, as :func:`eventlens.plans.logins.consecutive_failures`.

    The input has ``user_id, _us, event_type, ip``.  With ``tie_on_type`` rows
    of equal time are ordered by event type then address, otherwise by
    address; any row that is not ``'fail'`` breaks a pair.  State: the rows not
    yet released, and each user's last released row while it can still begin a pair.
    """
    columns = ["user_id", "_us", "event_type", "ip"]
    order = ["user_id", "_us", *(["event_type"] if tie_on_type else []), "ip"]

    def close(gap):
        return gap <= max_gap_us if inclusive else gap < max_gap_us

    def process(batches, state: KeyState):
        wm = _watermark_us(state)
        parts = [state.get[0]] if state.exists else []
        for batch in batches:
            fresh = batch.loc[(batch["_us"] >= wm) & (batch["_us"] < END_OF_INPUT_US), columns]
            parts.append(_whole(fresh, ["user_id"]).assign(_released=False))
        if not parts:
            return
        rows = _joined(parts).sort_values(order, na_position="first", ignore_index=True)
        passed = rows["_us"].to_numpy() < wm
        ready, kept = rows[passed], rows[~passed]
        fails = (ready["event_type"] == "fail").to_numpy(dtype=bool)
        us, users = ready["_us"].to_numpy(), pd.factorize(ready["user_id"], use_na_sentinel=False)[0]
        pair = np.flatnonzero((users[1:] == users[:-1]) & fails[1:] & fails[:-1] & close(us[1:] - us[:-1])
                              & ~ready["_released"].to_numpy(dtype=bool)[1:])
        if len(pair):
            first, second = ready.iloc[pair], ready.iloc[pair + 1]
            yield pd.DataFrame({"user_id": second["user_id"].array, "first_us": first["_us"].array, "first_ip": first["ip"].array,
                                "second_us": second["_us"].array, "second_ip": second["ip"].array})
        last = np.append(users[1:] != users[:-1], True)[:len(users)]
        begins = ready[last & fails & close(wm - us)].assign(_released=True)
        if len(begins) or len(kept):
            state.update((_joined([begins, kept]),))
            _timeout_after_us(state, min([*(begins["_us"] + max_gap_us), *kept["_us"]]))
        else:
            state.remove()

    return process


# --- distinct visitors per hour -------------------------------------------------------------

VISIT_OUTPUT = _schema(("start_us", _L), ("offset", _L), ("user_id", _L), ("_us", _L))
VISITORS_OUTPUT = _schema(("start_us", _L), ("visitors", _L))


def _open_rows(batch: pd.DataFrame, size_us: int, wm: int) -> pd.DataFrame:
    """Rows whose window the watermark has not closed, without the end-of-input row."""
    return batch[(batch["start_us"] + size_us > wm) & (batch["_us"] < END_OF_INPUT_US)]


def first_visits(size_us: int):
    """Processor emitting the first row of every window and offset at once. State: the pairs seen in open windows."""
    pair = ["start_us", "offset"]

    def process(batches, state: KeyState):
        wm = _watermark_us(state)
        seen = state.get[0] if state.exists else pd.DataFrame({c: np.empty(0, dtype=np.int64) for c in pair})
        new, waiting = [], 0
        for batch in batches:
            new.append(_whole(_open_rows(batch, size_us, wm), ["user_id", "offset"])[VISIT_OUTPUT.fieldNames()])
            waiting += len(batch)
            if waiting > FOLD_ROWS:
                new, waiting = [_joined(new).drop_duplicates(pair)], 0
        if new:
            rows = _joined([seen, *new])
            first = rows[~rows.duplicated(pair)].iloc[len(seen):]
            if len(first):
                yield first[VISIT_OUTPUT.fieldNames()]
                seen = _joined([seen, first[pair]])
        seen = seen[seen["start_us"] + size_us > wm]
        if len(seen):
            state.update((seen.reset_index(drop=True),))
            _timeout_after_us(state, int(seen["start_us"].min()) + size_us)
        else:
            state.remove()

    return process


def distinct_visitors(size_us: int):
    """Processor counting a group's users per window once the watermark has closed it. State: users per open window.

    All groups emit a window in the same micro-batch, so their counts can be summed there.
    Input: ``start_us, _us, user_id, anonymous``, where ``user_id`` is 0 if it was null.
    """
    columns = ["start_us", "user_id", "anonymous"]

    def process(batches, state: KeyState):
        wm = _watermark_us(state)
        parts, waiting = [state.get[0]] if state.exists else [], 0
        for batch in batches:
            parts.append(_open_rows(batch, size_us, wm)[columns])
            waiting += len(batch)
            if waiting > FOLD_ROWS:
                parts, waiting = [_joined(parts).drop_duplicates()], 0
        if not parts:
            return
        users = _joined(parts).drop_duplicates()
        closed = users["start_us"] + size_us <= wm
        if closed.any():
            counts = users[closed].groupby("start_us").size()
            yield pd.DataFrame({"start_us": counts.index.to_numpy(), "visitors": counts.to_numpy()})
        users = users[~closed]
        if len(users):
            state.update((users.reset_index(drop=True),))
            _timeout_after_us(state, int(users["start_us"].min()) + size_us)
        else:
            state.remove()

    return process


# --- followed-by with timeouts (orders paid in time) ----------------------------------------

FOLLOW_OUTPUT = _schema(("order_id", _L), ("create_us", _L), ("pay_us", _L))


def paid_in_time(within_us: int):
    """Processor matching each create with the earliest pay at or after it and less than ``within_us`` later.

    Emits ``(order_id, create_us, pay_us)``, with ``pay_us`` null for a
    timeout, as soon as the watermark settles the create: past its matching
    pay, or past the end of its wait.  Input: ``order_id, _us, event_type``.
    """
    def process(key, batches, state: GroupState):
        wm = _watermark_us(state)
        rows = _fresh(batches, ["_us", "event_type"], wm)
        creates, pays = [], []
        if state.exists:
            creates, pays = list(state.get[0] or []), list(state.get[1] or [])
        creates += [int(us) for us, kind in rows if kind == "create"]
        pays += [int(us) for us, kind in rows if kind == "pay"]
        pays_sorted = sorted(pays)
        out, waiting, wake = [], [], []
        for c in sorted(creates):
            i = bisect.bisect_left(pays_sorted, c)
            match = pays_sorted[i] if i < len(pays_sorted) and pays_sorted[i] < c + within_us else None
            if match is not None and match < wm:
                out.append((key[0], c, match))
            elif match is None and c + within_us <= wm:
                out.append((key[0], c, None))
            else:
                waiting.append(c)
                wake.append(match if match is not None else c + within_us - 1000)
        if waiting:
            oldest = min(waiting)
            state.update((waiting, [p for p in pays if p >= oldest or p >= wm]))
            _timeout_after_us(state, min(wake))
        elif any(p >= wm for p in pays):
            state.update(([], [p for p in pays if p >= wm]))
            _timeout_after_us(state, max(pays))
        else:
            state.remove()
        if out:
            yield _columns(out, FOLLOW_OUTPUT)

    return process


# --- payment deadlines and order status -----------------------------------------------------

def _earliest(rows: list[tuple], c, p, last) -> tuple:
    """Earliest create, earliest pay and latest time after adding ``(us, event_type)`` rows."""
    for us, kind in rows:
        us = int(us)
        if kind == "create" and (c is None or us < c):
            c = us
        elif kind == "pay" and (p is None or us < p):
            p = us
        if last is None or us > last:
            last = us
    return c, p, last


DEADLINE_OUTPUT = _schema(("order_id", _L), ("status", _S), ("event_us", _L), ("deadline_us", _L))


def payment_deadlines(pay_wait_us: int, create_wait_us: int, retention_us: int):
    """Processor firing ``unpaid`` and ``pay_without_create`` alerts as their deadlines pass.

    Keeps the order's earliest create and pay.  The create's deadline
    resolves once the watermark passes ``create + pay_wait``; the pay's once
    it passes ``pay + create_wait``; a pairing other half cancels the alert.
    Resolved orders are kept for ``retention_us`` after their last event so
    that repeated deliveries are recognised, then dropped.
    """
    def paired(c, p) -> bool:
        return c is not None and p is not None and c - create_wait_us <= p <= c + pay_wait_us

    def process(key, batches, state: GroupState):
        wm = _watermark_us(state)
        rows = _fresh(batches, ["_us", "event_type"], wm)
        c = p = last = None
        c_done = p_done = False
        if state.exists:
            c, p, c_done, p_done, last = state.get
        c, p, last = _earliest(rows, c, p, last)
        out = []
        if c is not None and not c_done and c + pay_wait_us < wm:
            c_done = True
            if not paired(c, p):
                out.append((key[0], "unpaid", c, c + pay_wait_us))
        if p is not None and not p_done and p + create_wait_us < wm:
            p_done = True
            if not paired(c, p):
                out.append((key[0], "pay_without_create", p, p + create_wait_us))
        pending = []
        if c is not None and not c_done:
            pending.append(c + pay_wait_us)
        if p is not None and not p_done:
            pending.append(p + create_wait_us)
        if last is None or (not pending and last + retention_us < wm):
            state.remove()
        else:
            state.update((c, p, c_done, p_done, last))
            _timeout_after_us(state, min(pending) if pending else last + retention_us)
        if out:
            yield _columns(out, DEADLINE_OUTPUT)

    return process


STATUS_OUTPUT = _schema(("order_id", _L), ("create_us", _L), ("pay_us", _L))


def earliest_events(retention_us: int):
    """Processor emitting an order's earliest create and pay whenever either changes (update mode).

    State is dropped ``retention_us`` after the order's latest event.
    """
    def process(key, batches, state: GroupState):
        wm = _watermark_us(state)
        rows = _fresh(batches, ["_us", "event_type"], wm)
        c = p = last = None
        if state.exists:
            c, p, last = state.get
        before = (c, p)
        c, p, last = _earliest(rows, c, p, last)
        if last is None or last + retention_us < wm:
            state.remove()
        else:
            state.update((c, p, last))
            _timeout_after_us(state, last + retention_us)
        if (c, p) != before and (c is not None or p is not None):
            yield _columns([(key[0], c, p)], STATUS_OUTPUT)

    return process


# --- daily click cap ------------------------------------------------------------------------

ALERT_OUTPUT = _schema(("province", _S), ("ad_id", _L), ("day_index", _L), ("alert_us", _L))
TAGGED_OUTPUT = _schema(("user_id", _L), ("ad_id", _L), ("province", _S), ("city", _S), ("_us", _L), ("status", _S))

_DAY_US = 86_400_000_000


def daily_cap(threshold: int, emit: str):
    """Processor numbering the clicks of each ``province, ad_id, day_index`` in time order.

    ``emit='alerts'`` yields one row at the ``threshold``-th click;
    ``emit='clicks'`` yields every click tagged ``pass``, ``alert`` or
    ``drop``, and passes the end-of-input row on (as ``pass``) once
    everything before it has been released, so that a downstream query's
    watermark can close its windows.  State: the clicks not yet released, and
    per key how many were, until the watermark passes the end of its day.
    """
    tag_all = emit == "clicks"
    keys = ["province", "ad_id", "day_index"]
    columns = [*keys, "_us", *(["user_id", "city"] if tag_all else [])]

    def process(batches, state: KeyState):
        wm = _watermark_us(state)
        parts, end = list(state.get) if state.exists else [None, None]
        parts = [] if parts is None else [parts]
        for batch in batches:
            if tag_all and end is None and (batch["_us"] >= END_OF_INPUT_US).any():
                end = batch.loc[batch["_us"] >= END_OF_INPUT_US, ["province", "ad_id"]].iloc[0].tolist()
            fresh = batch.loc[(batch["_us"] >= wm) & (batch["_us"] < END_OF_INPUT_US), columns]
            parts.append(_whole(fresh, ["ad_id"]).assign(_clicks=1, _released=False))
        if not parts:
            return
        # A key's released clicks are one row that comes before the others.
        rows = _joined(parts).sort_values("_us", kind="stable", ignore_index=True)
        passed = rows["_us"].to_numpy() < wm
        ready, kept = rows[passed], rows[~passed]
        number = ready.groupby(keys, dropna=False, sort=False)["_clicks"].cumsum().to_numpy()
        new = ~ready["_released"].to_numpy(dtype=bool)
        if tag_all:
            status = np.select([number < threshold, number == threshold], ["pass", "alert"], "drop").astype(object)
            out = ready.assign(status=status)[new]
        else:
            out = ready[new & (number == threshold)].rename(columns={"_us": "alert_us"})
        if len(out):
            yield out[(TAGGED_OUTPUT if tag_all else ALERT_OUTPUT).fieldNames()]
        ready = ready[(ready["day_index"].to_numpy() + 1) * _DAY_US > wm]
        counts = (ready.groupby(keys, dropna=False, sort=False).agg(_us=("_us", "min"), _clicks=("_clicks", "sum")).reset_index()
                  .assign(_released=True))
        left = _joined([counts, kept])
        if end is not None and not len(kept) and wm >= END_OF_INPUT_US - 1000:
            yield pd.DataFrame([(-1, end[1], end[0], None, END_OF_INPUT_US, "pass")], columns=TAGGED_OUTPUT.fieldNames())
            end = None
        if len(left) or end is not None:
            state.update((left, end))
            wake = [*kept["_us"].iloc[:1], *((counts["day_index"] + 1) * _DAY_US - 1)]
            _timeout_after_us(state, int(min(wake, default=END_OF_INPUT_US - 2000)))  # by then the end-of-input watermark has come
        else:
            state.remove()

    return process


# --- match-once reconciliation --------------------------------------------------------------

MATCH_OUTPUT = _schema(("tx_id", _S), ("matched_us", _L))


def match_once(retention_us: int | None):
    """Processor for match-once reconciliation of a transaction id.

    Rows carry ``side`` 0 (order) or 1 (receipt) and are released in
    ``(time, side)`` order; ``pending`` is the side whose marker is set, or
    -1.  With ``retention_us`` a marker set more than that long before a row
    is dropped before the row is looked at, however the input is cut into
    micro-batches.
    """
    def process(key, batches, state: GroupState):
        wm = _watermark_us(state)
        buf = _fresh(batches, ["_us", "side"], wm)
        pending, since = -1, None
        if state.exists:
            s = state.get
            buf += list(zip(s[0] or [], s[1] or []))
            pending, since = s[2], s[3]
        buf = sorted((int(us), int(side)) for us, side in buf)
        ready, kept = _split(buf, wm)
        out = []
        for us, side in ready:
            if pending != -1 and retention_us is not None and us - since > retention_us:
                pending = -1
            if pending == 1 - side:
                out.append((key[0], us))
                pending = -1
            elif pending == -1:
                pending, since = side, us
        if pending != -1 and retention_us is not None and since + retention_us < wm:
            pending = -1
        if kept:
            state.update(([r[0] for r in kept], [r[1] for r in kept], pending, since))
            _timeout_after_us(state, kept[-1][0])
        elif pending != -1:
            state.update(([], [], pending, since))
            if retention_us is not None:
                _timeout_after_us(state, since + retention_us)
        else:
            state.remove()
        if out:
            yield _columns(out, MATCH_OUTPUT)

    return process


# --- sliding-window counts ------------------------------------------------------------------

def sliding_output(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                         T.StructField("first_end_us", _L), T.StructField("last_end_us", _L), T.StructField("count", _L)])


def window_ends(panes: np.ndarray, slide_us: int, size_us: int, lo: int, hi: int) -> np.ndarray:
    """Ends ``e`` in ``[lo, hi]`` (multiples of the slide) of windows holding at least one of the sorted ``panes``.

    A pane starting at ``p`` lies in the windows ending ``p + slide .. p +
    size``; panes less than ``size`` apart give one unbroken stretch of ends,
    so the stretches are found first and only then expanded.
    """
    if not len(panes) or lo > hi:
        return np.empty(0, dtype=np.int64)
    breaks = np.flatnonzero(np.diff(panes) > size_us) + 1
    starts = np.maximum(panes[np.concatenate([[0], breaks])] + slide_us, lo)
    stops = np.minimum(panes[np.concatenate([breaks - 1, [len(panes) - 1]])] + size_us, hi)
    ok = starts <= stops
    starts, stops = starts[ok], stops[ok]
    lengths = (stops - starts) // slide_us + 1
    offsets = np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts, lengths) + slide_us * (np.arange(lengths.sum()) - offsets)


def may_rank(first: np.ndarray, last: np.ndarray, count: np.ndarray, slide_us: int, n: int) -> np.ndarray:
    """Which runs of windows may be among the ``n`` highest counts of one of their windows, ties included.

    A run is out if each of its windows lies in ``n`` runs of a higher level of counts. The levels
    lie close together, so that little more is kept than what ranks.
    """
    start = first.min()
    first, after = (first - start) // slide_us, (last - start) // slide_us + 1
    levels = np.unique(np.geomspace(1, count.max(), 64).astype(np.int64))
    level = np.searchsorted(levels, count, side="right")
    order = np.argsort(-level, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(level[order], prepend=-1)), len(order))
    windows, kept = int(after.max()), np.zeros(len(count), dtype=bool)
    higher = np.zeros(windows, dtype=np.int64)  # per window, its runs of higher levels
    for low, high in zip(bounds, bounds[1:]):
        runs = order[low:high]
        free = np.concatenate([[0], np.cumsum(higher < n)])
        kept[runs] = free[after[runs]] > free[first[runs]]
        higher += np.cumsum(np.bincount(first[runs], minlength=windows + 1) - np.bincount(after[runs], minlength=windows + 1))[:windows]
    return kept


def sliding_counts(size_us: int, slide_us: int, keys: list[str], whole_keys: list[str], top: int | None = None):
    """Processor counting rows per key and sliding window, emitting each window once the watermark passes its end.

    State is the count per key and slide-sized pane, kept only while a window
    not yet emitted still covers the pane, plus the last window end emitted.
    Every key emits a window in the first micro-batch whose watermark is past
    its end, so all rows of one window leave in the same micro-batch.
    A pane's count joins the windows from one end on and leaves them after another; between
    such changes, successive windows of equal count make one row of output.
    With ``top``, counts that cannot be among the ``top`` highest of a window are left out.
    Input: keys (``whole_keys`` of them integers) and ``_us``; output: keys, ``first_end_us``, ``last_end_us``, ``count``.
    """
    def summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return _joined(parts).groupby([*keys, "_pane"], dropna=False, sort=False)["_n"].sum().reset_index()

    def process(batches, state: KeyState):
        wm = _watermark_us(state)
        panes, done = state.get if state.exists else (None, None)
        parts, waiting = [] if panes is None else [panes], 0
        for batch in batches:
            us = batch["_us"].to_numpy()
            fresh = (us >= wm) & (us < END_OF_INPUT_US)
            parts.append(_whole(batch.loc[fresh, keys], whole_keys).assign(_pane=us[fresh] - us[fresh] % slide_us, _n=1))
            waiting += len(us)
            if waiting > FOLD_ROWS:
                parts, waiting = [summed(parts)], 0
        if not parts:
            return
        panes = summed(parts)
        # Windows ending before the watermark are complete: no row before it can still arrive.
        last_end = ((wm - 1) // slide_us) * slide_us
        due = panes[panes["_pane"] + slide_us <= last_end]
        if len(due):
            yield from runs(due, -(1 << 62) if done is None else done + slide_us, last_end)
        done = last_end if done is None else max(done, last_end)
        panes = panes[panes["_pane"] + size_us > done]
        if len(panes):
            state.update((panes.reset_index(drop=True), done))
            _timeout_after_us(state, max(done, int(panes["_pane"].min())) + slide_us)
        else:
            state.remove()

    def runs(panes: pd.DataFrame, first_end: int, last_end: int):
        key, n, pane = (panes.groupby(keys, dropna=False, sort=False).ngroup().to_numpy(), panes["_n"].to_numpy(), panes["_pane"].to_numpy())
        key, row = np.tile(key, 2), np.tile(np.arange(len(n)), 2)
        end, change = np.concatenate([pane + slide_us, pane + size_us + slide_us]), np.concatenate([n, -n])
        order = np.lexsort((end, key))
        key, end, change, row = key[order], end[order], change[order], row[order]
        at = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(end) != 0)))
        change = np.add.reduceat(change, at)
        at, change = at[change != 0], change[change != 0]
        # A key's changes add up to nothing, so the running sum begins anew with every key.
        count, end = np.cumsum(change), end[at]
        first, last = np.maximum(end, first_end), np.minimum(np.append(end[1:], 0), last_end + slide_us) - slide_us
        held = (count > 0) & (first <= last)
        if top and held.any():
            held[held] = may_rank(first[held], last[held], count[held], slide_us, top)
        if held.any():
            yield panes.iloc[row[at[held]]][keys].assign(first_end_us=first[held], last_end_us=last[held], count=count[held])

    return process

"""Second stage: per-aircraft sessions and landings kept in Spark's state store.

Aircraft are spread over a fixed number of groups. A call gets the new rows of one
group as frames, with the group's open sessions, and gives these back changed: a
request to the state store for each session, or rows handed over one by one, would
take most of the time. The rows are taken in arrival order (msg_seq, pos); before a
row is applied, every session of its aircraft whose end (last event time + gap) is at
or before that row's watermark is closed and emitted, so a report that comes later
never reopens it. Late rows are dropped. A report joins each open session it lies
within the gap of, merging the sessions it bridges. Timeouts close the sessions
of aircraft that fall silent.

Spark's watermark follows ``batch_clock``, the feed clock as it stood before the
row's first-stage batch. It never runs ahead of a row's own watermark, however
few files a trigger takes, so the size of a trigger changes no result.

Landing detection is kept incremental and small: a session stores its first
airborne report (by event time, msg_seq, pos) and only the ground reports that
can still matter: the first one after that airborne report, and earlier ones
recent enough that a not-yet-seen airborne report could still precede them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchdown.settings import SESSION_GAP_SECONDS, WATERMARK_DELAY_SECONDS, ship_package
from touchdown.streaming.storage import state_on_disk

GAP_US = SESSION_GAP_SECONDS * 1_000_000
AIRCRAFT_GROUPS = 1000  # part of a running job's state: jobs with another number need a new work folder
HEARTBEATS = -1  # the group of rows without an aircraft, which only move the clock
BEFORE_ALL = -(1 << 62)  # the watermark of rows that have none

PAYLOAD = ["callsign", "origin_country", "latitude", "longitude", "last_contact"]
_PAYLOAD_TYPES = "callsign string, origin_country string, latitude double, longitude double, last_contact double"
_GROUND = "array<struct<t_us: long, msg_seq: long, pos: int, " + _PAYLOAD_TYPES.replace(" string", ": string").replace(" double", ": double") + ">>"
OPEN_SESSIONS = (
    "sessions array<struct<icao24: string, start_us: long, last_us: long, n_reports: long, "
    f"air: array<struct<t_us: long, msg_seq: long, pos: int>>, ground: {_GROUND}>>"
)
SESSION_OUTPUT = (
    "icao24 string, start_us long, last_us long, n_reports long, landed boolean, l_t_us long, l_msg_seq long, l_pos int, "
    + ", ".join(f"l_{column}" for column in _PAYLOAD_TYPES.split(", "))
)
_OUTPUT_COLUMNS = [column.split()[0] for column in SESSION_OUTPUT.split(", ")]


@dataclass
class Session:
    """An open session; reports are tuples that begin with (event time in µs, msg_seq, pos)."""

    start: int
    last: int
    n: int = 0
    air: tuple | None = None  # the first airborne report
    ground: list[tuple] = field(default_factory=list)

    def landing(self) -> tuple | None:
        """The first ground report after the first airborne one."""
        return min((g for g in self.ground if self.air and g[:3] > self.air), key=lambda g: g[:3], default=None)

    def absorb(self, other: Session) -> None:
        self.start, self.last, self.n = min(self.start, other.start), max(self.last, other.last), self.n + other.n
        self.air = min((a for a in (self.air, other.air) if a), default=None)
        self.ground += other.ground

    def forget(self, watermark: int) -> None:
        """Drop the ground reports that can't become the landing any more."""
        landing = self.landing()
        recent = [g for g in self.ground if (not self.air or g[:3] < self.air) and g[0] + GAP_US > watermark]
        self.ground = recent + [landing] * bool(landing)

    def row(self, icao24: str) -> tuple:
        landing = self.landing()
        return (icao24, self.start, self.last, self.n, landing is not None, *(landing or [None] * (3 + len(PAYLOAD))))

    def entry(self, icao24: str) -> tuple:
        return (icao24, self.start, self.last, self.n, [self.air] * bool(self.air), self.ground)


def apply_report(sessions: list[Session], report: tuple, on_ground: bool, watermark: int) -> None:
    """Put a report into the open sessions it lies within the gap of, as one session."""
    t = report[0]
    merged = Session(t, t, 1, None if on_ground else report[:3], [report] if on_ground else [])
    for s in [s for s in sessions if s.start - GAP_US <= t <= s.last + GAP_US]:
        merged.absorb(s)
        sessions.remove(s)
    merged.forget(watermark)
    sessions.append(merged)


def close_sessions(sessions: list[Session], watermark: int) -> list[Session]:
    """Take out the sessions that have ended."""
    ended = [s for s in sessions if s.last + GAP_US <= watermark]
    for s in ended:
        sessions.remove(s)
    return ended


def _optional(value):
    return None if pd.isna(value) else value


def _frames(rows: list[tuple]) -> Iterator[pd.DataFrame]:
    if rows:
        frame = pd.DataFrame(rows, columns=_OUTPUT_COLUMNS)
        yield frame.astype({"l_t_us": "Int64", "l_msg_seq": "Int64", "l_pos": "Int32"})


def _load(state: GroupState) -> dict[str, list[Session]]:
    """The open sessions of each aircraft."""
    sessions = {}
    for icao24, start, last, n, air, ground in state.get[0] if state.exists else []:
        session = Session(start, last, n, tuple(air[0]) if air else None, [tuple(g) for g in ground])
        sessions.setdefault(icao24, []).append(session)
    return sessions


def _store(state: GroupState, sessions: dict[str, list[Session]]) -> None:
    """Keep the open sessions, and call again once the watermark has reached the earliest end."""
    entries = [s.entry(icao24) for icao24, opened in sessions.items() for s in opened]
    if entries:
        state.update((entries,))
        end = min(entry[2] for entry in entries) + GAP_US
        state.setTimeoutTimestamp(-(-end // 1000) - 1)  # a call comes when the watermark is later than this
    elif state.exists:
        state.remove()


def keep_sessions(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the new rows of a group of aircraft to its open sessions; heartbeats have a group of their own."""
    arrived = pd.concat(frames) if (frames := list(rows)) else None
    if key[0] == HEARTBEATS:
        return
    sessions, ended = _load(state), []
    if arrived is not None:
        arrived = arrived.sort_values(["msg_seq", "pos"])
        columns = [arrived[c].tolist() for c in ("icao24", "t_us", "msg_seq", "pos", "wm_us", "on_ground", "late")]
        payload = zip(*[arrived[c].tolist() for c in PAYLOAD], strict=True)
        for icao24, t, msg_seq, pos, watermark, on_ground, late, values in zip(*columns, payload, strict=True):
            own = sessions.setdefault(icao24, [])
            ended += [s.row(icao24) for s in close_sessions(own, watermark)]
            if not late:
                # Only a ground report can become a landing, so only its values are kept.
                report = (t, msg_seq, pos, *map(_optional, values)) if on_ground else (t, msg_seq, pos)
                apply_report(own, report, on_ground, watermark)
    now = state.getCurrentWatermarkMs() * 1000
    ended += [s.row(icao24) for icao24, opened in sessions.items() for s in close_sessions(opened, now)]
    _store(state, sessions)
    yield from _frames(ended)


def closed_sessions(stamped: DataFrame) -> DataFrame:
    """Closed sessions (with their landing, when there is one) from a stream of stamped rows."""
    spark = stamped.sparkSession
    ship_package(spark)
    state_on_disk(spark)
    rows = stamped.select(
        # Columns of integers hold no nulls, which would turn them into floating-point numbers.
        F.when(F.col("icao24").isNull(), F.lit(HEARTBEATS)).otherwise(F.pmod(F.hash("icao24"), F.lit(AIRCRAFT_GROUPS))).alias("aircraft_group"),
        "icao24",
        F.coalesce("msg_seq", F.lit(-1)).alias("msg_seq"),
        F.coalesce("pos", F.lit(-1)).alias("pos"),
        F.unix_micros("event_time").alias("t_us"),
        F.coalesce(F.unix_micros("watermark"), F.lit(BEFORE_ALL)).alias("wm_us"),
        F.coalesce("on_ground", F.lit(False)).alias("on_ground"),
        "late",
        *PAYLOAD,
        "batch_clock",
    ).withWatermark("batch_clock", f"{WATERMARK_DELAY_SECONDS} seconds")
    return rows.groupBy("aircraft_group").applyInPandasWithState(
        keep_sessions, SESSION_OUTPUT, OPEN_SESSIONS, "append", GroupStateTimeout.EventTimeTimeout
    )

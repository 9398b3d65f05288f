"""Column expressions for the order lifecycle.

An order has five milestones.  Consecutive milestones bound four stages; the
first and last bound the total.  Everything here is a scalar expression over
one row, so the operators built from it never shuffle and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtime.functions.rounding import r2

# Lifecycle milestones, in order.
MILESTONES = [
    "order_placed_at",
    "order_confirmed_at",
    "processing_completed_at",
    "shipped_at",
    "delivered_at",
]

# Stages in lifecycle order: (stage, start milestone, end milestone, duration column).
STAGES = [
    ("procurement", "order_placed_at", "order_confirmed_at", "procurement_time"),
    ("processing", "order_confirmed_at", "processing_completed_at", "processing_time"),
    ("dispatch", "processing_completed_at", "shipped_at", "dispatch_time_duration"),
    ("delivery", "shipped_at", "delivered_at", "delivery_time_duration"),
]
STAGE_NAMES = [s[0] for s in STAGES]
DURATION_COLUMNS = [s[3] for s in STAGES]
TOTAL_COLUMN = "total_time"
ALL_DURATION_COLUMNS = DURATION_COLUMNS + [TOTAL_COLUMN]

# Default service-level thresholds per stage, in hours.
CODE_DEFAULT_THRESHOLDS = {"procurement": 4.0, "processing": 6.0, "dispatch": 3.0, "delivery": 24.0}
# The documented service-level thresholds per stage, in hours (a second named policy).
DOCUMENTED_THRESHOLDS = {"procurement": 24.0, "processing": 72.0, "dispatch": 12.0, "delivery": 48.0}

# A stage longer than this many hours (180 days) is implausible.
MAX_STAGE_HOURS = 4320.0


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` as a long.

    Naive timestamps subtract to a day-time interval, which casts exactly to
    seconds with six decimals whatever the session time zone.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((e - s).cast("decimal(20,6)") * 1000000).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds as a double, microseconds kept (``timedelta.total_seconds``)."""
    return elapsed_micros(start, end) / F.lit(1e6)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Rounded hours from ``start`` to ``end``; null when either is null or the end is earlier."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.when(e >= s, r2(elapsed_seconds(s, e) / F.lit(3600.0)))


def duration_columns() -> dict[str, Column]:
    """The four stage durations and the total, ungated, keyed by column name."""
    cols = {dur: duration_hours(start, end) for _, start, end, dur in STAGES}
    cols[TOTAL_COLUMN] = duration_hours("order_placed_at", "delivered_at")
    return cols


def sequence_violations() -> list[tuple[str, str, Column]]:
    """For each milestone after the first: (name, previous name expr, violated flag).

    Each present milestone is compared with the nearest earlier present one,
    not with the running maximum.  A missing milestone never violates.
    """
    out = []
    for i in range(1, len(MILESTONES)):
        current = F.col(MILESTONES[i])
        earlier = [MILESTONES[j] for j in range(i - 1, -1, -1)]
        previous = F.coalesce(*[F.col(c) for c in earlier])
        previous_name = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in earlier])
        out.append((MILESTONES[i], previous_name, F.coalesce(current < previous, F.lit(False))))
    return out


def sequence_valid() -> Column:
    """True unless a present milestone precedes the nearest earlier present one."""
    flags = [v for _, _, v in sequence_violations()]
    any_bad = flags[0]
    for f in flags[1:]:
        any_bad = any_bad | f
    return ~any_bad


def breached_stage(thresholds: dict[str, float | None] | dict[str, Column], durations: dict[str, Column] | None = None) -> Column:
    """The first stage in lifecycle order whose duration exceeds its threshold.

    A stage without a threshold (or a null one) and a null duration are never
    breached.  ``durations`` maps stage name to a duration expression and
    defaults to the stored duration columns.
    """
    branches = []
    for stage, _, _, dur in STAGES:
        t = thresholds.get(stage)
        if t is None:
            continue
        t_col = t if isinstance(t, Column) else F.lit(float(t))
        d_col = durations[stage] if durations else F.col(dur)
        branches.append(F.when(d_col > t_col, F.lit(stage)))
    if not branches:
        return F.lit(None).cast("string")
    return F.coalesce(*branches) if len(branches) > 1 else branches[0]


def bottleneck(durations: dict[str, Column] | None = None) -> tuple[Column, Column]:
    """(stage, hours) of the longest non-null stage; ties go to the earlier stage."""
    cols = [durations[s] if durations else F.col(d) for s, _, _, d in STAGES]
    longest = F.greatest(*cols)
    stage = F.when(cols[0] == longest, F.lit(STAGE_NAMES[0]))
    for name, c in zip(STAGE_NAMES[1:], cols[1:]):
        stage = stage.when(c == longest, F.lit(name))
    return stage, longest


def with_threshold(policy: dict[str, float], stage: str, hours: float) -> dict[str, float]:
    """A copy of ``policy`` with one stage's threshold changed; unknown stages are refused."""
    if stage not in STAGE_NAMES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGE_NAMES}")
    if hours is None or hours < 0:
        raise ValueError("a threshold is a non-negative number of hours")
    return {**policy, stage: float(hours)}

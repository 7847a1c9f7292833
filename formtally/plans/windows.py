"""Report windows: how empty bounds are filled in.

Bounds are parameters, never read from the clock; the run date ``as_of`` is a
parameter too.  An unset bound and an empty one mean the same.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from formtally.functions.periods import (
    DENSE_DEFAULT_START,
    KEYED_DEFAULT_GRID_START,
    parse_bound,
    quarter_last_month,
)


@dataclass(frozen=True)
class Window:
    """Date filter ``filter_start <= period < filter_end`` (None: no bound) and the quarter
    grid from ``grid_start``'s quarter to ``grid_end``'s quarter, both included."""

    filter_start: dt.date | None
    filter_end: dt.date | None
    grid_start: dt.date
    grid_end: dt.date


def _need_as_of(as_of: dt.date | str | None) -> dt.date:
    day = parse_bound(as_of)
    if day is None:
        raise ValueError("an empty window bound needs the run date as_of")
    return day


def dense_window(start=None, end=None, as_of=None) -> Window:
    """Dense report: an empty start is 2019-03-01; an empty end is the first day of the last
    month of as_of's quarter.  The same bounds serve the filter and the grid."""
    first = parse_bound(start) or DENSE_DEFAULT_START
    last = parse_bound(end)
    if last is None:
        last = quarter_last_month(_need_as_of(as_of))
    return Window(first, last, first, last)


def keyed_window(start=None, end=None, as_of=None) -> Window:
    """Keyed report: an empty bound applies no filter; the grid then starts on 2022-01-01
    or ends on the run date."""
    first = parse_bound(start)
    last = parse_bound(end)
    return Window(
        first,
        last,
        first or KEYED_DEFAULT_GRID_START,
        last or _need_as_of(as_of),
    )

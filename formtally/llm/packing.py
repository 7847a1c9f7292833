"""Packs pieces of text into as few token sequences of a fixed length as possible.

Only the number of pieces of each length is planned with, so a plan is as small for a billion pieces
as for a thousand.  Long pieces are put in groups of equal size, and each counts as long as the
longest of its group.  For these few lengths, a linear programme finds how often to use which
combination.  The pieces themselves then take the places of their groups, longest first, and
what is left over and all short pieces go, longest first, where the least space remains that holds them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.operators.numbering import numbered

#: Numbers of groups that are tried until no sequence could be saved: few leave room that short pieces
#: fill, many fit long pieces closely where short ones are rare.
GROUPS = (8, 16, 32, 64)
#: Pieces longer than a sequence divided by this are long.
LONG_PART = 4
#: A combination enters the plan while it saves more than this part of a sequence.
LEAST_GAIN = 1e-7


class Run(NamedTuple):
    """Pieces of one length with consecutive numbers."""

    length: int
    first: int
    count: int


class Placement(NamedTuple):
    """Pieces from ``first`` on go to the sequences from ``sequence`` on, ``each`` in one, at ``offset``."""

    first: int
    sequence: int
    each: int
    offset: int
    length: int


def group_runs(runs: list[Run], groups: int) -> list[list[Run]]:
    """Divide runs, longest first, into groups of about as many pieces each; a length stays whole."""
    total, seen, out, last = sum(r.count for r in runs), 0, [], -1
    for run in runs:
        group = (seen + run.count // 2) * groups // total
        if group != last:
            out.append([])
            last = group
        out[-1].append(run)
        seen += run.count
    return out


def best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits in ``capacity``, and how often it holds each size."""
    value, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        better, pick = value.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            gain = value[:capacity + 1 - size] + worth[i]
            at = np.flatnonzero(gain > better[size:] + 1e-12) + size
            better[at], pick[at] = gain[at - size], i
        value = better
        picks.append(pick)
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(value[capacity]), counts


def combinations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of ``sizes`` to place ``wanted`` pieces of each in the fewest sequences.

    The linear programme starts from combinations of one size; the best further combination at the
    current worth of the sizes enters until none saves anything.  Fractions of a sequence are left out."""
    basis = np.diag(capacity // sizes).astype(float)
    while True:
        inverse = np.linalg.inv(basis)
        used = np.maximum(inverse @ wanted, 0)
        value, entering = best_combination(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + LEAST_GAIN:
            break
        step = inverse @ entering
        limits = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(limits))] = entering
    return [(basis[:, i].astype(np.int64), int(used[i] + 1e-9)) for i in range(len(sizes)) if used[i] + 1e-9 >= 1]


class Plan:
    """Places runs of pieces in sequences.  ``space`` holds, by what remains free, ranges of alike sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placements: list[Placement] = []
        self.space: dict[int, list[tuple[int, int]]] = {}
        self.free: list[int] = []

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def keep(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.space:
                self.space[room] = []
                insort(self.free, room)
            self.space[room].append((first, count))

    def substitute(self, groups: list[list[Run]], combination: np.ndarray, count: int) -> None:
        """Fill ``count`` new sequences with the next pieces of each group in the combination."""
        slots = [take(groups[g], count) for g in np.repeat(np.arange(len(groups)), combination)]
        sequence, left = self.open(count), count
        while left:
            alike = min(runs[-1].count for runs in slots)
            offset = 0
            for runs in slots:
                run = runs.pop()
                self.placements.append(Placement(run.first, sequence, 1, offset, run.length))
                offset += run.length
                if run.count > alike:
                    runs.append(Run(run.length, run.first + alike, run.count - alike))
            self.keep(self.capacity - offset, sequence, alike)
            sequence, left = sequence + alike, left - alike

    def best_fit(self, run: Run) -> None:
        """Put pieces where the least space remains that holds them; open sequences where none does."""
        length, first, count = run
        while count:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                opened = -(-count // (self.capacity // length))
                self.keep(self.capacity, self.open(opened), opened)
                continue
            room = self.free[at]
            sequence, alike = self.space[room].pop()
            if not self.space[room]:
                del self.space[room], self.free[at]
            each = min(room // length, count)
            filled = min(alike, count // each)
            self.placements.append(Placement(first, sequence, each, self.capacity - room, length))
            self.keep(room - each * length, sequence, filled)
            self.keep(room, sequence + filled, alike - filled)
            first, count = first + filled * each, count - filled * each


def take(runs: list[Run], count: int) -> list[Run]:
    """Remove the first ``count`` pieces from ``runs`` and return them, the first ones last."""
    taken = []
    while count:
        length, first, held = runs.pop(0)
        part = min(held, count)
        taken.append(Run(length, first, part))
        if held > part:
            runs.insert(0, Run(length, first + part, held - part))
        count -= part
    return taken[::-1]


def plan_sequences(lengths: dict[int, int], capacity: int) -> Plan:
    """The shortest plan for ``lengths`` (how many pieces have each length, at most ``capacity``) by any
    number of groups.  Pieces are numbered from 0 by falling length."""
    least, best = -(-sum(length * count for length, count in lengths.items()) // capacity), None
    for groups in GROUPS:
        plan = plan_with_groups(lengths, capacity, groups)
        if best is None or plan.sequences < best.sequences:
            best = plan
        if best.sequences == least:
            break
    return best


def plan_with_groups(lengths: dict[int, int], capacity: int, groups: int) -> Plan:
    """A plan that counts long pieces by so many lengths."""
    runs, first = [], 0
    for length in sorted(lengths, reverse=True):
        runs.append(Run(length, first, lengths[length]))
        first += lengths[length]
    plan = Plan(capacity)
    long = [r for r in runs if r.length * LONG_PART > capacity]
    rest = runs[len(long):]
    if long:
        grouped = group_runs(long, groups)
        sizes = np.array([g[0].length for g in grouped])
        wanted = np.array([sum(r.count for r in g) for g in grouped], dtype=float)
        for combination, count in combinations(sizes, wanted, capacity):
            plan.substitute(grouped, combination, count)
        rest = [r for g in grouped for r in g] + rest
    for run in rest:
        plan.best_fit(run)
    return plan


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece: its sequence, and how many tokens stand before it there.
    Columns of these names are replaced.

    Lengths go from 1 to ``capacity``.  Sequences have no gaps and no piece twice; repeated rows are
    placed one by one.  Pieces are numbered by falling length, and every task looks up the numbers in the plan."""
    pieces = pieces.drop("sequence_id", "offset")
    lengths = dict(pieces.groupBy(length_col).count().collect())
    if not lengths:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if min(lengths) < 1 or max(lengths) > capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    first, sequence, each, offset, length = np.array(sorted(plan_sequences(lengths, capacity).placements), dtype=np.int64).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(batch.num_columns - 1).to_numpy()
            at = np.searchsorted(first, number, side="right") - 1
            nth = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * length[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = [F.desc(length_col), F.xxhash64(*pieces.columns)]
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered(pieces, order).mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that hold their ``ids``: sequence_id and ids."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten(F.transform("parts", lambda part: part["ids"])).alias("ids"))

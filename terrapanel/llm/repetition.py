"""Periodic runs of words, found by recompression.

A run is a stretch of words that repeats with a period, such as a line that a
broken scraper wrote fifty times. All texts of a block become one string of
numbers, which is compressed in turns: equal neighbours become one symbol with a
count, then pairs of neighbours become one symbol. Equal stretches are compressed
alike, so how far two places of the string agree is found by climbing from level
to level and down again, in a number of steps that grows with the levels only.

For every period, places are tried on a grid so coarse that the grids of all
periods together have O(n log n) places, yet so fine that none of the runs can
pass between two of them. Where the words agree one period apart, the exact ends
of the run follow from two such questions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.llm.near_duplicates import mix
from terrapanel.llm.subwords import blocks, distinct_words

#: A run has so many words and so many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: So many words in a row are compared before a place is looked at closely.
PROBE = 4
#: At most so many symbols of a text are left at the top of the grammar.
TOP_SYMBOLS = 4
RUNS = "array<struct<start:long,length:long,period:long>>"


class Level:
    """One string of a grammar and how its symbols join to those of the next level.

    Places lie between symbols; ``up`` and ``down`` translate them, -1 marking those inside a symbol of the next level.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, counted: bool):
        self.symbols, self.down = symbols, np.append(starts, len(symbols))
        self.up = np.full(len(symbols) + 1, -1)
        self.up[self.down] = np.arange(len(self.down))
        self.group = np.repeat(np.arange(len(starts)), np.diff(self.down)) if counted else None

    def walk(self, a: np.ndarray, b: np.ndarray, who: np.ndarray, step: int) -> np.ndarray:
        """Moves the places ``a[who]`` and ``b[who]`` over the next symbol if it is the same; true where they then differ."""
        x, y = a[who], b[who]
        back = int(step < 0)
        same = self.symbols[x - back] == self.symbols[y - back]
        if self.group is None:
            a[who], b[who] = x + step * same, y + step * same
            return ~same
        left, right = (np.abs(self.down[self.group[z - back] + 1 - back] - z) for z in (x, y))
        over = step * np.minimum(left, right) * same
        a[who], b[who] = x + over, y + over
        return ~same | (left != right)


class Grammar:
    """A string as a run-length grammar. Negative symbols separate texts; each occurs once, also at both ends."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        fresh = int(symbols.max()) + 1
        while np.diff(np.flatnonzero(symbols < 0)).max(initial=0) > TOP_SYMBOLS + 1:
            counted = len(self.levels) % 2 == 0
            if counted:
                starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
                second = np.diff(np.append(starts, len(symbols)))
                joined = second > 1
            else:
                side = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) >> np.uint64(63)).astype(bool)
                first = np.append(~side[:-1] & side[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0), False)
                starts = np.flatnonzero(~np.append(False, first[:-1]))
                joined = first[starts]
                second = np.append(symbols[1:], 0)[starts]
            self.levels.append(Level(symbols, starts, counted))
            symbols = symbols[starts]
            pairs, number = np.unique(symbols[joined] << 32 | second[joined], return_inverse=True)
            symbols[joined] = fresh + number
            fresh += len(pairs)
        self.top = Level(symbols, np.arange(len(symbols)), False)

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from the places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1)."""
        began, a, b = a, a.copy(), b.copy()
        going = np.arange(len(a))
        stopped = []
        for level in self.levels:
            inside = (level.up[a[going]] < 0) | (level.up[b[going]] < 0)
            held = going[inside]
            differ = level.walk(a, b, held, step)
            stopped.append(held[differ])
            going = np.concatenate([going[~inside], held[~differ]])
            a[going], b[going] = level.up[a[going]], level.up[b[going]]
        ended = going
        while len(going):
            going = going[~self.top.walk(a, b, going, step)]
        for level, more in zip(reversed(self.levels), reversed(stopped)):
            a[ended], b[ended] = level.down[a[ended]], level.down[b[ended]]
            level.walk(a, b, ended, step)
            ended = np.concatenate([ended, more])
        return np.abs(a - began)


def grid(counts: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and period of all places to try for periods from ``low`` to below twice that."""
    texts = np.flatnonzero(counts >= max(LEAST_WORDS, LEAST_PERIODS * low))
    periods = np.minimum(2 * low - 1, counts[texts] // LEAST_PERIODS) - low + 1
    text = np.repeat(texts, periods)
    period = low + np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
    # Words one period apart agree in so many places of a run at least.
    width = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - PROBE + 1
    places = (counts[text] - period - PROBE) // width + 1
    at = np.arange(int(places.sum())) - np.repeat(np.cumsum(places) - places, places)
    return np.repeat(text, places), at * np.repeat(width, places), np.repeat(period, places)


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of the texts as rows (first word, length, period) by first word and period; words count through all texts.

    ``codes`` numbers the words of all texts, ``offsets`` tells where each text begins.
    """
    counts = np.diff(offsets)
    if counts.max(initial=0) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    symbols = np.empty(len(codes) + len(counts) + 1, np.int64)
    marks = offsets + np.arange(len(offsets))
    symbols[marks] = -1 - np.arange(len(marks))
    symbols[np.arange(len(codes)) + owner + 1] = codes
    grammar = None
    runs = np.empty((0, 3), np.int64)
    low = 1
    while low * LEAST_PERIODS <= counts.max():
        text, place, period = grid(counts, low)
        place = marks[text] + 1 + place
        for i in range(PROBE):
            alike = symbols[place + i] == symbols[place + period + i]
            place, period = place[alike], period[alike]
        if len(runs) and len(place):
            # Inside a run, multiples of its period only find it again.
            longest = runs[np.argsort(runs[:, 1], kind="stable")]
            known = np.full(len(symbols), -1)
            for i, (start, length, _) in enumerate(longest.tolist()):
                known[start : start + length] = i
            start, length, shorter = longest[known[place]].T
            again = (known[place] >= 0) & (place + period <= start + length) & (period % shorter == 0)
            place, period = place[~again], period[~again]
        if len(place):
            grammar = grammar or Grammar(symbols)
            before = grammar.agreement(place, place + period, -1)
            length = before + grammar.agreement(place, place + period, 1) + period
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            runs = np.concatenate([runs, np.stack([place - before, length, period], axis=1)[long]])
            # A stretch is a run of its smallest period.
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
        low *= 2
    runs[:, 0] -= np.searchsorted(marks, runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n_words: int) -> np.ndarray:
    """True for the words that a run repeats: all of it but its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def repetitions(text: Column | str) -> Column:
    """The periodic runs of a text, and the text without what they repeat: a struct of ``runs`` and ``collapsed``.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` in words, by start and period: every stretch
    of at least 24 words and three periods that no word beside it continues. ``collapsed`` has the words that are the
    first of their kind in all runs that hold them, joined by one space. Words lie between ASCII white space. A null,
    empty or blank text has no runs and an empty ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, collapsed = [pa.array([], pa.list_(run))], [pa.array([], pa.string())]
            for block in blocks(texts):
                words, codes, offsets = distinct_words(pc.ascii_split_whitespace(block))
                # Outer white space leaves an empty word.
                solid = (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)[codes]
                offsets = np.concatenate([[0], np.cumsum(solid)])[offsets]
                codes = codes[solid].astype(np.int64)
                runs = find_runs(codes, offsets)
                ends = np.searchsorted(runs[:, 0], offsets)
                first = runs[:, 0] - np.repeat(offsets[:-1], np.diff(ends))
                columns = [pa.array(x) for x in (first, runs[:, 1], runs[:, 2])]
                found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(run))))
                kept = ~repeated_words(runs, len(codes))
                upto = np.concatenate([[0], np.cumsum(kept)])[offsets]
                lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), words.cast(pa.string()).take(pa.array(codes[kept])))
                collapsed.append(pc.binary_join(lists, " "))
            yield pa.StructArray.from_arrays([pa.concat_arrays(found), pa.concat_arrays(collapsed)], ["runs", "collapsed"])

    return find(text)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the number of runs, the one that repeats most often, and digests.

    The run of the greatest exact length by period wins, of equals the first, then the one of the shortest period.
    """
    found = docs.select("doc_id", repetitions("text").alias("r")).select("doc_id", "r.*")

    def rank(run: Column) -> Column:
        return F.struct((-run["length"] / run["period"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))

    best = F.array_min(F.transform("runs", rank))
    spelled = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(spelled, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

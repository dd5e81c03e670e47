"""Runs of words that repeat themselves, such as a phrase said over and over.

Texts are read word by word. Whenever a block of 1, 2, 4, ... words is complete, a catcher starts there and
compares every stretch that ends with a newly appended word with its own, as long as the distance fits
the block's size. Equal stretches make a square (something said twice in a row); squares of one
period that follow each other merge into a run, which is then followed to both its ends. Every word has one
catcher to compare with at each size, so the words of many texts advance side by side, one size after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.session import ship_package

#: A run is at least this many words long, and at least this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words read side by side; a longer text is read alone.
GROUP_WORDS = 200_000

MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "runs array<struct<start:long,length:long,period:long>>, longest struct<start:long,length:long,period:long>, collapsed string"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Marks of stretches from the marks of their halves."""
    mark = left * MIX
    mark ^= mark >> np.uint64(29)
    mark += right
    mark *= np.uint64(0xBF58476D1CE4E5B9)
    mark ^= mark >> np.uint64(32)
    return mark


def equal_words(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal the word one period further on."""
    count, look = 0, 16
    while True:
        first, last = (at + count, at + count + look) if step > 0 else (at - count - look + 1, at - count + 1)
        first, last = max(first, 0), min(last, len(codes) - period)
        if first >= last:
            return count
        differs = codes[first:last] != codes[first + period:last + period]
        if step < 0:
            differs = differs[::-1]
        if differs.any():
            return count + int(differs.argmax())
        count += last - first
        look *= 4


def squares(marks: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances where the catcher of a completed block met its own stretch again, the nearest for each.

    ``marks`` stand for stretches of twice the block; distances are from one more than the block up to twice it.
    """
    word = np.arange(block + 1, len(marks))
    start = (word - block - 1) // block * block
    met = marks[word] == marks[start]
    word, start = word[met], start[met]
    first = np.flatnonzero(np.diff(start, prepend=-1))
    return start[first], (word - start)[first]


def find_runs(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts laid end to end, by start and period.

    Each text is followed by a code of its own, so nothing repeats beyond its end. Texts are in order
    of falling length, and ``begins`` holds where they begin: larger blocks only concern the first.
    """
    same = np.flatnonzero(codes[1:] == codes[:-1])
    breaks = np.flatnonzero(np.diff(same, prepend=-2) > 1)
    ends = same[np.append(breaks[1:] - 1, len(same) - 1)] + 2 if len(same) else same
    found = [np.column_stack((same[breaks], ends, np.ones(len(breaks), np.int64)))]
    marks, block = codes.astype(np.uint64), 1
    sizes = np.diff(begins, append=len(codes)) - 1
    while (inside := int(np.searchsorted(-sizes, -LEAST_REPEATS * (block + 1), side="right"))) > 0:
        end = int(begins[inside]) if inside < len(begins) else len(codes)
        marks = marks[:end]
        marks = joined(marks[:-block], marks[block:])
        start, period = squares(marks, block)
        new = np.flatnonzero((np.diff(start, prepend=-block - 1) != block) | (np.diff(period, prepend=0) != 0))
        for a, q in zip(start[new].tolist(), period[new].tolist()):
            a -= equal_words(codes, a - 1, q, -1)
            b = a + equal_words(codes, a, q, 1) + q
            if b - a >= LEAST_REPEATS * q:
                found.append(np.array([[a, b, q]]))
        block *= 2
    runs = np.concatenate(found)
    length, period = runs[:, 1] - runs[:, 0], runs[:, 2]
    runs = runs[(length >= LEAST_WORDS) & (length >= LEAST_REPEATS * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch found with a multiple of its period is no run of its own.
    runs = runs[np.flatnonzero((np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, without those that a run repeats after its first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def read_texts(texts: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """(text, its runs) for texts given as words, read side by side."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    known: dict[bytes, int] = {}
    codes = np.empty(sum(map(len, texts)) + len(texts), np.int64)
    begins, at = np.empty(len(texts), np.int64), 0
    for k, i in enumerate(order):
        begins[k] = at
        codes[at:at + len(texts[i])] = [known.setdefault(word, len(known)) for word in texts[i]]
        at += len(texts[i]) + 1
        codes[at - 1] = -k - 1
    runs = find_runs(codes, begins)
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, :2] -= begins[text][:, None]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for k, i in enumerate(order):
        yield i, runs[bounds[k]:bounds[k + 1]]


def repeated_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, ``longest`` and ``collapsed`` to every document.

    Words are what lies between ASCII white space. A run is a stretch with a smallest period q (words q apart are
    equal) that no neighbouring word extends, of at least ``max(LEAST_WORDS, LEAST_REPEATS * q)`` words; ``runs`` has the
    start (from 0), length and period of all, by start and period. ``longest`` repeats its period most
    often (ties: smallest start, then period) and is null without a run. ``collapsed`` has the words joined by
    one space, without those that a run repeats after its first period. A null text counts as empty. Rows
    stay as they are, also repeated ones; columns with these names are replaced.
    """
    ship_package(docs.sparkSession)

    def results(texts: list[list[bytes]]) -> pd.DataFrame:
        rows = [None] * len(texts)
        for i, runs in read_texts(texts):
            own = [{"start": a, "length": b - a, "period": q} for a, b, q in runs.tolist()]
            longest = max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
            rows[i] = (own, longest, collapse(texts[i], runs))
        return pd.DataFrame(rows, columns=["runs", "longest", "collapsed"])

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, group, size = [], [], 0
            for value in batch:
                group.append(value.encode("utf-8", "replace").split() if value else [])
                size += len(group[-1])
                if size >= GROUP_WORDS:
                    found.append(results(group))
                    group, size = [], 0
            found.append(results(group))
            yield pd.concat(found, ignore_index=True)

    return docs.withColumn("_found", find(text)).withColumns({name: F.col(f"_found.{name}") for name in ("runs", "longest", "collapsed")}).drop("_found")

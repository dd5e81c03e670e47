"""Find benchmark items that occur in documents, also with some words changed.

An item occurs in a document when some passage of it lies within an edit distance, in words, of a
fifth of the item's words. To find candidates without comparing everything, a random walk (the CGK
embedding) reads on from every word: at each step it notes the word under it, and the word and the
step decide whether it moves on. Passages a few edits apart soon walk in step again, so their notes
differ in few places, and a key of some sampled notes is often the same. The items' own keys start at each of
their words, so any stretch of an item can give it away. Walks are added until copies of the items with
as many edits as are allowed are found as often as wanted. Items too short for a walk are looked up by
more separate stretches than they may have edits, of which one must be left as it was. Every candidate
is then verified by the exact edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.session import ship_package

#: Words are runs of letters and digits; case and punctuation do not count.
WORD = re.compile(r"[^\W_]+")
#: Samples of each random walk, steps of a walk, and notes in a sample.
SAMPLES, STEPS, NOTES = 2, 12, 6
#: Share of passages with all edits allowed that the walks should find, and how many walks and tried copies there are at most.
RECALL, MOST_WALKS, TRIED = 0.95, 8, 500
#: Words in the stretches by which short items are looked up, at most.
STRETCH = 3
SEED = 20240301
#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000
#: Document words read at a time.
GROUP_WORDS = 200_000
#: Candidates looked up, and candidates checked, at a time.
LOOKED_UP, CHECKED = 500_000, 20_000
#: Bits of the tables that tell which keys are known at all, and which words an item has.
FILTER_BITS = 22

FOUND = "doc_id long, item_id long, first_word long, distance int, n_words int"


class ItemIndex:
    """The items of a benchmark by the keys of their walks."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        words = [WORD.findall((text or "").lower()) for _, text in items]
        self.codes = {w: i for i, w in enumerate(sorted({w for own in words for w in own}), 1)}
        self.items = [(item, np.array([self.codes[w] for w in own])) for (item, _), own in zip(items, words)]
        self.sizes = np.array([len(own) for own in words], dtype=np.int64)
        self.slacks = np.floor(self.sizes * (1 - similarity) + 1e-9).astype(np.int64)
        self.rng = np.random.default_rng(SEED)
        self.factors = self.rng.integers(1 << 20, 1 << 62, len(self.codes) + 1, dtype=np.int64) | 1
        lengths = self.sizes.tolist()
        flat = np.concatenate([*(np.append(own, np.zeros(STEPS, int)) for _, own in self.items), np.zeros(0, int)]).astype(np.int32)
        item = np.repeat(np.arange(len(items)), [n + STEPS for n in lengths])
        offset = np.concatenate([*(np.arange(n + STEPS) for n in lengths), np.zeros(0, int)])
        self.held = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.held[self.slot(item[flat > 0], flat[flat > 0])] = True
        self.stretches = self.short_tables()
        self.walks: list[tuple[np.ndarray, list[np.ndarray]]] = []
        self.tables: list[tuple[np.ndarray, ...]] = []
        copies, numbers = self.edited_copies()
        missed = np.ones(len(numbers), dtype=bool)
        while len(self.walks) < MOST_WALKS and missed.sum() > (1 - RECALL) * len(missed):
            self.add_walk(flat, item, offset)
            missed[[k for k in np.flatnonzero(missed) if any((found[:, 0] == numbers[k]).any() for found in self.candidates(copies[k]))]] = False

    def add_walk(self, flat: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        walk = (self.rng.integers(0, 1 << STEPS, len(self.codes) + 1, dtype=np.int32),
                [np.sort(self.rng.choice(STEPS, NOTES, replace=False)) for _ in range(SAMPLES)])
        inside = list(self.keys(flat, walk))
        self.factors[0] += 2  # keys that change with this took notes beyond their item
        beyond = list(self.keys(flat, walk))
        self.factors[0] -= 2
        for keys, same in zip(inside, beyond):
            at = np.flatnonzero(keys == same)
            self.tables.append(self.table(keys[at], item[at], offset[at]))
        self.walks.append(walk)

    @staticmethod
    def table(keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which keys may be known, and the known keys in order with their item and place."""
        order = np.argsort(keys, kind="stable")
        known = np.zeros(1 << FILTER_BITS, dtype=bool)
        known[keys >> (63 - FILTER_BITS)] = True
        return known, keys[order], item[order], offset[order]

    def edited_copies(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Copies of the shortest items that a walk fits, which are the hardest to find, with all edits that are allowed."""
        numbers = self.rng.permutation(np.flatnonzero((self.sizes >= STEPS) & (self.slacks > 0)))
        numbers, copies = numbers[np.argsort(self.sizes[numbers], kind="stable")][:TRIED], []
        for k in numbers:
            own = self.items[k][1].tolist()
            for _ in range(self.slacks[k]):
                at = int(self.rng.integers(len(own)))
                own[at:at + 1] = [[0], [], [own[at], 0]][self.rng.integers(3)]
            copies.append(np.array([0] * STEPS + own + [0] * 2 * STEPS, dtype=np.int32))
        return copies, numbers

    def short_tables(self) -> dict[int, tuple[np.ndarray, ...]]:
        """For each length of stretches, the short items by their rarest ones, one more than they may have edits."""
        short = [(k, own.tolist()) for k, (_, own) in enumerate(self.items) if len(own) < STEPS]
        used = Counter(g for _, own in short for g in {tuple(own[i:i + n]) for n in range(1, STRETCH + 1) for i in range(len(own) - n + 1)})
        rows: dict[int, list[tuple[int, int, int]]] = {}
        for k, own in short:
            places = [(i, n) for n in range(1, STRETCH + 1) for i in range(len(own) - n + 1)]
            free, left = np.ones(len(own), dtype=bool), int(self.slacks[k]) + 1
            for i, n in sorted(places, key=lambda p: (used[tuple(own[p[0]:sum(p)])], -p[1])):
                if left and free[i:i + n].all():
                    free[i:i + n] = False
                    left -= 1
                    rows.setdefault(n, []).append((int(self.stretch_keys(np.array(own[i:i + n]), n)[0]), k, i))
        return {n: self.table(*np.array(own, dtype=np.int64).T) for n, own in rows.items()}

    def stretch_keys(self, codes: np.ndarray, n: int) -> np.ndarray:
        """The key of the ``n`` words that begin at each word."""
        keys = np.zeros(max(0, len(codes) - n + 1), dtype=np.int64)
        for i in range(n):
            keys = keys * 0x2545F4914F6CDD1D + self.factors[codes[i:i + len(keys)]]
        return self.mixed(keys)

    @staticmethod
    def mixed(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> 29)) * 0x1B873593CC9E2D51) & ((1 << 63) - 1)

    @staticmethod
    def slot(item: np.ndarray, code: np.ndarray) -> np.ndarray:
        return (item * 0x9E3779B1 + code.astype(np.int64) * 0x85EBCA77) & ((1 << FILTER_BITS) - 1)

    def holds(self, item: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Whether an item has a word; rarely also true where it doesn't."""
        return self.held[self.slot(item, code)] & (code > 0)

    def keys(self, codes: np.ndarray, walk: tuple[np.ndarray, list[np.ndarray]]) -> Iterator[np.ndarray]:
        """For each sample of a walk, the key of the walk that starts at each word."""
        moves, samples = walk
        factors = self.factors[codes]
        n = max(0, len(codes) - STEPS)
        bits, at = moves[codes], np.arange(n, dtype=np.int32)
        keys = [np.zeros(n, dtype=np.int64) for _ in samples]
        for step in range(STEPS):
            for key, sample in zip(keys, samples):
                if step in sample:
                    key *= 0x2545F4914F6CDD1D
                    key += factors[at]
            if step < STEPS - 1:
                at += (bits[at] >> step) & 1
        yield from map(self.mixed, keys)

    def candidates(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """(item, word of the text where the item would begin), from equal keys, a bounded number at a time."""
        walked = (keys for walk in self.walks for keys in self.keys(codes, walk))
        held = zip((self.stretch_keys(codes, n) for n in self.stretches), self.stretches.values())
        found, size = [], 0
        for keys, (known, own, item, offset) in chain(zip(walked, self.tables), held):
            at = np.flatnonzero(known[keys >> (63 - FILTER_BITS)])
            low, high = np.searchsorted(own, keys[at]), np.searchsorted(own, keys[at], side="right")
            n = high - low
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // LOOKED_UP)) + 1):
                n_, low_ = n[part], low[part]
                place = np.repeat(low_ - np.cumsum(n_) + n_, n_) + np.arange(n_.sum())
                found.append(np.column_stack((item[place], np.repeat(at[part], n_) - offset[place])))
                size += len(place)
                if size >= LOOKED_UP:
                    yield np.unique(np.concatenate(found), axis=0)
                    found, size = [], 0
        yield np.unique(np.concatenate([*found, np.empty((0, 2), np.int64)]), axis=0)


def best_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance of the item to any passage of the text, and the passage's last word."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate(([i], change)) - steps) + steps
    return int(row.min()), int(row.argmin())


def verified(index: ItemIndex, codes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, word, distance, words) of items within their distance; texts begin at ``begins``."""
    done: set[tuple[int, int]] = set()
    for found in index.candidates(codes):
        yield from verified_part(index, codes, begins, *found.T, done)


def verified_part(index: ItemIndex, codes: np.ndarray, begins: np.ndarray, item: np.ndarray, start: np.ndarray,
                  done: set[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    n, most = index.sizes[item], index.slacks[item]
    text = np.searchsorted(begins, np.clip(start + n // 2, 0, len(codes) - 1), side="right") - 1
    low = np.maximum(start - most, begins[text])
    high = np.minimum(start + n + most, np.append(begins[1:], len(codes))[text])
    # A near passage holds all but ``most`` of the item's words.
    enough = np.zeros(len(item), dtype=bool)
    for k in range(0, len(item), CHECKED):
        sizes = np.maximum(high - low, 0)[k:k + CHECKED]
        ends = np.cumsum(sizes)
        place = np.repeat(low[k:k + CHECKED] - ends + sizes, sizes) + np.arange(sizes.sum())
        shared = np.concatenate(([0], np.cumsum(index.holds(np.repeat(item[k:k + CHECKED], sizes), codes[place]))))
        enough[k:k + CHECKED] = shared[ends] - shared[ends - sizes] >= (n - most)[k:k + CHECKED]
    for k in np.flatnonzero(enough):
        if (pair := (int(text[k]), int(item[k]))) not in done:
            item_id, own = index.items[pair[1]]
            distance, end = best_passage(own, codes[low[k]:high[k]])
            if distance <= most[k]:
                done.add(pair)
                yield pair[0], item_id, max(0, int(low[k] + end - n[k] - begins[pair[0]])), distance, len(own)


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text: str = "text") -> DataFrame:
    """One row per document and benchmark item that occurs in it.

    ``first_word`` is about where the passage begins, ``distance`` the words inserted, left out or
    replaced, at most ``1 - similarity`` of the item's ``n_words``. Items are read in blocks of
    bounded size, each searched for in all documents. Items and texts that are null or without words
    match nothing; repeated documents each give their rows; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = spark.createDataFrame([], FOUND)
    for block in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).select("item_id", "text").distinct()
        shared = spark.sparkContext.broadcast(ItemIndex([(i, t) for i, t in rows.collect() if t and WORD.search(t)], similarity))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                ids, texts, size = [], [], 0
                rows = []
                for doc_id, value in [*zip(batch["doc_id"].astype("Int64"), batch["text"]), (None, None)]:
                    last = doc_id is None
                    if not last:
                        words = WORD.findall(value.lower()) if value else []
                        own = np.zeros(len(words) + STEPS, dtype=np.int32)
                        own[:len(words)] = [index.codes.get(w, 0) for w in words]
                        ids.append(doc_id)
                        texts.append(own)
                        size += len(own)
                    if texts and (last or size >= GROUP_WORDS):
                        begins = np.cumsum([0, *map(len, texts[:-1])])
                        rows += [(ids[k], *rest) for k, *rest in verified(index, np.concatenate(texts), begins)]
                        ids, texts, size = [], [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "distance", "n_words"])

        found = found.union(docs.select("doc_id", F.col(text).alias("text")).mapInPandas(search, FOUND))
    return found

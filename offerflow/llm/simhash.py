"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within a radius share a variant half-way between them. Every distinct fingerprint
emits all its variants within half the radius, the variants are shuffled, and fingerprints that
meet are compared. An odd radius has no half, so one bit is absorbed by leaving out a third of the
bits: whichever bits differ, at least one lies in one of the three thirds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.llm.components import connected_components
from offerflow.llm.tables import written
from offerflow.session import ship_package

SEED = 42
#: Shingles whose bits are counted at a time.
COUNTED = 100_000
#: Fingerprints whose variants are made at a time.
EMITTED = 4_000
#: Groups up to this size compare all their members at once; larger ones grow a tree of links.
SMALL_GROUP = 12


def fingerprint(text: str | None, shingle: int = 3) -> bytes:
    """Eight bytes, highest bit first; zeros for a text without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return bytes(8)
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:n - 1])).tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for k in range(0, n, COUNTED):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + COUNTED], stops[k:k + COUNTED])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n).tobytes()


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """doc_id and the fingerprint (as a long) of every whole text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.frombuffer(b"".join([fingerprint(t, shingle) for t in batch]), ">i8").astype(np.int64))

    return docs.select("doc_id", prints(text).alias("fingerprint"))


def variant_masks(radius: int) -> list[tuple[np.uint64, np.ndarray]]:
    """For each way to leave out bits: the bits kept, and all changes of up to half the radius among them."""
    blocks = [range(0, 22), range(22, 43), range(43, 64)] if radius % 2 else [range(0)]
    masks = []
    for block in blocks:
        free = [1 << i for i in range(64) if i not in block]
        flips = [sum(c) for n in range(radius // 2 + 1) for c in combinations(free, n)]
        masks.append((np.uint64(sum(free)), np.array(flips, dtype=np.uint64)))
    return masks


def tree_links(group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a group's members just as all pairs within the radius would."""
    rest = group
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue[-1]) <= radius
            node, found = queue.pop(), rest[near]
            yield np.full(len(found), node), found
            queue.extend(found)
            rest = rest[~near]


def linked_pairs(variants: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints within the radius among those that share a variant; rows are sorted by variant."""
    begins = np.flatnonzero(np.concatenate(([True], variants[1:] != variants[:-1])))
    sizes = np.diff(begins, append=len(variants))
    left, right = [], []
    for gap in range(1, SMALL_GROUP):
        some = (sizes > gap) & (sizes <= SMALL_GROUP)
        begins_, n = begins[some], sizes[some] - gap
        if len(n):
            i = np.repeat(begins_ - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            near = np.bitwise_count(prints[i] ^ prints[i + gap]) <= radius
            left.append(prints[i[near]])
            right.append(prints[i[near] + gap])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        for a, b in tree_links(prints[begins[k]:begins[k] + sizes[k]], radius):
            left.append(a)
            right.append(b)
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    masks = variant_masks(radius)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for k in range(0, len(values), EMITTED):
                part = values[k:k + EMITTED]
                for kept, flips in masks:
                    yield pd.DataFrame({"variant": ((part & kept)[:, None] ^ flips).ravel().view(np.int64),
                                        "fingerprint": np.repeat(part, len(flips)).view(np.int64)})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((2, 0), dtype=np.uint64)  # the last group may go on in the next batch
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(np.int64).view(np.uint64) for c in ("variant", "fingerprint")])
            rows = np.concatenate((held, rows), axis=1)
            if not rows.size:
                continue
            whole = int(np.argmax(rows[0] == rows[0, -1]))
            held = rows[:, whole:]
            yield pairs(rows[:, :whole])
        yield pairs(held)

    def pairs(rows: np.ndarray) -> pd.DataFrame:
        a, b = linked_pairs(rows[0], rows[1], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    return (prints.select("fingerprint").mapInPandas(emit, "variant long, fingerprint long")
            .repartition("variant").sortWithinPartitions("variant")
            .mapInPandas(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are in one component when a chain of fingerprints, each at most ``radius`` bits from
    the next, joins them; ``component_id`` is its smallest doc_id (null if none of its documents has
    one). Texts without words have fingerprint zero and link like any other. Copies share one
    fingerprint, which is compared once however many there are. Repeated rows stay; an empty
    table gives no rows.
    """
    rows = written(add_fingerprints(docs, shingle, text), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    joined = connected_components(link_fingerprints(distinct, radius))
    roots = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(roots.select("fingerprint", "root").join(smallest, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")

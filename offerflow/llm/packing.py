"""Pack whole documents into training sequences of a fixed number of tokens.

Which pieces share a sequence depends on their lengths alone, so the plan is made from one count
per length: a list of bin patterns, each with how often it repeats. The plan's size is bounded
by the sequence length, whatever the corpus holds, and pieces then look up their own place.

A pattern follows the best-two-fit rule: fill the bin with the longest pieces that fit, then
replace its smallest piece by two unpacked ones that fill the widened gap more tightly.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.llm.tables import share_tokenizer, written
from offerflow.llm.word_ids import worker_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, nth long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, keep_ids: bool = True,
                 text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut only what is longer than ``size`` tokens.

    ``part`` is the task that made a piece and ``nth`` counts its pieces of the same length, from 0.
    ``ids`` (little-endian, 32 bits) is null unless ``keep_ids``. A null or empty text has the end
    id alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = worker_encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), own if keep_ids else None, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "nth"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(cut, PIECES)


def plan_bins(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Bin patterns for ``counts[length]`` pieces: how many of each length, and how many such bins."""
    left, size = counts.copy(), len(counts) - 1
    plan = []
    while left.any():
        present = np.where(left > 0, np.arange(size + 1), 0)
        longest = np.maximum.accumulate(present)  # the longest unpacked length up to each length
        taken, gap = Counter(), size
        while gap and (length := int(longest[gap])):
            taken[length] += (n := min(gap // length, int(left[length])))
            left[length] -= n
            gap -= n * length
            if not left[length]:
                present[length] = 0
                longest = np.maximum.accumulate(present)
        if gap and len(present := np.flatnonzero(present)):
            smallest = min(taken)
            room = gap + smallest
            first = present[present < room]
            second = longest[room - first]
            single = (second == first) & (left[first] < 2)
            second = np.where(single, longest[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                taken[smallest] -= 1
                left[smallest] += 1
                for length in (int(first[best]), int(second[best])):
                    taken[length] += 1
                    left[length] -= 1
        taken = +taken
        more = min(int(left[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            left[length] -= more * n
        plan.append((dict(taken), 1 + more))
    return plan


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that are written already (they are read twice).

    Sequences have at most ``size`` tokens, without gaps. Repeated rows are pieces like any other;
    an empty table stays empty.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most one row for each possible length.
    totals = np.zeros(size + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        totals[length] = n
    # For each length, runs of its pieces: (length, first of the run, sequence, pieces a bin, offset).
    runs, used, bins = [], Counter(), 0
    for taken, repeats in plan_bins(totals):
        offset = 0
        for length, n in taken.items():
            runs.append((length, used[length], bins, n, offset))
            used[length] += n * repeats
            offset += n * length
        bins += repeats
    length, first, sequence, each, offset = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    keys = (length << 48) | first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        run = np.searchsorted(keys, (lengths << 48) | ranks, side="right") - 1
        bin_, within = np.divmod(ranks - first[run], each[run])
        return pd.DataFrame({"sequence_id": sequence[run] + bin_, "offset": offset[run] + within * lengths})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(earlier, ["part", "length"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", "ids")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048, keep_ids: bool = True) -> DataFrame:
    """One row per piece with its sequence and place there; see ``token_pieces`` and ``place_pieces``."""
    return place_pieces(written(token_pieces(docs, tokenizer, end_id, size, keep_ids), "token-pieces"), size)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per training sequence: its ids and where each piece begins in it."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (placed.groupBy("sequence_id").agg(pieces.alias("p"))
            .select("sequence_id", F.expr("aggregate(p, X'', (all, x) -> concat(all, x.ids))").alias("ids"),
                    F.col("p.offset").alias("offsets"), F.col("p.doc_id").alias("doc_ids")))

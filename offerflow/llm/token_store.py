"""Token ids of a corpus as grammar-compressed binary blocks with random access.

Documents are ordered by id over range partitions (shards). A task encodes its shard into blocks
of whole documents. Re-Pair compression replaces the most frequent adjacent pairs of a block by
new symbols, round after round, until no pair is frequent; a block stores the remaining symbols,
the rules, and how many ids each rule expands to, so any range of ids is decoded without
expanding what lies before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerflow.llm.tables import share_tokenizer
from offerflow.llm.word_ids import worker_encoder

#: Ids after which a block ends; a longer document makes a longer block of its own.
BLOCK_IDS = 1 << 20
#: A pair is replaced while it occurs at least this often in its block.
FREQUENT = 64
#: Pairs at least this share as frequent as the round's most frequent one are replaced together.
ROUND_SHARE = 1 / 256

#: Magic, width of a symbol in bytes, first nonterminal, and the numbers of ids, symbols and rules.
HEADER = struct.Struct("<4sIIQQI")
MAGIC = b"RPB1"

BLOCKS = "shard int, shard_start long, n_ids long, doc_ids array<long>, doc_sizes array<long>, data binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def alternate(hits: np.ndarray) -> np.ndarray:
    """Which of the sorted positions of pairs stay when pairs overlapping an earlier kept one are passed over."""
    index = np.arange(len(hits))
    begins = np.diff(hits, prepend=-2) != 1
    run = np.maximum.accumulate(np.where(begins, index, 0))
    return (index - run) % 2 == 0


def compress_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (left, right) and the number of the first nonterminal for an array of ids."""
    first = int(ids.max(initial=0)) + 1
    symbols, rules, n_rules = ids.astype(np.int32), [], 0
    while len(symbols) > 1:
        common = np.bincount(symbols) >= FREQUENT
        maybe = common[symbols]
        at = np.flatnonzero(maybe[:-1] & maybe[1:])  # a frequent pair has two frequent symbols
        lefts, rights = symbols[at], symbols[at + 1]
        pairs = (lefts.astype(np.int64) << 32) | rights
        ordered = np.sort(pairs)
        ends = np.flatnonzero(np.concatenate((ordered[1:] != ordered[:-1], [True]))) if len(pairs) else at
        counts = np.diff(ends, prepend=-1)
        frequent = ordered[ends[counts >= max(FREQUENT, counts.max(initial=0) * ROUND_SHARE)]]
        if not len(frequent):
            break
        left, right = np.zeros_like(common), np.zeros_like(common)
        left[frequent >> 32], right[frequent & 0xFFFFFFFF] = True, True
        maybe = np.flatnonzero(left[lefts] & right[rights])
        at, pairs = at[maybe], pairs[maybe]
        rule = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        hit = frequent[rule] == pairs
        at, rule = at[hit], rule[hit]
        kept = alternate(at)
        symbols[at[kept]] = first + n_rules + rule[kept]
        stay = np.ones(len(symbols), dtype=bool)
        stay[at[kept] + 1] = False
        symbols = symbols[stay]
        rules.append(np.stack((frequent >> 32, frequent & 0xFFFFFFFF), axis=1))
        n_rules += len(frequent)
    return symbols, np.concatenate(rules) if rules else np.empty((0, 2), np.int64), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule expands to; a rule only uses earlier ones."""
    lengths = [0] * len(rules)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[i] = (lengths[left - first] if left >= first else 1) + (lengths[right - first] if right >= first else 1)
    return np.array(lengths, dtype=np.int64)


def pack_block(ids: np.ndarray) -> bytes:
    """One block: header, rules, expansion lengths, symbols."""
    symbols, rules, first = compress_pairs(ids)
    width = 2 if first + len(rules) <= 1 << 16 else 4
    kind = f"<u{width}"
    return b"".join((HEADER.pack(MAGIC, width, first, len(ids), len(symbols), len(rules)), rules.astype(kind).tobytes(),
                     rule_lengths(rules, first).astype("<u4").tobytes(), symbols.astype(kind).tobytes()))


class Block:
    """A packed block that decodes any range of its ids."""

    def __init__(self, data: bytes):
        magic, width, self.first, self.n_ids, n_symbols, n_rules = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token block")
        at, kind = HEADER.size, f"<u{width}"
        self.rules = np.frombuffer(data, kind, 2 * n_rules, at).reshape(-1, 2).astype(np.int64)
        at += 2 * width * n_rules
        self.lengths = np.frombuffer(data, "<u4", n_rules, at)
        self.symbols = np.frombuffer(data, kind, n_symbols, at + 4 * n_rules).astype(np.int64)
        sizes = np.ones(n_symbols, dtype=np.int64)
        inner = self.symbols >= self.first
        sizes[inner] = self.lengths[self.symbols[inner] - self.first]
        self.ends = np.cumsum(sizes)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from start up to stop, expanding only the symbols that hold them."""
        stop = self.n_ids if stop is None else stop
        if stop <= start:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        symbols = self.symbols[low:high + 1]
        before = self.ends[low - 1] if low else 0
        while (inner := symbols >= self.first).any():
            rules = self.rules[symbols[inner] - self.first]
            left = np.flatnonzero(inner) + np.arange(len(rules))
            symbols = np.repeat(symbols, 1 + inner)
            symbols[left], symbols[left + 1] = rules[:, 0], rules[:, 1]
        return symbols[start - before:stop - before].astype("<u4")


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each and write blocks in ascending doc_id order.

    ``tokenizer`` is the path of a vocabulary that drops white space. A null or empty text has
    the end id alone; documents without an id come first; repeated ids keep all their rows, in
    any order; an empty table gives a table without blocks. Other columns are not read.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, start = worker_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pd.DataFrame([(shard, start, len(ids), doc_ids, [len(t) // 4 for t in texts], pack_block(ids))],
                                columns=["shard", "shard_start", "n_ids", "doc_ids", "doc_sizes", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode(batch["text"])):
                texts.append(ids + end)
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    ordered = docs.select("doc_id", F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, BLOCKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under ``path`` with ``start``, the number of ids in all blocks before each."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    # One small row for each task that wrote blocks, so it stays far below any broadcast limit.
    return (blocks.join(F.broadcast(shards), "shard")
            .select("doc_ids", "doc_sizes", "data", (F.col("before") + F.col("shard_start")).alias("start")))


def decode_documents(blocks: DataFrame) -> DataFrame:
    """Every document of the blocks: doc_id, start, n_tokens and its ids (little-endian, 32 bits)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids, sizes, data, start in zip(batch["doc_ids"], batch["doc_sizes"], batch["data"], batch["start"]):
                ids, ends = Block(data).ids(), np.cumsum(sizes)
                begins = ends - sizes
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": start + begins, "n_tokens": sizes,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})

    return blocks.mapInPandas(decode, DOCUMENTS)

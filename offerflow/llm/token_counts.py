"""Token counts of a byte-level BPE vocabulary, without producing token ids.

A word of n bytes starts as n symbols. Adjacent pairs wait in a heap by merge rank; the lowest
rank is merged first, and neighbours are found through a linked list. Each merge removes one
symbol, so the count is n minus the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import share_tokenizer

#: The split pattern of the byte-level vocabulary: contractions, then words, numbers and other
#: characters with one leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it up to the next white space: no token reaches over such an end.
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Units whose counts a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED_UNITS = 1_000_000
#: Longer units are counted each time.
REMEMBERED_LENGTH = 64
#: Texts beyond this many characters are walked unit by unit instead of as one list of units.
LISTED_TEXT = 4_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class TokenCounter(dict):
    """Counts tokens of texts; the dictionary remembers the counts of units."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.first = [ids[s] for _, s in sorted(byte_symbols().items())]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        whole = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.whole = regex.compile("|".join(map(regex.escape, whole))) if whole else None

    def __missing__(self, unit: str) -> int:
        count = sum(self.count_word(word.encode("utf-8", "replace")) for word in WORDS.findall(unit))
        if len(unit) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_UNITS:
                self.clear()
            self[unit] = count
        return count

    def count_word(self, word: bytes) -> int:
        """Initial symbols minus merges of one word."""
        merges, ids, n = self.merges, [self.first[b] for b in word], len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, new, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            merged += 1
            if k < n:
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heapq.heappush(heap, (*found, i, new, ids[k]))
            if (k := before[i]) >= 0 and (found := merges.get((ids[k], new))):
                heapq.heappush(heap, (*found, k, ids[k], new))
        return n - merged

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; special strings inside it count as one token each."""
        if not text:
            return 0
        parts = self.whole.split(text) if self.whole else [text]
        total = len(parts) - 1
        for part in parts:
            if len(part) <= LISTED_TEXT:
                total += sum(map(self.__getitem__, UNITS.findall(part)))
            else:
                total += sum(self[m[0]] for m in UNITS.finditer(part))
        return total


@lru_cache(maxsize=1)
def worker_counter(vocabulary: str) -> TokenCounter:
    """The counter of this worker process, kept between tasks."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to every document.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON. A null or empty text has
    no bytes and no tokens. Columns of these names in the input are replaced; all others and
    repeated rows stay. There is no shuffle: a task counts the texts it reads.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(shared.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", tokens(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Token ids of texts whose vocabulary never joins words across white space.

The tokenizers library encodes every distinct run of letters once per worker; a text's ids are its words'
ids one after the other. This gives the ids of the whole text because the vocabulary drops
white space and neither its normaliser nor its split pattern looks past a space.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerflow.llm.token_counts import byte_symbols

#: Runs of letters that a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 200_000
#: Longer words are encoded each time.
REMEMBERED_LENGTH = 64
#: Texts are split into words in groups of about this many characters, which bounds memory.
GROUP_CHARS = 4_000_000
#: How byte-level vocabularies write each byte.
BYTE_SYMBOLS = byte_symbols()
#: Marks that are a unit of their own after letters. An apostrophe is not: it may begin a unit such as 's.
MARKS = string.punctuation.replace("'", "")


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids and remembers those of runs of letters and of marks."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.letters: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        """A word's ids. Letters alone, or before marks, are one unit for the merges once in lower case."""
        stem = word.rstrip(MARKS)
        low = stem.lower()
        found = self.letters.get(low)
        if found is None or not stem.isascii():
            if not stem.isalpha() or "\u0130" in stem or "\u03a3" in stem or not is_normalized("NFC", stem):
                return self.ids(word) if word else b""
            if found is None:
                found = array("I", [token.id for token in self.merge(low.encode().decode("latin-1").translate(BYTE_SYMBOLS))]).tobytes()
                if len(low) <= REMEMBERED_LENGTH:
                    self.letters[low] = found
        if len(stem) == len(word):
            return found
        marks = word[len(stem):]
        end = self.marks.get(marks)
        if end is None:
            end = self.ids(marks)
            if len(marks) <= 3:
                self.marks[marks] = end
        return found + end

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text without special tokens; nothing for a null or empty text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self.encode_group(group)
                group, size = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> list[bytes]:
        """Each distinct word of the group is encoded once."""
        if len(self.letters) >= REMEMBERED_WORDS:
            self.letters.clear()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        encoded = pa.array(map(self.word_ids, words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        # The ids of all words lie one after the other, so a text's ids are one slice.
        _, starts, ids = encoded.buffers()
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(vocabulary)

"""Language identification by cross-parsing against labelled text.

Each language's sample becomes a suffix automaton, which follows any text that occurs in the sample.
A document is cut into the fewest phrases that each occur there: it runs through the automaton
until no longer match exists, then starts again. The language that needs the fewest phrases,
weighed by what a phrase of its sample costs, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.session import ship_package

UNKNOWN = "und"
#: Most characters of sample text for all languages together, and for one of them.
SAMPLE_CHARS, LANGUAGE_CHARS = 250_000, 25_000
#: Length of the passages that a sample is made of, each from somewhere in a document of its own.
PASSAGE_CHARS = 400
#: Letters that have a code of their own in a language, and codes that its other letters share.
LETTERS, SHARED = 40, 8
#: Texts are parsed in fragments of this length, side by side; a phrase ends with its fragment.
FRAGMENT = 256
#: Characters parsed at a time.
GROUP_CHARS = 2_000_000


def sample_texts(docs: DataFrame, labels: Column, text: str = "text") -> list[tuple[str, str]]:
    """Some labelled text per language as (language, text), spread over all documents by a hash."""
    labelled = docs.select(F.col("doc_id"), labels.alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = {lang: n for lang, n in labelled.groupBy("lang").agg(F.count("*")).collect()}
    if not counts:
        return []
    most = min(LANGUAGE_CHARS, SAMPLE_CHARS // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, most / PASSAGE_CHARS / n))])
    turn = F.xxhash64("doc_id", F.lit("sample"))
    drawn = labelled.where(F.pmod(turn, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    begin = 1 + F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARS + 1)).cast("int")
    texts = {lang: "" for lang in sorted(counts)}
    for _, lang, part in sorted(drawn.select(turn, "lang", F.substring(F.col("text"), begin, F.lit(PASSAGE_CHARS))).collect()):
        texts[lang] += f"{part}\n"
    return [(lang, part[:most]) for lang, part in texts.items() if part]


def automaton(codes: list[int], n_codes: int) -> np.ndarray:
    """The suffix automaton of a sequence as a table: state and code to the next state, or -1."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at != -1:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at != -1 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
        last = state
    table = np.full((len(moves), n_codes), -1, dtype=np.int32)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    return table


def letter_codes(text: str) -> np.ndarray:
    """A language's code of every character: 0 padding, 1 no letter, 2 a letter that its sample lacks, then its own letters."""
    codes = np.where(LETTER, 2, 1).astype(np.uint8)
    own = pd.Series(characters(text)).value_counts(sort=False).sort_values(ascending=False, kind="stable").index.to_numpy()
    own = own[LETTER[own]]
    codes[own[:LETTERS]] = 3 + np.arange(len(own[:LETTERS]))
    codes[own[LETTERS:]] = 3 + LETTERS + own[LETTERS:] % SHARED
    codes[0] = 0
    return codes


#: Which characters are letters.
LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])
CODES = 3 + LETTERS + SHARED


def characters(text: str) -> np.ndarray:
    """The text's characters in lower case; 0 stays free for padding."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    return np.clip(points, 1, (1 << 16) - 1).astype(np.uint16)


@dataclass
class LanguageModel:
    """The automata of all languages in one table.

    ``moves[state + code]`` is twice the next state's row, plus one where the phrase ended before
    the code. Every language codes characters in its own way, so that many scripts need no larger table.
    """

    languages: list[str]
    roots: np.ndarray
    costs: np.ndarray
    codes: list[np.ndarray]
    moves: np.ndarray

    @classmethod
    def fit(cls, samples: list[tuple[str, str]]) -> LanguageModel:
        codes = [letter_codes(text) for _, text in samples]
        tables, roots, row = [], [], 0
        for own, (_, text) in zip(codes, samples):
            table = automaton(own[characters(text)].tolist(), CODES)
            restart = np.maximum(table[0], 0)
            ended = table < 0
            table = 2 * CODES * (np.where(ended, restart, table) + row) + ended
            table[:, 0] = 2 * CODES * (np.arange(len(table)) + row)
            tables.append(table.astype(np.int32))
            roots.append(CODES * row)
            row += len(table)
        costs = np.array([math.log2(len(text) + 1) for _, text in samples])
        moves = np.concatenate(tables).ravel() if tables else np.empty(0, np.int32)
        return cls([lang for lang, _ in samples], np.array(roots, np.int32), costs, codes, moves)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text (a row) needs in each language (a column)."""
        counts = [-(-len(t) // FRAGMENT) for t in texts]
        ends = np.cumsum(counts)
        flat = np.zeros((int(ends[-1]), FRAGMENT), dtype=np.uint16)
        for text, end, count in zip(texts, ends, counts):
            flat[end - count:end].reshape(-1)[:len(text)] = text
        steps, found = np.ascontiguousarray(flat.T), []
        for root, own in zip(self.roots, self.codes):
            state = np.full(len(flat), root)
            ended = np.ones(len(flat), dtype=np.int32)
            for codes in own[steps]:
                move = self.moves[state + codes]
                ended += move & 1
                state = move >> 1
            found.append(np.add.reduceat(ended, ends - counts))
        return np.column_stack(found)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; ``und`` and 0 where there is no letter to go by."""
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return langs, scores
        coded = [characters(t or "") for t in texts]
        some = [i for i, c in enumerate(coded) if LETTER[c].any()]
        if some:
            bits = self.phrases([coded[i] for i in some]) * self.costs
            best = bits.argmin(axis=1)
            least = np.partition(np.column_stack((bits, np.full(len(bits), np.inf))), 1, axis=1)
            for i, lang, (first, second) in zip(some, best, least[:, :2]):
                langs[i], scores[i] = self.languages[lang], float(1 - first / second)
        return langs, scores


def identify_languages(docs: DataFrame, labels: Column, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    ``labels`` gives the language of documents to learn from and null for all others; it is no input
    of a prediction. The model sees a bounded sample (``SAMPLE_CHARS``); predictions read whole
    texts. The score is the share of cost that the best language saves over the second, from 0 to
    1. Texts that are null or without letters get ``und`` and 0, and so does every text when no
    label exists. Ties go to the first language by name. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(LanguageModel.fit(sample_texts(docs, labels, text)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            group = batch.str.len().fillna(0).cumsum() // GROUP_CHARS
            found = [model.predict(part.tolist()) for _, part in batch.groupby(group, sort=False)]
            yield pd.DataFrame({"lang_pred": [x for langs, _ in found for x in langs], "score": [x for _, s in found for x in s]})

    # Without this, a filter on the result would run the model a second time, in a worker of its own.
    predict = predict.asNondeterministic()
    return docs.withColumn("_found", predict(text)).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")

"""Language identification by words, backing off to character n-grams.

Each known word adds its log frequency in every language, relative to the mean over the
languages. A word that training has not seen is scored by its longest character n-gram that
is known, with less weight the shorter that is. The language with the
highest sum wins; its score is its share of the probability.

Texts that are null or hold no letter get ``und`` and score 0, as does every text when no
labelled text was given. Ties go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.tables import in_fold, keep, read, share

UNKNOWN = "und"
#: What each language may use for learning, however many there are.
LEAST_DOCUMENTS = 100
_LETTERS = re.compile(r"[^\W\d_]+")
_LONGEST = 5
_BACKOFF = 0.5
_MEMO = 200_000


class WordModel:
    """Relative log frequencies of words and n-grams, one column per language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.langs = sorted({lang for lang, _, _ in counts})
        words, table = self._count(counts)
        tables, grams = [np.zeros((1, len(self.langs)), np.float32), table], []
        for length in range(1, _LONGEST + 1):  # one length at a time takes less memory
            some, table = self._count((lang, gram, n) for lang, word, n in counts for gram in _grams(word, length, length))
            tables.append(table * np.float32(_BACKOFF ** (1 + _LONGEST - length)))
            grams += some
        self._table = np.concatenate(tables)
        self._rows = _Rows(words, grams)

    def _count(self, texts: Iterable[tuple[str, str, int]]) -> tuple[list[str], np.ndarray]:
        """All texts counted, and their smoothed log frequency in each language, less the mean over the languages."""
        counts = {lang: Counter() for lang in self.langs}
        for lang, text, n in texts:
            counts[lang][text] += n
        rows = {text: i for i, text in enumerate(dict.fromkeys(chain.from_iterable(counts.values())))}
        table = np.full((len(rows), len(counts)), 0.5)
        for column, numbers in enumerate(counts.values()):
            table[[rows[text] for text in numbers], column] += list(numbers.values())
        if rows:
            table = np.log(table / table.sum(axis=0))
            table -= table.mean(axis=1, keepdims=True)
        return list(rows), table.astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower()) if text else []
        if not words or not self.langs:
            return UNKNOWN, 0.0
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int32, len(words))
        total = self._table[rows].sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())


class _Rows(dict):
    """Table row of each word; an unseen word gets the row of its first longest known n-gram."""

    def __init__(self, words, grams):
        super().__init__(zip(words, range(1, 1 + len(words))))
        self._known = len(self)
        self._grams = dict(zip(grams, range(1 + len(words), 1 + len(words) + len(grams))))

    def __missing__(self, word: str) -> int:
        if len(self) >= self._known + _MEMO:
            for old in list(self)[self._known :]:
                del self[old]
        row = self[word] = next((self._grams[g] for g in _grams(word) if g in self._grams), 0)
        return row


def _grams(word: str, shortest: int = 1, longest: int = _LONGEST) -> Iterator[str]:
    """The n-grams of a word with its ends marked, longest first."""
    padded = f" {word} "
    for length in range(min(longest, len(padded)), shortest - 1, -1):
        for i in range(len(padded) - length + 1):
            yield padded[i : i + length]


def _even_share(sizes: list[int], total: int) -> float:
    """The most that each may take of ``total`` if small ones leave what they don't need to the others."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) >= total:
            return total / (len(sizes) - i)
        total -= size
    return max(sizes, default=0)


def train(labelled: DataFrame, max_documents: int = 10_000) -> WordModel:
    """Learn from columns doc_id, text and lang; rows without a language or text are left out.

    About ``max_documents`` rows are used, chosen by a hash of doc_id, with all their words. Languages
    share them evenly, so that large ones don't crowd out small ones; with very many languages, each
    still gets LEAST_DOCUMENTS.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = keep(labelled.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    found = [r["size"] for r in sizes.collect()]
    each = max(_even_share(found, max_documents), LEAST_DOCUMENTS)
    words = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(share("doc_id", F.least(F.lit(1.0), each / F.col("size"))))
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    return WordModel(sorted(tuple(r) for r in words.collect()))


def identify(docs: DataFrame, model: WordModel) -> DataFrame:
    """Add lang_pred and score to columns of ``docs``, from the column text alone."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    guessed = docs.withColumn("_guess", predict(F.col("text")))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the three quarters not held out."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    docs = docs.withColumn("held_out", in_fold("doc_id", 4, 2))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")

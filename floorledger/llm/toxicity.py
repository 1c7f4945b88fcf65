"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters lose case and accents, look-alike letters of other scripts
and digits that stand for letters become plain letters, and everything else becomes a space.
An Aho-Corasick automaton then finds the lexicon's terms, each a whole word or a beginning of
words. The weight of what it finds, outside exception phrases, is divided by a slowly growing
function of the text's length and turned into a score from 0 to 1.

The lexicon starts from common insults and is extended, weighted and calibrated with labelled
texts. Null and empty texts have no terms and get the score of a text without any.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.tables import in_fold, keep, read, share

#: Insults known without any labels; each gets the weight DEFAULT_WEIGHT until labels say more.
DEFAULT_TERMS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting", "imbecile", "dumbass", "retard", "asshole", "bastard")
DEFAULT_WEIGHT = 5.0
#: Harmless phrases that contain a term which is an insult elsewhere.
DEFAULT_EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid mistake", "idiot proof")
#: Letters of other scripts that look like a Latin letter.
HOMOGLYPHS = dict(zip("аеорсухіѕјԁһкмтвнӏαεοικνρτυχ", "aeopcyxisjdhkmtbhlaeoikvptux"))
#: Digits and signs written in place of a letter.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_PREFIXES = (4, 5, 6, 7, 8)
_MIN_EVIDENCE = 10.0
#: Texts of the usual mix of labels that are added to those holding a term, which draws weights of rare terms towards zero.
_PRIOR_TEXTS = 8.0


class _Folding(dict):
    """Table for str.translate that works out each character once."""

    def __missing__(self, code: int) -> str:
        out = ""
        for char in unicodedata.normalize("NFKD", chr(code)).lower():
            if not unicodedata.combining(char):
                char = SUBSTITUTIONS.get(char, HOMOGLYPHS.get(char, char))
                out += char if char.isalpha() else " "
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    return (text or "").translate(_FOLDING)


@dataclass
class Lexicon:
    """Terms with weights. A term starts with a space; it ends with one if it is a whole word."""

    weights: dict[str, float] = field(default_factory=lambda: {f" {t} ": DEFAULT_WEIGHT for t in DEFAULT_TERMS})
    exceptions: tuple[str, ...] = tuple(f" {p} " for p in DEFAULT_EXCEPTIONS)
    slope: float = 2.0
    intercept: float = -3.0

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str | None) -> float:
        """Weight of the terms in a text, normalised by its length."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), 0.0))
            self._automaton.make_automaton()
        folded = " ".join(["", *fold(text).split(), ""])
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in self._automaton.iter(folded) if self._automaton else ():
            start = end + 1 - size
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                excused.append((start, end))
        total, reach, phrases = 0.0, 0, iter(sorted(excused))
        phrase = next(phrases, None)
        for at in sorted(best):
            while phrase and phrase[0] <= at:
                reach, phrase = max(reach, phrase[1]), next(phrases, None)
            total += best[at] if at >= reach else 0.0
        return total / (1 + math.log1p(folded.count(" ") / 2000)) if total else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * self.density(text)))))


def _terms(text: str | None) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for n in _PREFIXES for w in words if len(w) > n}


def _document_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and in how many clean texts each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found[toxic.as_py()].update(_terms(text.as_py()))
            terms = list(found[0] | found[1])
            counts = [pa.array([found[toxic][t] for t in terms], pa.int64()) for toxic in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "toxic", "clean"])

    counted = sample.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(labelled: DataFrame, max_documents: int = 20_000) -> Lexicon:
    """Fit a lexicon to columns doc_id, text and toxic (0 or 1; other rows are left out).

    About ``max_documents`` rows are used, chosen by a hash of doc_id. Every term enters that
    toxic texts hold more often than chance allows, however rare it is. Terms that clean texts hold too
    weigh little, but add up where a text is full of them. Words that begin like
    a term but mostly occur in clean texts become exceptions.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    fraction = min(1.0, max_documents / max(labelled.select("doc_id", "toxic").count(), 1))
    sample = keep(labelled.where(share("doc_id", fraction)).select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    rate = toxic / (toxic + clean)
    counts = keep(_document_counts(sample).where("toxic > 0 or clean > 1"), "terms")
    pure = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    against = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - pure) / (1 - rate))).otherwise(0.0)
    telling = counts.where("toxic > 0").where((pure > rate) & (F.col("toxic") * F.log(pure / rate) + against >= _MIN_EVIDENCE))
    lexicon = Lexicon()
    for r in telling.orderBy("term").collect():
        share_toxic = (r.toxic + _PRIOR_TEXTS * rate) / (r.toxic + r.clean + _PRIOR_TEXTS)
        lexicon.weights[r.term] = math.log(share_toxic / (1 - share_toxic)) - math.log(rate / (1 - rate))
    begins = telling.where(~F.col("term").endswith(" ")).select(F.col("term").alias("begin"))
    innocent = counts.where(F.col("term").endswith(" ") & (F.col("clean") > 1) & (F.col("clean") > 2 * F.col("toxic")))
    innocent = innocent.select("term", F.explode(F.array(*(F.substring("term", 1, n + 1) for n in _PREFIXES))).alias("begin"))
    excused = innocent.join(begins, "begin").select("term").distinct().orderBy("term").collect()
    lexicon.exceptions += tuple(r.term for r in excused if r.term not in lexicon.weights)
    return _calibrate(lexicon, sample)


def _calibrate(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the logistic curve from density to label on the sample, in equal steps of density."""

    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t.as_py()) for t in texts], pa.float64())

    steps = sample.withColumn("density", F.round(density("text"), 1)).groupBy("density", "toxic").count().collect()
    x = np.array([[1.0, r.density] for r in steps])
    y, n = np.array([float(r.toxic) for r in steps]), np.array([float(r["count"]) for r in steps])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01])
        curve += np.clip(np.linalg.solve(hessian, x.T @ (n * (y - p)) - 0.01 * curve), -2, 2)
    if curve[1] > 0:
        lexicon.intercept, lexicon.slope = map(float, curve)
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity score from 0 to 1 to ``docs``, from the column text alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score("text"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label, without those of the held-out third."""
    labels = labels.select(F.col("doc_id").alias("labelled_id"), "toxic").where("toxic is not null")
    docs = docs.select("doc_id", "text").where(~in_fold("doc_id", 3, 1))
    return docs.join(labels, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic")


def document_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; rows of the held-out third play no part in learning."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lexicon = learn(labelled_documents(docs, read(spark, folder, "labels")))
    scored = score_texts(docs, lexicon)
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

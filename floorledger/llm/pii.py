"""Personal data in texts: email and IP addresses, payment cards and phone numbers.

Exact patterns find the usual notations. A character tagger (bidirectional LSTM with CRF
transitions), trained on labelled spans, adds others, such as ``name [at] host dot org``,
grouped card numbers with dots or national phone numbers. Every span of these kinds holds a
digit, an at sign or the word "at" or "dot" written as one, so the tagger reads overlapping
windows around each of those, wherever they stand in a text. Scores of overlapping windows are
added up and each connected stretch is decoded once, so spans may cross the edges of windows. A
span that reaches the end of its stretch goes on to the end of the word. An added span must not
touch an exact one and must hold as many digits or words as its kind needs.

Positions count code points; ends are exclusive. Null and empty texts hold no spans.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.tables import read, share
from floorledger.llm.tagger import PAD, Tagger, spans_of, symbols

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]

# Written so that each pattern fails in time proportional to the text.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]|[\[(]\s?at\s?[\])]|\bdot\b", re.IGNORECASE)
_WORD_START, _WORD_END = re.compile(r"\S*"), re.compile(r"\S*\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_WINDOW = 64
_STRIDE = 32
_REACH = 40


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 * (d > 4))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that are valid."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _windows(text: str) -> list[int]:
    """Where windows start, so that each anchor has its surroundings in one of them."""
    starts, covered = [], 0
    for m in _ANCHOR.finditer(text):
        if covered < min(len(text), m.start() + _REACH):
            at = max(0, m.start() - _REACH, covered - _STRIDE if starts and m.start() - _REACH < covered else 0)
            starts.append(at)
            covered = at + _WINDOW
    return starts


def _plausible(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+\s?(?:@|[\[(]\s?at\s?[\])]|\sat\s)\s?[\w-]+(?:\s?(?:\.|[\[(]\s?dot\s?[\])]|\sdot\s)\s?[\w-]+)+", text, re.IGNORECASE))
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", text)) >= 3


def _stretches(texts: list[str]) -> Iterator[list[tuple[int, int, list[int]]]]:
    """Text, start and windows of each stretch that overlapping windows cover, some 1024 windows at a time."""
    some: list[tuple[int, int, list[int]]] = []
    count = 0
    for i, text in enumerate(texts):
        for at in _windows(text):
            if some and some[-1][0] == i and at < some[-1][2][-1] + _WINDOW:
                some[-1][2].append(at)
            else:
                if count >= 1024:
                    yield some
                    some, count = [], 0
                some.append((i, at, [at]))
            count += 1
    if some:
        yield some


def _tags(texts: list[str], stretches: list[tuple[int, int, list[int]]], tagger: Tagger) -> Iterator[tuple[int, int, np.ndarray]]:
    """Text, start and tags of each stretch."""
    sizes = [min(windows[-1] + _WINDOW, len(texts[i])) - start for i, start, windows in stretches]
    firsts = np.cumsum([0, *(size + _WINDOW for size in sizes)])  # gaps take what windows read past the end of a text
    places = [(i, at, first + at - start) for (i, start, windows), first in zip(stretches, firsts) for at in windows]
    total, weights = np.zeros((firsts[-1], tagger.tags), np.float32), np.zeros((firsts[-1], 1), np.float32)
    steps = np.arange(_WINDOW)
    trust = np.minimum(steps + 1, _WINDOW - steps)[:, None].astype(np.float32)  # scores near an edge know less of the text
    for first in range(0, len(places), 1024):
        some = places[first : first + 1024]
        x = np.full((len(some), _WINDOW), PAD, np.uint8)
        for row, (i, at, _) in zip(x, some):
            part = symbols(texts[i][at : at + _WINDOW])
            row[: len(part)] = part
        scores, spots = tagger.scores(x) * trust, np.array([spot for _, _, spot in some])[:, None] + steps
        for turn in (0, 1):  # windows overlap only with the next one
            total[spots[turn::2]] += scores[turn::2]
            weights[spots[turn::2]] += trust
    breaks = np.ones(len(total), bool)
    for first, size in zip(firsts, sizes):
        breaks[first : first + size] = False
    tags = tagger.decode(total / np.maximum(weights, 1), breaks)
    for (i, start, _), first, size in zip(stretches, firsts, sizes):
        yield i, start, tags[first : first + size]


def add_spans(texts: list[str], exact: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Exact spans of each text together with those that the tagger adds, by kind and start."""
    out = [list(spans) for spans in exact]
    for stretches in _stretches(texts):
        for i, first, tags in _tags(texts, stretches, tagger):
            text = texts[i]
            for tag, start, end in spans_of(tags) if tags.any() else ():
                begins, ends = start == 0, end == len(tags)
                start, end = first + start, first + end
                if begins:
                    start -= len(_WORD_END.search(text, max(0, start - _WINDOW), start)[0])
                if ends:
                    end = _WORD_START.match(text, end, end + _WINDOW).end()
                inner = text[start:end]
                start, end = start + len(inner) - len(inner.lstrip()), start + len(inner.rstrip())
                if _plausible(KINDS[tag - 1], text[start:end]) and all(end <= a or b <= start for _, a, b in out[i]):
                    out[i].append((KINDS[tag - 1], start, end))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in out]


def _made_up(rng: random.Random) -> tuple[str, str]:
    """An invented value in a notation that the exact patterns miss, for training only."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwyz") for _ in range(rng.randint(3, 9)))
    kind = rng.choice(KINDS)
    if kind == "email":
        at, dot = rng.choice([("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", " (dot) "), (" at ", " dot "), ("(at)", "."), (" @ ", ".")])
        return kind, f"{word()}{rng.choice(['', '.' + word(), number(2)])}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de', 'fr'])}"
    if kind == "ip":
        return kind, rng.choice(["[.]", " . ", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        head = number(15)
        check = next(d for d in "0123456789" if passes_luhn(head + d))
        return kind, rng.choice([".", "/", "  "]).join((head + check)[i : i + 4] for i in range(0, 16, 4))
    form = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "1-{}-{}-{}", "00{} {} {}"])
    return kind, form.format(number(3), number(3), number(4))


def training_windows(texts: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows cut from ``texts``; half have an invented value set into them.

    Exact spans are labels; what else stands around anchors teaches what isn't personal data.
    """
    rng = random.Random(seed)
    x, tags = np.full((count, _WINDOW), PAD, np.uint8), np.zeros((count, _WINDOW), np.int64)
    anchors = [(i, m.start()) for i, t in enumerate(texts) for m in list(_ANCHOR.finditer(t))[::7]]
    for row, labels in zip(x, tags):
        i, at = rng.choice(anchors) if anchors and rng.random() < 0.6 else (rng.randrange(len(texts)), None)
        at = rng.randrange(len(texts[i]) + 1) if at is None else at
        text = texts[i][max(0, at - 2 * _WINDOW) : at + 2 * _WINDOW]
        middle, spans = min(at, 2 * _WINDOW), []
        if rng.random() < 0.5:
            while middle < len(text) and not text[middle].isspace():
                middle += 1
            kind, value = _made_up(rng)
            text = f"{text[:middle]} {value} {text[middle:]}"
            spans = [(kind, middle + 1, middle + 1 + len(value))]
        spans += [s for s in exact_spans(text) if not spans or s[2] <= spans[0][1] or s[1] >= spans[0][2]]
        start = max(0, middle - rng.randrange(_WINDOW))
        part = symbols(text[start : start + _WINDOW])
        row[: len(part)] = part
        for kind, a, b in spans:
            labels[max(0, a - start) : max(0, b - start)] = KINDS.index(kind) + 1
    return x, tags


def passages(text: Column, key: Column, most: int = 4, reach: int = 128) -> Column:
    """Short passages from all over a text: some from anywhere, and as many around digits and at signs."""
    start = lambda i: F.pmod(F.xxhash64(key, i), F.greatest(F.length(text), F.lit(1))) + 1
    anywhere = F.transform(F.sequence(F.lit(1), F.lit(most)), lambda i: F.substring(text, start(i).cast("int"), F.lit(2 * reach)))
    # Pieces end after a digit or at sign and what follows up to a letter, so the text is read once.
    pieces = F.regexp_extract_all(text, F.lit(rf"[^0-9@]*+(?:[0-9@][^A-Za-z]{{0,{reach // 2}}}+|\z)"), F.lit(0))
    around = F.zip_with(pieces, F.slice(pieces, 2, F.size(pieces)), lambda a, b: F.concat(F.right(a, F.lit(reach)), F.left(F.coalesce(b, F.lit("")), F.lit(reach))))
    drawn = F.array_sort(F.transform(around, lambda passage, i: F.struct(F.xxhash64(key, i).alias("draw"), passage.alias("passage"))))
    return F.concat(anywhere, F.transform(F.slice(drawn, 1, most), lambda d: d["passage"]))


def train(docs: DataFrame, max_documents: int = 2000, windows: int = 6000) -> Tagger:
    """Train the tagger on passages of about ``max_documents`` documents, chosen by a hash of doc_id."""
    docs = docs.where("text is not null")
    fraction = min(1.0, max_documents / max(docs.select("doc_id").count(), 1))
    some = docs.where(share("doc_id", fraction)).select("doc_id", F.explode(passages(F.col("text"), F.col("doc_id"))).alias("text"))
    texts = [r.text for r in some.orderBy("doc_id", "text").collect()]
    x, tags = training_windows(texts or [""], windows)
    return Tagger(len(KINDS)).train(x, tags)


def find_spans(text: Column, tagger: Tagger) -> Column:
    """For each text, the fields ``exact`` and ``spans``: spans of the patterns, and of both methods."""

    def pack(found: list[list[Span]]) -> pa.Array:
        flat = [s for spans in found for s in spans]
        fields = [pa.array([s[0] for s in flat], pa.string()), *(pa.array([s[k] for s in flat], pa.int32()) for k in (1, 2))]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))

    @F.arrow_udf(f"exact {SPANS}, spans {SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        whole = [t or "" for t in texts.to_pylist()]
        exact = [exact_spans(t) for t in whole]
        return pa.StructArray.from_arrays([pack(exact), pack(add_spans(whole, exact, tagger))], ["exact", "spans"])

    return find(text)


def mask(text: Column, tagger: Tagger) -> Column:
    """Each text with every span replaced by its kind in capitals and square brackets; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        given = [t or "" for t in whole]
        for i, spans in enumerate(add_spans(given, [exact_spans(t) for t in given], tagger)):
            at, parts = 0, []
            for kind, start, end in sorted(spans, key=lambda s: s[1:]):
                if end > at:
                    parts += [given[i][at:start], f"[{kind.upper()}]"]
                    at = end
            if parts:
                whole[i] = "".join([*parts, given[i][at:]])
        return pa.array(whole, pa.string())

    return masked(text)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of exact spans, and all spans as text."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.select("doc_id", find_spans("text", train(docs)).alias("found"))
    listed: Callable[[str], Column] = lambda field: F.concat_ws(",", F.transform(f"found.{field}", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("found.exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"),
        (F.size("found.spans") - F.size("found.exact")).cast("long").alias("n_added"),
    )

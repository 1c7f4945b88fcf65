"""Document fingerprints: a Merkle tree over sections, paragraphs and clauses.

Sections end at a blank line, paragraphs at a line end, clauses after a punctuation mark that
white space follows. Long clauses, such as prose in scripts without spaces, are cut further at places
that depend only on the characters around them, so that an edit leaves the other pieces as they are.
Pieces are the tree's leaves and hold the text between them, separators included. Any other node
is the hash of its children's hashes, so two texts are equal exactly when their roots are.

A fingerprint writes the tree down: the root, then a short form of every leaf with its length, with a
dot between paragraphs and a slash between sections. Two fingerprints are compared from the top;
only branches that differ are entered, which locates edits. A short text has few leaves, so smaller
pieces follow after a colon and tell how alike two short texts are.

A null text has the fingerprint of an empty one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from floorledger.llm.words import shingles

#: A line end, and the blank lines after it, which end a section.
_LINE_END = re.compile(r"\n(?:\s*\n)?")
_CLAUSE_END = re.compile(r"(?<=[.,;:!?])\s+")
#: A leaf is written as 8 digits of its hash and 2 of its length.
_HASH, _LEAF = 8, 10
#: Clauses of so many characters are cut, after each run of _RUN characters whose hash is the least of _AROUND on each side.
_LONG = 30
_RUN = 4
_AROUND = 24
#: Pieces without such a place, as in repeated characters, end after so many characters.
_LONGEST = 128
#: Texts of up to so many characters are short; the other two values hold for their smaller pieces.
_SHORT, _AROUND_SMALL, _LONGEST_SMALL = 400, 4, 16


def _places(codes: np.ndarray, around: int) -> np.ndarray:
    """Where the hash of the run before is the least among so many neighbours on each side."""
    hashes = shingles(codes, _RUN)
    least, width = np.pad(hashes, around, constant_values=np.iinfo(np.uint64).max), 1
    while width < around:
        step = min(width, around - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.flatnonzero((hashes < least[: len(hashes)]) & (hashes <= least[around + 1 :])) + _RUN


def _pieces(text: str, start: int, end: int, places: list[int], longest: int) -> list[str]:
    """A part of the text, cut at those of the places that lie inside."""
    pieces = []
    for place in [*places[bisect_right(places, start) : bisect_left(places, end)], end]:
        pieces += [text[a : min(a + longest, place)] for a in range(start, place, longest)]
        start = place
    return pieces


def _written(piece: str, digest: str) -> str:
    return f"{digest[:_HASH]}{len(piece):02x}"


def fingerprint_text(text: str | None) -> str:
    """The tree of one text, written down."""
    text, digest = text or "", xxhash.xxh3_128_hexdigest
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    places = _places(codes, _AROUND).tolist()
    lines = [(m.end(), m.group().count("\n") > 1) for m in _LINE_END.finditer(text)]
    if not lines or lines[-1][0] < len(text):
        lines.append((len(text), False))
    clauses = iter([*(m.end() for m in _CLAUSE_END.finditer(text)), len(text)])
    top, sections, inner, paragraphs, at, clause = [], [], [], [], 0, next(clauses)
    for i, (end, ends_section) in enumerate(lines):
        leaves, written = [], []
        while at < end or not text:
            while clause <= at < end:
                clause = next(clauses)
            until = min(clause, end)
            for piece in _pieces(text, at, until, places if until - at >= _LONG else [], _LONGEST) or [""]:
                leaves.append(digest(piece))
                written.append(_written(piece, leaves[-1]))
            at = until
            if not text:
                break
        inner.append(digest("".join(leaves)))
        paragraphs.append("".join(written))
        if ends_section or i == len(lines) - 1:
            top.append(digest("".join(inner)))
            sections.append(".".join(paragraphs))
            inner, paragraphs = [], []
    small = _pieces(text, 0, len(text), _places(codes, _AROUND_SMALL).tolist(), _LONGEST_SMALL) if len(text) <= _SHORT else []
    return ":".join([digest("".join(top)), "/".join(sections), *(["".join(_written(p, digest(p)) for p in small)] if small else [])])


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i : i + _LEAF] for i in range(0, len(paragraph), _LEAF)]


def _length(tree: str) -> int:
    """Characters of the text under a node."""
    return sum(int(leaf[_HASH:], 16) for paragraph in re.split("[./]", tree) for leaf in _leaves(paragraph))


def likeness_of(one: str, other: str) -> float:
    """Share of the characters that lie in leaves which two fingerprints have in common, from 0 to 1."""
    (root, tree, *small), (other_root, other_tree, *other_small) = one.split(":"), other.split(":")
    if root == other_root:
        return 1.0
    if small and other_small:
        tree, other_tree = small[0], other_small[0]
    total = _length(tree) + _length(other_tree)
    common, here, there = 0, Counter(tree.split("/")), Counter(other_tree.split("/"))
    for split in (lambda section: section.split("."), _leaves, None):
        common += sum(n * _length(x) for x, n in (here & there).items())
        if split is None:
            break
        here, there = (Counter(part for x, n in rest.items() for part in split(x) * n) for rest in (here - there, there - here))
    return min(1.0, 2 * common / total)


def _unmatched(one: list[str], other: list[str]) -> list[tuple[int, int | None]]:
    """Places in ``other`` without an equal in ``one``, each with the place in ``one`` that it may have replaced."""
    found = []
    for kind, a, a_end, b, b_end in SequenceMatcher(None, one, other, autojunk=False).get_opcodes():
        if kind != "equal":
            found += [(j, a + j - b if a + j - b < a_end else None) for j in range(b, b_end)]
    return found


def changed_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers, from 0, of the paragraphs of ``other`` that were changed or inserted since ``one``.

    Equal sections and paragraphs are aligned first, so that those after an insertion don't count. With
    the arguments swapped, deleted paragraphs are found.
    """
    here, there = (x.split(":")[1].split("/") for x in (one, other))
    return [
        (s, p)
        for s, was in _unmatched(here, there)
        for p, _ in _unmatched([] if was is None else here[was].split("."), there[s].split("."))
    ]


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text."""

    @F.arrow_udf("string")
    def tree(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t.as_py()) for t in texts], pa.string())

    return tree(text)


def likeness(some: Column, others: Column) -> Column:
    """Likeness of two columns of fingerprints; null where either is."""

    @F.arrow_udf("double")
    def compare(some: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(some.to_pylist(), others.to_pylist())
        return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in pairs], pa.float64())

    return compare(some, others)

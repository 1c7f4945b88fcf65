"""Spelling variants: words that differ by one character, and the frequent word each rare one stands for.

One inserted, deleted or replaced character raises the count of one letter by one at most, and lowers
that of one letter by one at most. Words are therefore arranged in a trie by how often each letter
occurs in them, one letter a level. A search walks down with a budget of one surplus and one deficit,
and compares the words it ends at with its own.

The trie is cut into subtrees by the counts of its first letters, as many as it takes for each subtree
to fit in memory. Each word is stored in one subtree and looked up in all that its budget reaches. A pair
of words meets once; what each word finds is added up, so that pairs are never written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.llm.cells import stretches
from floorledger.llm.tables import keep

#: Letters by level, those that tell most words apart first. All other characters share the last level.
_LETTERS = "eainrstoludcmpghbfvyzkwqxj"
_LEAF_WORDS = 8
#: Words of a subtree: at most, and below which it isn't cut to keep more tasks busy.
_MOST_WORDS, _FEW_WORDS = 200_000, 20_000


def letter_counts(word: str) -> tuple[int, ...]:
    counts = tuple(map(word.count, _LETTERS))
    return (*counts, len(word) - sum(counts))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def build_trie(words: list[tuple[tuple[int, ...], str, int]], level: int = 0) -> dict | list:
    """Nodes map a letter's count to the next level's node; few words, or words alike in all counts, are a leaf.

    ``words`` holds tuples of counts, word and number.
    """
    if len(words) <= _LEAF_WORDS or level > len(_LETTERS):
        return [entry[1:] for entry in words]
    children: dict[int, list] = {}
    for entry in words:
        children.setdefault(entry[0][level], []).append(entry)
    return {count: build_trie(entries, level + 1) for count, entries in children.items()}


def near_words(trie: dict | list, word: str) -> Iterator[tuple[str, int]]:
    """Stored words one edit from ``word`` that come after it, by counts and then by letters, with their numbers.

    The first count that differs is then a surplus, so a deficit can only follow one.
    """
    counts, half = letter_counts(word), len(word) // 2
    first, last = word[:half], word[half:]
    open_nodes = [(trie, 0, 1, 0)]
    while open_nodes:
        node, level, surplus, deficit = open_nodes.pop()
        while type(node) is dict:
            count = counts[level]
            level += 1
            if surplus:
                if count + 1 in node:
                    open_nodes.append((node[count + 1], level, 0, 1))
            elif deficit and count - 1 in node:
                open_nodes.append((node[count - 1], level, 0, 0))
            node = node.get(count)
        for other, n in node or ():
            # One edit leaves one half of the word as it was.
            if (other.startswith(first) or other.endswith(last)) and one_edit_apart(word, other) and (letter_counts(other), other) > (counts, word):
                yield other, n


class _Tally(dict):
    """For each word the number of its near words, and the most frequent of them as (number negated, word)."""

    def add(self, word: str, near: str, n: int) -> None:
        count, best = self.get(word, (0, (0, "")))
        self[word] = count + 1, min(best, (-n, near))

    def rows(self) -> pa.RecordBatch:
        columns = [self, *zip(*((count, *best) for count, best in self.values()))]
        return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in columns], ["word", "n_near", "less_n", "near"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the words of each subtree, and those that pass it, find there of each other."""
    cell, stored, trie, of_stored = None, [], None, _Tally()
    for at, passes, rows in stretches(batches, 10_000):
        if at != cell:
            if of_stored:
                yield of_stored.rows()
            cell, stored, trie, of_stored = at, [], None, _Tally()
        words = zip(rows.column("word").to_pylist(), rows.column("n").to_pylist())
        if not passes:
            stored += [(letter_counts(word), word, n) for word, n in words]
        elif stored:
            trie = trie or build_trie(stored)
            of_passing = _Tally()
            for word, n in words:
                for near, near_n in near_words(trie, word):
                    of_passing.add(word, near, near_n)
                    of_stored.add(near, word, n)
            if of_passing:
                yield of_passing.rows()
    if of_stored:
        yield of_stored.rows()


def _subtrees(counts: DataFrame) -> tuple[int, int]:
    """How many first letters cut the trie into subtrees that fit in memory, and parts of each if letters don't suffice."""
    total = counts.count()
    most = min(_MOST_WORDS, max(_FEW_WORDS, total // (2 * counts.sparkSession.sparkContext.defaultParallelism)))
    for depth in range(2, len(_LETTERS) + 1):
        largest = counts.groupBy(*_first_counts(depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= most:
            return depth, 1
    return depth, -(-largest // _MOST_WORDS)


def _first_counts(depth: int) -> list[Column]:
    return [(F.length("word") - F.length(F.translate("word", letter, ""))).alias(letter) for letter in _LETTERS[:depth]]


def _near(counts: DataFrame) -> DataFrame:
    """Columns word, n_near, less_n (the form's number, negated) and near (the form) of words that have near words."""
    depth, parts = _subtrees(counts)
    first = F.array(*_first_counts(depth))
    # What a surplus of one and then a deficit of one change in the first counts.
    steps = [[0] * depth, *([(i == up) - (i == down) for i in range(depth)] for up in range(depth) for down in range(up + 1, depth + 1))]
    reached = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    cell = lambda prefix, part: F.concat_ws(",", prefix, part).alias("cell")
    stored = counts.select(cell(first, F.pmod(F.xxhash64("word"), F.lit(parts))), F.lit(False).alias("passes"), "word", "n")
    passing = counts.select("word", "n", first.alias("first"), reached.alias("step")).select("word", "n", F.zip_with("first", "step", lambda a, b: a + b).alias("prefix"))
    passing = passing.where(F.forall("prefix", lambda c: c >= 0)).select("word", "n", "prefix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    rows = stored.unionByName(passing.select(cell(F.col("prefix"), F.col("part")), F.lit(True).alias("passes"), "word", "n"))
    tasks = 4 * counts.sparkSession.sparkContext.defaultParallelism
    found = rows.repartition(tasks, "cell").sortWithinPartitions("cell", "passes").mapInArrow(_look_up, "word string, n_near long, less_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less_n", "near")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to. Forms grow tenfold at each step, so chains are short."""
    reached = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(reached.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct ``word`` of ``words`` with its number n, near words, form and root.

    The form is the most frequent near word (ties: the smallest), if it is at least ``ratio`` times as
    frequent. The root is the last word that forms lead to, the word itself if it has no form. Words
    shorter or rarer than the limits, and nulls, are left out.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    counts = keep(counts, "words")
    joined = counts.join(_near(counts), "word", "left")
    is_form = F.coalesce(-F.col("best.less_n") >= ratio * F.col("n"), F.lit(False))
    rows = keep(
        joined.select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.less_n")).alias("form_n"),
        ),
        "forms",
    )
    return rows.join(_roots(rows.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

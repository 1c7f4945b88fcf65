"""Secrets, hard negatives and spelling variants on small made-up rows, against plain versions of each."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorledger.llm import automaton, negatives, secret_scan, spelling

# Made-up pieces of credentials.
PIECES = ["secret", "token", "api_key", "APIKEY", "passwd", "Password", "=", ":", " ", "  ", '"', "'", "AKIA", "AK", "IA", "ABCDEFGH1234", "abcdef01"]
PIECES += ["0123456789abcdef", "a", "x", "é", "日", "\n", "-", ".", "secre", "pass", "A" * 12]


def _plain_secrets(text):
    patterns = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    found = [(m.start(), k, m.end()) for k, (p, least) in enumerate(patterns.values()) for m in re.finditer(p, text) if len(m[1]) >= least]
    return [(list(patterns)[k], start, end) for start, k, end in sorted(found)]


def test_secrets_equal_separate_searches(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    texts += ["f" * 40_000, "日" * 10_000 + "token=12345678", ""]
    common = secret_scan.Scanner(secret_scan.COMMON).spans(texts)
    assert common == [_plain_secrets(t) for t in texts] and sum(map(len, common)) > 500
    rows = [(i, t, "x") for i, t in enumerate([None, "", texts[-2]])]
    found = spark.createDataFrame(rows, "doc_id long, text string, spans string").select(secret_scan.find_secrets(F.col("text")).alias("found")).collect()
    assert [[tuple(s) for s in r.found] for r in found] == [[], [], [("assign", 10_000, 10_014)]]


def test_issued_keys_are_found_beside_common_ones():
    # Made-up keys.
    key = "ghp_" + "aB3" * 12
    text = f"token: {key}, xoxb-12345-abcde; -----BEGIN RSA PRIVATE KEY----- AIza{'x' * 35} eyJhbGci.eyJzdWIi{'Q' * 30}.sig"
    spans = secret_scan.Scanner().spans([text])[0]
    assert [(kind, text[a:b]) for kind, a, b in spans][:3] == [("assign", f"token: {key}"), ("github", key), ("slack", "xoxb-12345-abcde")]
    assert [kind for kind, *_ in spans[3:]] == ["private_key", "google", "jwt"]


def test_automaton_refuses_patterns_that_need_a_second_pass():
    for pattern in ("a*", "a(b", "ab+c|a", "é"):
        with pytest.raises(ValueError):
            automaton.Automaton([pattern])
    assert list(automaton.Automaton(["ab+", "b{2,}"]).matches([b"xabbb ab"])) == [(0, 0, 1, 5), (0, 1, 2, 5), (0, 0, 6, 8)]


def test_products_are_exact_at_odd_sizes():
    rng = np.random.default_rng(4)
    for shape in ((1, 1, 1), (17, 33, 65), (40, 100, 51)):
        a, b = rng.integers(-(2**28), 2**28, shape[:2]), rng.integers(-(2**28), 2**28, shape[1:])
        assert (negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(5)], rng.randrange(3)) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.5, 0.25, 1.0], i % 2) for i in range(300, 330)]  # equal vectors
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [1.0, float("inf")], 1), (904, [1.0] * 5, None), (None, [1.0] * 5, 1), (910, [3e8], 1), rows[3]]
    short = [(1000, [1.0, 1.0], 0), (1001, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in [*rows, *odd, *short]], "vec_id long, embedding array<float>, label int, windows string, score int")
    whole = {i: (np.floor(256 * np.array([*v, *[0.0] * (5 - len(v))])).astype(int), label) for i, v, label in [*rows, *short]}
    expected = set()
    for a in (i for i in whole if i % 20 == 0):
        scores = {i: int(v @ whole[a][0]) for i, (v, _) in whole.items() if i != a}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if whole[i][1] == whole[a][1]][:5]:
            chosen = [i for i in best if whole[i][1] != whole[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(chosen, 1)}
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 100
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def _one_edit(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    numbers = {"accountant": 2000, "acountant": 150, "acountantt": 9, "acountan": 15, "zzzzzzzz": 3, "éclairage": 40, "eclairage": 4, "ECLAIRAGE": 2, "a" * 3000: 2, "a" * 3001: 30}
    for _ in range(400):  # many words with the same letters, too
        word = "".join(rng.sample("aabbccd", 7))
        numbers[word + rng.choice(["", "a", "x"])] = rng.choice([2, 3, 40, 500])
    words = [(w, "x") for w, n in numbers.items() for _ in range(n)] + [("seldomly", "x"), ("short", "x"), ("short", "x"), (None, "x"), ("", "x")]
    letters = "abcdxéetnZELIRGA"
    near = {w: sorted((_one_edit(w, letters) & numbers.keys()) - {w}, key=lambda o: (-numbers[o], o)) if len(w) < 99 else [o for o in numbers if len(o) > 99 and o != w] for w in numbers}
    forms = {w: o[0] for w, o in near.items() if o and numbers[o[0]] >= 10 * numbers[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = sorted((w, forms.get(w), root(w), n, len(near[w]), numbers.get(forms.get(w))) for w, n in numbers.items())
    assert root("acountantt") == "accountant"
    rows = spark.createDataFrame(words, "word string, form string")
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect())) == expected
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
    monkeypatch.setattr(spelling, "_MOST_WORDS", 40)  # subtrees of words with the same letters are shared out
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect())) == expected

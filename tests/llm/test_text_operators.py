"""Text operators on small made-up documents, odd ones included, against plain versions of each."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from floorledger.llm import bpe, language, merkle, minhash, mixing, pii, substrings, tagger, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, key string, node string, id string, copies string"


def _documents(spark, texts, **columns):
    """Documents with those texts, and extra columns named like the operators' own."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), 0, *["x"] * 6) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["ta", "re", "mo", "lin"]) + rng.choice(["ver", "sa", "do", "kil", "pu"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd():
    """Null, empty, blank, short, very long and repeated texts."""
    base = _prose(1, 120)
    shared = _prose(2, 60)
    texts = [None, "", " \n\t ", "one two", "x" * 50_000, base, base, base.replace(" ", "\n", 3) + " end", f"{_prose(3, 50)} {shared} {_prose(4, 9)}"]
    texts += [f"{_prose(5, 5)} {shared}", "la " * 80, _prose(6, 20_000), "é   日本\x00 ok", _prose(7, 34), _prose(8, 35)]
    return [*enumerate(texts), (5, base), (None, "no id")]


def test_repeated_passages_equal_brute_force(spark, odd):
    words = [WORDS.findall(t or "") for _, t in odd]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(odd, words):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = substrings.remove_repeats(_documents(spark, odd)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept.decode()) for r in found) == sorted(expected)
    assert substrings.remove_repeats(_documents(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd):
    family = _prose(20, 150).split()
    docs = dict((i, t) for i, t in odd if i is not None)
    for i in range(40):  # a large family: each copy changes one word of its own
        docs[100 + i] = " ".join([*family[: 3 * i], f"new{i}", *family[3 * i + 1 :]])
    for i in range(30):  # outliers of the family, alike in pairs only
        docs[200 + i] = " ".join(f"pair{i // 2}" if k % 30 == i // 2 else f"own{i}" if k == 149 else w for k, w in enumerate(family))
    sets = {}
    for i, t in docs.items():
        w = WORDS.findall(t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    smallest = {i: i for i in docs}
    for _ in range(len(docs)):
        for a in docs:
            for b in docs:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
        if all(smallest[smallest[a]] == smallest[a] for a in docs):
            break
    found = minhash.near_duplicates(_documents(spark, [*docs.items(), (5, docs[5]), (None, "no id")])).collect()
    assert {r.doc_id: r.class_id for r in found} == smallest and len(found) == len(docs)
    assert minhash.near_duplicates(_documents(spark, [])).count() == 0


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    elements = np.arange(1, 41, dtype=np.uint64) * np.uint64(7919)
    weights = [np.r_[np.full(20, 2.0), np.full(20, 0.5)], np.r_[np.full(20, 1.0), np.full(20, 1.5)]]
    signature = minhash.dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 40), 2, 4000, np.concatenate(weights))
    exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04


def test_encoding_equals_the_library_and_decodes(spark, odd):
    codec = bpe.load_codec(bpe.vocabulary_path())
    rng = random.Random(1)
    tiny = bpe.TreeCodec({token: i for i, token in codec._bytes.items()}, leaf_chars=3)
    for _ in range(500):
        text = "".join(rng.choice(["a", "the", " ", "  ", "\n", "1", "é", "'s", "!", "日本", "x"]) for _ in range(rng.randrange(50)))
        assert tiny.encode(text) == codec._encode(text) and tiny.decode(tiny.encode(text)).decode() == text
    whole = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks={token: i for i, token in codec._bytes.items()}, special_tokens={})
    for text in [t or "" for _, t in odd] + ["ab" * 999, "é" * 70, " " * 300 + "x", "'s'T''re"]:
        assert codec.encode(text) == whole.encode_ordinary(text)
        assert len(text) > 5000 or tiny.encode(text) == codec.encode(text)
    rows = bpe.encode_documents(_documents(spark, odd)).collect()
    texts = sorted((str(i), t or "") for i, t in odd)
    assert sorted((str(r.doc_id), r.decoded.decode()) for r in rows) == texts
    assert bpe.encode_documents(_documents(spark, [])).count() == 0


def test_personal_data_keeps_exact_spans_and_adds_others(spark, odd):
    # Made-up addresses and numbers.
    text = "é write a.b@mail.example.org or +1 (555) 010-9999, from 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111."
    docs = _documents(spark, [*odd, (50, text), (51, text * 300)])
    tagger = pii.train(docs, windows=300)
    rows = {r.doc_id: r.found for r in docs.select("doc_id", pii.find_spans(F.col("text"), tagger).alias("found")).collect()}
    exact = [(s.kind, text[s.start : s.end]) for s in rows[50].exact]
    assert exact == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(set(map(tuple, r.exact)) <= set(map(tuple, r.spans)) for r in rows.values())
    assert len(rows[51].exact) == 1200 and rows[0].spans == [] == rows[1].spans
    masked = docs.where("doc_id = 50").select(pii.mask(F.col("text"), tagger)).first()[0]
    assert masked.startswith("é write [EMAIL] or [PHONE], from 10.0.0.256 [IP] card [CARD]")


def test_personal_data_is_learnt_from_all_parts_of_a_text(spark):
    text = "word " * 10_000 + "call 555 now"  # made-up number
    docs = _documents(spark, [(1, text), (2, ""), (None, "7")])
    found = [r[0] for r in docs.select(pii.passages(F.col("text"), F.col("doc_id"))).collect()]
    assert any("call 555 now" in p for p in found[0]) and len(found[0]) < 9 and max(map(len, found[0])) < 300
    assert set(found[1]) == {""} and set(found[2]) <= {"7", ""}


def test_personal_data_may_cross_window_edges():
    class Marks(tagger.Tagger):
        """Takes all but bars for parts of an address."""

        def scores(self, x):
            return np.where((x == tagger.OTHER)[..., None], [9, 0, 0, 0, 0], [0, 9, 0, 0, 0]).astype(np.float32)

    # Made-up addresses.
    for value in ("firstname.lastname [at] university [dot] edu", "a.very.long.first.name.and.last.name.of.someone [at] university [dot] edu"):
        text = "|" * 70 + " " + value + " " + "|" * 70
        assert pii.add_spans(["", text], [[], []], Marks(4)) == [[], [("email", 71, 71 + len(value))]]
    assert pii.add_spans(["|" * 20 + "0" + "|" * 9 + "0"], [[]], Marks(4)) == [[]]  # ends within the first window


def test_toxicity_is_learnt_and_folded(spark, odd):
    texts = [(i, f"{_prose(i, 30)} {'grobnik' if i % 5 == 0 else ''} {_prose(i + 900, 20)}") for i in range(1000, 1400)]
    labelled = _documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    lexicon = toxicity.learn(labelled)
    assert min(lexicon.score(t) for t in ("a grobnik here", "a GR0BNIK here", "grоbnik " + _prose(3, 400), "you 1d1ot")) >= 0.7
    assert max(lexicon.score(t) for t in (None, "", _prose(5000, 300), "put it in the trash can")) < 0.7
    scores = toxicity.score_texts(_documents(spark, odd), lexicon).select("score").collect()
    assert len(scores) == len(odd) and all(0 <= r.score < 0.7 for r in scores)
    assert toxicity.learn(labelled.where("false")).weights == toxicity.Lexicon().weights


def test_rare_insults_are_learnt_among_many_common_words(spark):
    rng = random.Random(8)
    common = " ".join("".join(rng.choices("abdefghiklmnoprstuvz", k=9)) for _ in range(7000))
    texts = [(i, "grobnik" if i % 5 == 0 and i < 40 else "") for i in range(150)]
    labelled = _documents(spark, texts).withColumn("text", F.concat_ws(" ", "text", F.lit(common))).withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    assert " grobnik " in toxicity.learn(labelled).weights


def test_weak_terms_add_up_and_exceptions_take_linear_time(spark):
    # Made-up insults: "gromp" also occurs in clean texts, but toxic ones are full of it.
    rng = random.Random(4)
    texts = [(i, " ".join([_prose(i, 30), *[f"gromp{rng.choice('abcdefgh')}x{rng.randrange(99)}" for _ in range(6 if i % 5 == 0 else i % 3 == 0)]])) for i in range(400)]
    labelled = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in texts], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(labelled)
    assert lexicon.score(f"{_prose(999, 30)} grompax grompby gromp1 grompdx1 grompe") > 0.7 > lexicon.score(f"{_prose(998, 30)} grompax1")
    lexicon = toxicity.Lexicon()
    assert lexicon.density("a stupid mistake " * 50_000) == 0 < lexicon.density("stupid mistake, stupid " * 50_000)


def test_languages_are_told_apart(spark, odd):
    # Two made-up languages with different syllables.
    speak = lambda seed, parts: " ".join("".join(random.Random(f"{seed}-{i}").choices(parts, k=3)) for i in range(25))
    parts = {"aa": ["ban", "do", "mi"], "bb": ["sch", "uz", "ek"]}
    texts = [(i, speak(i, parts["aa" if i % 2 else "bb"])) for i in range(60)]
    model = language.train(_documents(spark, texts, lang={i: "aa" if i % 2 else "bb" for i, _ in texts}))
    assert model.predict(speak(99, parts["aa"]))[0] == "aa" and model.predict("schekuz")[0] == "bb"
    rows = language.identify(_documents(spark, odd).drop("score"), model).collect()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1 for r in rows)
    assert language.train(_documents(spark, [])).predict("text") == ("und", 0.0)


def test_small_languages_keep_their_words(spark):
    texts = [(i, _prose(i, 400)) for i in range(30)] + [(30, "vasara ziema rudens")]
    model = language.train(_documents(spark, texts, lang={i: "aa" if i < 30 else "bb" for i, _ in texts}))
    assert model.predict("rudens vasara")[0] == "bb"


def test_words_that_occur_once_are_learnt(spark):
    texts = [(i, _prose(i, 400)) for i in range(40)] + [(40, _prose(40, 400) + " qqxzzq"), (41, _prose(41, 401))]
    model = language.train(_documents(spark, texts, lang={i: "bb" if i % 2 else "aa" for i, _ in texts}))
    assert model.predict("qqxzzq")[0] == "aa"


def test_mix_meets_its_targets(spark, odd):
    source = {i: [None, "a", "b", "é"][i % 4] for i in range(15)}
    rows = mixing.mix_sources(_documents(spark, odd, source=source)).collect()
    sizes = Counter()
    for i, t in odd:
        sizes[source.get(i)] += len(WORDS.findall(t or ""))
    names = sorted((s for s in sizes if s is not None)) + [None]
    open_, left, targets = dict(zip(names, (3, 1, 2, 3))), 1.5 * sum(sizes.values()), {}
    while full := [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * sizes[s]]:
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert len(rows) == len(odd) and all(0 <= r.taken <= 2 * r.size and abs(r.target - targets[r.source]) < 1e-6 for r in rows)
    for s, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == s) - target) <= 1
    assert mixing.mix_sources(_documents(spark, [])).count() == 0


def test_fingerprints_compare_and_locate_edits(spark, odd):
    text = "\n\n".join("\n".join(f"{_prose(10 * s + p, 8)}, {_prose(10 * s + p + 500, 8)}." for p in range(3)) for s in range(3))
    paragraphs = text.split("\n")
    edited = text.replace(paragraphs[5], "Other words.")
    one, other = map(merkle.fingerprint_text, (text, edited))
    assert merkle.changed_paragraphs(one, other) == [(1, 1)] and 0.8 < merkle.likeness_of(one, other) < 1
    assert merkle.likeness_of(one, one) == 1 and merkle.likeness_of(one, merkle.fingerprint_text(_prose(77, 90))) == 0
    prints = _documents(spark, odd).select("text", merkle.fingerprint(F.col("text")).alias("f"))
    assert all(r.f == merkle.fingerprint_text(r.text) for r in prints.collect())
    assert len({merkle.fingerprint_text(t) for _, t in odd}) == len({t or "" for _, t in odd})


def test_fingerprints_of_a_single_clause_locate_edits():
    for text in (_prose(1, 60), "".join(chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(400))):
        middle = len(text) // 2
        edited = text[:middle] + "changed" + text[middle + 3 :]
        assert 0.5 < merkle.likeness_of(*map(merkle.fingerprint_text, (text, edited))) < 1


def test_inserted_and_deleted_paragraphs_are_located():
    lines = [_prose(i, 12) + "." for i in range(21)]
    one, other = (merkle.fingerprint_text("\n".join(x)) for x in (lines, ["A new line.", *lines[:9], *lines[10:]]))
    assert merkle.changed_paragraphs(one, other) == [(0, 0)] and merkle.changed_paragraphs(other, one) == [(0, 9)]


def test_likeness_is_near_the_share_of_characters_kept():
    for seed, kept, new in ((1, 6, 3), (2, 40, 20), (3, 900, 450), (4, 9000, 4500)):
        text, added = _prose(seed, kept), " ".join(f"{w}, " for w in _prose(seed + 50, new).split())  # the new part has more clauses
        share = 2 * len(text) / (2 * len(text) + len(added) + len(text) // 2)
        found = merkle.likeness_of(*map(merkle.fingerprint_text, (text + _prose(seed + 90, kept)[: len(text) // 2], text + added)))
        assert abs(found - share) < (0.25 if kept < 10 else 0.1)


def test_pipeline_keeps_rows_without_an_id_and_drops_rows_loaded_twice(spark, data_root):
    import corpus_pipeline

    texts = [(None, _prose(1, 50)), (1, _prose(2, 50)), (1, _prose(2, 50)), (2, _prose(3, 50))]
    docs = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, texts), data_root)
    assert sorted(r.text for r in docs.collect()) == sorted({t for _, t in texts})
    mixed = corpus_pipeline.mix_sources(spark, docs, data_root)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {None, 1, 2}


def test_pipeline_runs_on_a_data_folder(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r.doc_id for r in rows}) <= docs.count() and all(len(r.ids) == 4 * r.n_tokens for r in rows)

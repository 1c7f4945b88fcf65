"""Chat logs and vectors: made-up rows, with repeated, null and damaged ones."""

import numpy as np
import pytest

from floorledger.llm import chat, neighbours


def test_events_fold_into_messages(spark):
    # A made-up chat log.
    rows = [
        (1, 0, 0, "user", None, "Hi </s> \\ <|end|> [INST]"),
        (1, 1, 0, "assistant", "message", "Hel"), (1, 1, 1, "assistant", "delta", "lo"), (1, 1, 2, "assistant", "regenerate", ""), (1, 1, 3, "assistant", "delta", "Good day"),
        (1, 2, 1, "user", "edit", "Thanks"), (1, 2, 0, "user", "message", "Thx"),
        (2, None, 0, None, None, None), (2, 0, 0, "assistant", "delta", "é"), (None, 0, 0, "user", None, "lost"),
    ]
    events = spark.createDataFrame(rows, "conv_id long, turn long, seq int, role string, kind string, text string").repartition(5)
    found = sorted(chat.format_conversations(events).collect(), key=lambda r: (r.conv_id or 0, r.message))
    turns = [(r.conv_id, *chat.parse(r.formatted)[0]) for r in found]
    assert turns == [(None, "user", "lost"), (1, "user", rows[0][5]), (1, "assistant", "Good day"), (1, "user", "Thanks"), (2, "", ""), (2, "assistant", "é")]
    assert [chat.unescape(r.formatted[r.loss_start : r.loss_end]) for r in found] == ["", "", "Good day", "", "", "é"]
    assert all(mark not in chat.escape(rows[0][5]) for mark in ("</s>", "<|", "[INST]"))
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(events).collect()}
    assert digests == {None: (1, 0), 1: (3, 8), 2: (2, 1)}
    assert chat.conversation_digests(events.where("false")).count() == 0


def _brute_force(x):
    """Number of links and component of each row."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.minimum(component, np.where(links, component, len(x)).min(axis=1))
    return {i: (int(links[i].sum()), int(component[i])) for i in range(len(x))}


def _linked(spark, x, **settings):
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    return {r.vec_id: (r.n_links, r.component_id) for r in neighbours.link_vectors(vectors, **settings).collect()}


def test_links_between_groups_larger_than_a_list(spark):
    rng = np.random.default_rng(5)
    centers = np.zeros((2, 16))
    centers[:, 0], centers[1, 1] = (1, 0.92), np.sqrt(1 - 0.92**2)
    x = np.repeat(centers, 20, axis=0) + 0.005 * rng.normal(size=(40, 16))
    expected = _brute_force(x)
    assert {component for _, component in expected.values()} == {0} and _linked(spark, x) == expected


def test_too_short_a_search_for_links_is_an_error(spark):
    with pytest.raises(RuntimeError, match="1 rounds"):
        _linked(spark, np.random.default_rng(6).normal(size=(600, 16)), trees=1, max_rounds=1)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    family = base[0] + 0.15 * rng.normal(size=(40, 16))  # more links than a neighbour list holds
    x = np.concatenate([base, family, base[1:9] * 3, base[9:20] + 0.1 * rng.normal(size=(11, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.minimum(component, np.where(links, component, len(x)).min(axis=1))
    damaged = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] + [1.0] * 15), (1004, [float("nan")] * 16), (1005, [float("inf")] * 16), (1006, [1.0, 2.0])]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in damaged]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.link_vectors(vectors).collect()}
    assert found == {i: (int(links[i].sum()), int(component[i])) for i in range(len(x))} | {i: (0, i) for i, _ in damaged}
    assert neighbours.link_vectors(vectors.where("false")).count() == 0

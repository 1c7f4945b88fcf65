"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are read as symbols of a small alphabet. Tag 0 means outside any span; tag ``k``
marks characters of kind ``k``. All windows of a batch have the same length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

_ALPHABET = string.ascii_lowercase + " \n@.-+()[]_%:/=,\""
#: Symbols beyond the alphabet: padding, digit, other letter, anything else.
PAD, DIGIT, LETTER, OTHER = (len(_ALPHABET) + i for i in range(4))
SYMBOLS = len(_ALPHABET) + 4
_ASCII = np.full(128, OTHER, np.uint8)
for _i, _char in enumerate(_ALPHABET):
    _ASCII[ord(_char)] = _ASCII[ord(_char.upper())] = _i
_ASCII[ord("0") : ord("9") + 1] = DIGIT


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], np.where(codes < 0x2000, LETTER, OTHER)).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Trained weights, and what is needed to apply them."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 0):
        rng, self.tags, self.hidden = np.random.default_rng(seed), kinds + 1, hidden
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        self.weights = {"out": draw(2 * hidden, self.tags), "bias": np.zeros(self.tags, np.float32), "next": np.zeros((self.tags, self.tags), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(SYMBOLS, 4 * hidden), f"{way}_own": draw(hidden, 4 * hidden)}
            self.weights[f"{way}_in"][:, hidden : 2 * hidden] += 1  # forget gates start open

    def _read(self, way: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of one direction; x holds a symbol for each step and window."""
        given, own, h = self.weights[f"{way}_in"][x], self.weights[f"{way}_own"], self.hidden
        state = memory = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((len(x), x.shape[1], h), np.float32)
        for t in range(len(x)):
            gates = given[t] + state @ own
            opened, new = _sigmoid(gates[:, : 3 * h]), np.tanh(gates[:, 3 * h :])
            before, memory = memory, opened[:, h : 2 * h] * memory + opened[:, :h] * new
            shown = np.tanh(memory)
            if trace is not None:
                trace.append((state, before, opened, new, shown))
            state = out[t] = opened[:, 2 * h :] * shown
        return out

    def _unread(self, way: str, x: np.ndarray, trace: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, given those of its states."""
        own, h = self.weights[f"{way}_own"], self.hidden
        of_own, of_gates = np.zeros_like(own), np.empty((*x.shape, 4 * h), np.float32)
        of_state = of_memory = np.zeros((x.shape[1], h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            state, before, opened, new, shown = trace[t]
            let, keep, show = opened[:, :h], opened[:, h : 2 * h], opened[:, 2 * h :]
            of_state = of_state + wanted[t]
            of_memory = of_memory + of_state * show * (1 - shown**2)
            slopes = opened * (1 - opened)
            gates = of_gates[t]
            gates[:, :h] = of_memory * new * slopes[:, :h]
            gates[:, h : 2 * h] = of_memory * before * slopes[:, h : 2 * h]
            gates[:, 2 * h : 3 * h] = of_state * shown * slopes[:, 2 * h :]
            gates[:, 3 * h :] = of_memory * let * (1 - new**2)
            of_own += state.T @ gates
            of_state, of_memory = gates @ own.T, of_memory * keep
        one_hot = np.zeros((x.size, SYMBOLS), np.float32)
        one_hot[np.arange(x.size), x.ravel()] = 1
        return {f"{way}_own": of_own, f"{way}_in": one_hot.T @ of_gates.reshape(-1, 4 * h)}

    def _scores(self, x: np.ndarray, traces: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([self._read("ahead", x, traces[0]), self._read("back", x[::-1], traces[1])[::-1]], axis=2)
        return both, both @ self.weights["out"] + self.weights["bias"]

    def _gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log-likelihood, per window."""
        traces: tuple[list, list] = ([], [])
        both, scores = self._scores(x, traces)
        moves, steps = self.weights["next"], len(x)
        total = lambda a, axis: (top := a.max(axis=axis)) + np.log(np.exp(a - np.expand_dims(top, axis)).sum(axis=axis))
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += total(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = total(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = total(ahead[-1], 1)
        of_scores = np.exp(ahead + back - whole[:, None])
        of_scores -= np.eye(self.tags, dtype=np.float32)[tags]
        pairs = np.exp(ahead[:-1][..., None] + moves + (scores + back)[1:][:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        of_both = of_scores @ self.weights["out"].T
        h = self.hidden
        grads = {"next": pairs, "bias": of_scores.sum(axis=(0, 1)), "out": both.reshape(-1, 2 * h).T @ of_scores.reshape(-1, self.tags)}
        grads |= self._unread("ahead", x, traces[0], of_both[..., :h])
        grads |= self._unread("back", x[::-1], traces[1], of_both[::-1][..., h:])
        return {k: g / x.shape[1] for k, g in grads.items()}

    def train(self, x: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 192, rate: float = 0.04, seed: int = 0) -> Tagger:
        """Fit to windows (one per row) with Adam; the rate falls to zero in equal steps."""
        rng, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(x) // batch)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                picked, step = order[at : at + batch], step + 1
                for k, g in self._gradients(x[picked].T, tags[picked].T).items():
                    g = np.clip(g, -1, 1)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scaled = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] -= np.float32(rate * (1 - step / (steps + 1))) * scaled.astype(np.float32)
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at each step of each window (one per row)."""
        return self._scores(x.T)[1].transpose(1, 0, 2)

    def decode(self, scores: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Best tags of texts laid end to end, given each character's scores; ``breaks`` marks the gaps between texts.

        Where outside leads by more than moves between tags can make up for, it is certain. The runs
        between such places don't depend on each other and are decoded side by side.
        """
        moves = self.weights["next"]
        certain = breaks | (scores[:, 0] - scores[:, 1:].max(axis=1) > 2 * np.ptp(moves))
        edges = np.flatnonzero(np.diff(~certain, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        tags, came = np.zeros(len(scores), np.int8), np.zeros(scores.shape, np.int8)
        outside = lambda at: np.where(((at < 0) | (at >= len(scores)) | breaks[np.clip(at, 0, len(scores) - 1)])[:, None], 0, 1)
        best = scores[starts] + outside(starts - 1) * moves[0]
        sizes = ends - starts
        live = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # runs longer than each step
        for t, n in enumerate(live[1:], 1):
            options = best[:n, :, None] + moves
            came[starts[:n] + t] = options.argmax(axis=1)
            best[:n] = options.max(axis=1) + scores[starts[:n] + t]
        last = (best + outside(ends) * moves[:, 0]).argmax(axis=1)
        for t in range(len(live) - 1, -1, -1):
            at = starts[: live[t]] + t
            tags[at] = last[: live[t]]
            last[: live[t]] = came[at, last[: live[t]]]
        return tags


def spans_of(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of one tag other than 0: tag, start, end."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for start, end in zip(edges[:-1], edges[1:]):
        if tags[start]:
            yield int(tags[start]), int(start), int(end)

"""Secrets in texts: passwords and tokens that are assigned, access keys, hexadecimal keys and others.

All rules are compiled into one automaton (``automaton``), which reads each text once, byte by byte,
however many rules there are. A match whose value is too short is dropped and not searched again.
Different kinds may overlap, as in a token that is assigned to a name.

Positions count code points; ends are exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.automaton import Automaton
from floorledger.llm.tables import read

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; the last group of its pattern must match at least so many characters."""

    kind: str
    pattern: str
    least: int = 1


def any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key")))

COMMON = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA([A-Z0-9]+)", 12),
    Rule("hex", r"([0-9a-f]{8,})", 32),
)

#: Forms of keys that services give out.
ISSUED = (
    Rule("github", r"gh[oprsu]_([A-Za-z0-9]+)", 36),
    Rule("slack", r"xox[abeoprs]-([A-Za-z0-9-]+)", 10),
    Rule("google", r"AIza([A-Za-z0-9_-]+)", 35),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ([A-Za-z0-9_.-]+)", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*(PRIVATE KEY)-----"),
)

RULES = COMMON + ISSUED


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.automaton = Automaton([r.pattern for r in rules])
        self._values = [re.compile(r.pattern) for r in rules]

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end of the secrets of each text, by start, then in the order of the rules."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        for i, rule, start, end in self.automaton.matches(data):
            value = self._values[rule].fullmatch(data[i][start:end].decode("ascii"))
            if value.end(value.re.groups) - value.start(value.re.groups) >= self.rules[rule].least:
                found[i].append((start, rule, end))
        out = []
        for text, raw, spans in zip(texts, data, found):
            shift, at, named = 0, 0, []
            for start, rule, end in sorted(spans):
                if len(text) < len(raw):  # bytes after the first of a character don't count
                    shift += sum((b & 0xC0) == 0x80 for b in raw[at:start])
                    at = start
                named.append((self.rules[rule].kind, start - shift, end - shift))
            out.append(named)
        return out


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of each text as an array of kind, start and end."""
    scanner = Scanner(rules)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = scanner.spans([t or "" for t in texts.to_pylist()])
        flat = [s for spans in found for s in spans]
        fields = [pa.array([s[0] for s in flat], pa.string()), *(pa.array([s[k] for s in flat], pa.int32()) for k in (1, 2))]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))

    return find(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the common kinds, and all spans as text."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), find_secrets(F.col("text")).alias("spans"))
    common = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in COMMON]))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(r.kind) for r in RULES]
    return docs.select("doc_id", *counts[: len(COMMON)], F.sha2(listed(common), 256).alias("base_sha256"), listed("spans").alias("spans"), *counts[len(COMMON) :])

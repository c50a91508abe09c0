"""Find secrets by reading source and configuration text as assignments."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Kinds of secrets with fixed forms: pattern, group that is measured, least length of that group.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: A span's kinds in order; the last is a literal whose target names mark it as secret.
KINDS = (*FORMS, "literal")

#: Parts of target names that hold secrets, with their weight.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 1.0, "auth": 0.7, "private": 0.6, "access": 0.4, "key": 0.5, "salt": 0.5, "cert": 0.4, "dsn": 0.6,
}

#: What a string without digits counts, compared with one that has some.
SPELLED = 0.65

STRING = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
#: A type as annotations write it: a name, perhaps with parameters in brackets.
TYPE = r"(?:&(?:'\w++[ \t]++)?)?[A-Za-z_][\w.]*+(?:\[(?:[^\[\]=\n]++|\[[^\[\]=\n]*+\])*+\]|<(?:[^<>=\n]++|<[^<>=\n]*+>)*+>)?+\??+"
#: Letters before a string that say how to read it, as in b"..." or rf"...".
PREFIX = r"""(?:(?:u8|[A-Za-z]{1,2}|[@$]{1,2})(?=["']))?+"""
#: A name, perhaps its type, an assignment sign, and a value: strings joined by +, or a bare word that
#: isn't called or indexed.
ASSIGNMENT = re.compile(
    rf"""(?<![\w.\-])(?P<name>[A-Za-z_][\w.\-]*+)["'\]]*+[ \t]*+(?::[ \t]*+(?P<type>{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+)[ \t]*+(?==(?![=>])))?+"""
    rf"""(?::=|=>|=(?!=)|:(?!:))[ \t]*+{PREFIX}(?P<value>{STRING}(?:[ \t]*+\+[ \t]*+{PREFIX}{STRING})*+|[^\s"',;()\[\]{{}}]++(?![(\[]))"""
)
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def scan_secrets(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Every secret span of every text: doc_id and spans, an array of (kind, begin, end), end exclusive.

    Spans are in code points, ordered by begin and then by kind as listed in KINDS. A null or empty text
    has none. `literal` spans come from `sensitive_literals`, with scores of `least_score` or more.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "begin": a, "end": b} for a, k, b in secret_spans(text, least_score)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, spans array<struct<kind:string,begin:long,end:long>>")


def secret_spans(text: str, least_score: float) -> list[tuple[int, int, int]]:
    """(begin, number of the kind, end) of each secret, in order."""
    spans = [
        (match.start(), number, match.end())
        for number, (form, group, least) in enumerate(FORMS.values())
        for match in form.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    if "=" in text or ":" in text:
        spans += [(a, len(FORMS), b) for a, b, score in sensitive_literals(text) if score >= least_score]
    return sorted(spans)


def sensitive_literals(text: str) -> list[tuple[int, int, float]]:
    """(begin, end, score) of each literal that an assignment gives to a name.

    A bare word that is a name assigned earlier stands for that name's literal, so a literal is scored by
    every name it reaches, and by its type, since some types are made for secrets. The score is the weight
    of the most telling part of those names times how random the literal looks; bare words without digits,
    numbers and short values score low.
    """
    constants: dict[str, tuple[int, int]] = {}
    names: dict[tuple[int, int], set[str]] = {}
    for match in ASSIGNMENT.finditer(text):
        name, value, span = match["name"], match["value"], match.span("value")
        span = constants.get(value, span) if value[0] not in "\"'" else span
        constants[name] = span
        names.setdefault(span, set()).update({name, match["type"] or name})
    out = []
    for (begin, end), reached in names.items():
        weight = max(SENSITIVE.get(part.lower(), 0.0) for name in reached for part in (*PART.findall(name), name.replace("_", "")))
        if weight:
            out.append((begin, end, weight * randomness(text[begin:end])))
    return out


def randomness(literal: str) -> float:
    """0 to 1: entropy per character against a random key's, for values of 8 characters or more.

    Without digits, only strings count, and for less: a name has to be strongly sensitive to make up for it.
    Sentences that speak of a secret, such as prompts for a password, count as 0.
    """
    value = "".join(re.findall(r"[^\s\"'+]+", literal))
    if len(value) < 8 or value.isdigit():
        return 0.0
    spelled = not any(c.isdigit() for c in value)
    if spelled and (literal[0] not in "\"'" or " " in literal and any(part.lower() in SENSITIVE for part in PART.findall(literal))):
        return 0.0
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return (SPELLED if spelled else 1.0) * min(1.0, entropy / min(3.5, math.log2(len(value)) * 0.9))

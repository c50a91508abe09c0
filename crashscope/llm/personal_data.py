"""Find personal data by weak supervision, with DataFrame functions only.

Patterns propose spans; names are also proposed by the gazetteer and by phrases that introduce a person.
Three labelers vote on each span: its form, a gazetteer of known beginnings, endings and names, and the
words before it. Expectation-maximisation over the counts of vote combinations
estimates how reliable each labeler is and how likely each combination marks personal data. A logistic
regression learns from these estimates and decides on the spans that no strict form settles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from crashscope.llm.shared import stored


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


@dataclass(frozen=True)
class Kind:
    """How one kind of span is proposed (`pattern`) and judged (`form`, `known`: patterns or conditions)."""

    pattern: str
    form: Callable[[Column], Column]
    known: str
    context: str


TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora)(?!\p{L})"
GIVEN = r"(?:James|Mary|John|Anna|Peter|Paul|Maria|Michael|Thomas|Laura|Sofia|Carlos|Juan|Pierre|Marie|Hans|Julia|David|Sarah|Daniel)(?!\p{L})"
NAME = r"\p{Lu}[\p{L}'-]++"
#: Up to two names after the first, with an initial or particles before them.
MORE_NAMES = rf"(?:\x20(?:\p{{Lu}}\.\x20)?(?:(?:van|von|de|del|della|der|den|la|di|da)\x20){{0,2}}{NAME}){{0,2}}"
#: What stands right before a person's name.
INTRODUCES = r"(?<=(?<!\p{L})(?i:name(?: is|:)?|named|called|dear|born|patient|client|lieber?|ch[eè]re?|estimad[oa]|heiße|llamo|appelle):?\x20)"

#: Kinds whose valid form alone settles that a span is personal data.
BASE = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True),
        r"\.(com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at)$", r"mail|contact|write to|schreib|correo|courriel",
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"),
        r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5][0-9])", r"\bip\b|address|host|client|login|adresse|direcci",
    ),
    "card": Kind(
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda v: n_digits(v).between(12, 19) & passes_luhn(F.regexp_replace(v, "[^0-9]+", "")),
        r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)", r"card|visa|credit|debit|karte|carte|tarjeta",
    ),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: n_digits(v).between(9, 15), r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])", r"phone|tel|call|mobile|fax|anruf|appel|llam"),
}
#: Kinds that the classifier decides.
OPEN = {
    "number": Kind(
        r"(?<![\w.+-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,6}(?![\w-])", lambda v: v.rlike(r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4})$"),
        r"^\(?(?:20[1-9]|21[2-9]|30[1-9]|31[0-9]|40[1-9]|41[0-9]|50[1-9]|51[0-9]|60[1-9]|61[0-9]|70[1-9]|71[2-9]|80[1-9]|81[0-9])", r"phone|tel|call|mobile|ssn|social security|passport|account|konto|compte|cuenta",
    ),
    "person": Kind(
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_])(?:{TITLE}\.?\x20{NAME}|{GIVEN}(?:-{NAME})?|{INTRODUCES}{NAME}){MORE_NAMES}", lambda v: v.rlike(rf"^{TITLE}|\x20{NAME}$"),
        rf"(?<!\p{{L}}){GIVEN}", r"name|call|dear|born|patient|client|liebe|ch[eè]r|estimad|heiße|llamo|appelle",
    ),
}
BASE_KINDS, KINDS = tuple(BASE), (*BASE, *OPEN)
#: Words before a span that speak against personal data.
AGAINST = r"isbn|version|order|invoice|page|serial|\$|€|£"
#: Votes that each labeler is credited with beforehand: wrong, none and right.
BELIEF = {-1: 1.0, 0: 4.0, 1: 8.0}
SPAN = "struct<begin:bigint,kind:int,end:bigint,form:int,known:int,context:int>"


def find_personal_data(documents: DataFrame, least_score: float = 0.9) -> DataFrame:
    """Every span of personal data in every text: doc_id and spans, an array of (kind, begin, end).

    Spans are in code points, end exclusive, by begin and then by kind as listed in KINDS. All valid
    spans of the base kinds are returned; other kinds are added where the classifier gives `least_score`
    or more and no base span overlaps. A null or empty text has no spans.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _search(ids, ["doc_id"], least_score).select("doc_id", F.col("found_spans").alias("spans"))


def _search(documents: DataFrame, kept: list[str], least_score: float = 0.9) -> DataFrame:
    """The columns `kept` of every row, and found_spans: the spans of its text."""
    text = F.coalesce("text", F.lit(""))
    proposed = F.concat(*[_proposed(text, number, kind) for number, kind in enumerate((*BASE.values(), *OPEN.values()))])
    voted = stored(documents.select(*kept, proposed.alias("proposed_spans")), "personal-votes")
    score = _span_classifier(voted.select(F.explode("proposed_spans").alias("s")).groupBy("s.kind", "s.form", "s.known", "s.context").agg(F.count("*").alias("n")))
    base = F.filter("proposed_spans", lambda s: (s["kind"] < len(BASE)) & (s["form"] > 0))
    free = lambda s: ~F.exists(base, lambda b: (b["begin"] < s["end"]) & (s["begin"] < b["end"]))
    added = F.filter("proposed_spans", lambda s: (s["kind"] >= len(BASE)) & (score(s) >= least_score) & free(s))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(base, added)), lambda s: F.struct(names[s["kind"]].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))
    return voted.select(*kept, spans.alias("found_spans"))


def redact(documents: DataFrame) -> DataFrame:
    """`documents` with every span of personal data replaced by its kind in angle brackets; n_chars follows, if there.

    Spans that overlap are replaced together, under the first one's kind. Null texts stay null. Rows keep
    their own spans, whatever their ids.
    """
    found = _search(documents.select(F.struct("*").alias("row"), "text"), ["row", "text"])
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def replace(state: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["begin"] - state["at"]).cast("int"))
        next_one = F.struct(F.concat(state["done"], kept, F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at"))
        inside = F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))
        return F.when(s["begin"] >= state["at"], next_one).otherwise(inside)

    clean = F.aggregate("found_spans", start, replace, lambda s: F.concat(s["done"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.size("found_spans") > 0, clean).otherwise(F.col("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    types = {field.name: field.dataType for field in documents.schema}
    return found.select("row", text.alias("text")).select(*[new[c].cast(types[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in documents.columns])


def _proposed(text: Column, number: int, kind: Kind) -> Column:
    """The spans that a kind's pattern matches, with the labelers' votes: 1 for, -1 against, 0 none."""
    values, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(gaps) - 1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def place(state: Column, pair: Column) -> Column:
        value, before = pair["value"], F.lower(F.right(pair["gap"], F.lit(40)))
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(value)
        context = F.when(before.rlike(kind.context), 1).when(before.rlike(AGAINST), -1).otherwise(0)
        form, known = F.when(kind.form(value), 1).otherwise(-1), F.when(value.rlike(kind.known), 1).otherwise(0)
        span = F.struct(begin.alias("begin"), F.lit(number).alias("kind"), end.alias("end"), form.alias("form"), known.alias("known"), context.alias("context"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["out"], F.array(span.cast(SPAN))).alias("out"))

    return F.when(text.rlike(kind.pattern), F.aggregate(pairs, start, place, lambda s: s["out"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def _span_classifier(votes: DataFrame) -> Callable[[Column], Column]:
    """Fits the final classifier to counted vote combinations; returns the score of a span as a column.

    There are at most 27 combinations a kind, whatever the number of spans.
    """
    rows = [(row["kind"], (row["form"], row["known"], row["context"]), row["n"]) for row in votes.collect()]
    if not rows:
        return lambda s: F.lit(0.0)
    likely = estimate_truth([(pattern, n) for _, pattern, n in rows])
    code = lambda s: (s["form"] + 1) * 9 + (s["known"] + 1) * 3 + s["context"] + 1
    posterior = F.create_map(*[F.lit(x) for (a, b, c), p in likely.items() for x in ((a + 1) * 9 + (b + 1) * 3 + c + 1, p)])
    here = {name: F.col(name) for name in ("form", "known", "context")}
    soft = votes.withColumn("p", posterior[code(here)])
    both = soft.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    both = both.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")))
    features = ["form", "known", "context"]
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(VectorAssembler(inputCols=features, outputCol="features").transform(both))
    weights, intercept = model.coefficients.toArray().tolist(), float(model.intercept)
    return lambda s: 1 / (1 + F.exp(-sum((F.lit(w) * s[name] for name, w in zip(features, weights)), F.lit(intercept))))


def estimate_truth(counted: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that each vote combination marks a true span, by expectation-maximisation.

    Labelers err independently; each has its own chances of voting 1, 0 or -1 on true and on false spans.
    Votes are taken to be right more often than wrong until enough spans show otherwise (`BELIEF`), so that
    a handful of spans can be judged too.
    """
    truth = {pattern: 1 / (1 + math.exp(-2 * sum(pattern))) for pattern, _ in counted}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        votes = [[{vote: BELIEF[vote * sign] for vote in (-1, 0, 1)} for _ in counted[0][0]] for sign in (-1, 1)]
        for pattern, n in counted:
            for side, p in enumerate((1 - truth[pattern], truth[pattern])):
                mass[side] += n * p
                for labeler, vote in enumerate(pattern):
                    votes[side][labeler][vote] += n * p
        for pattern in truth:
            log = [math.log(mass[side]) + sum(math.log(votes[side][k][v] / (mass[side] - 1 + sum(BELIEF.values()))) for k, v in enumerate(pattern)) for side in (0, 1)]
            truth[pattern] = 1 / (1 + math.exp(max(-700.0, min(700.0, log[0] - log[1]))))
    return truth

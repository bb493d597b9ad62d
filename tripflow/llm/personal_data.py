"""Find and redact personal data.

Strict rules give the base spans: e-mail addresses, IPv4 addresses, payment
card numbers and phone numbers.  Generators with high recall then propose
further, overlapping spans in looser formats; boosted trees judge each
proposal by its format and context, and a threshold calibrated for each kind
selects the ones to add.

The trees learn on all documents, with every base span rewritten in a looser
format, its context kept: a proposal that meets a rewritten span is a positive,
and any other number or address is a negative.  Proposals have few distinct
formats, so equal ones are counted and train as one weighted example.  Fitted
trees become column expressions, so finding spans needs neither a shuffle nor a
row key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, texts

KINDS = ["email", "ip", "card", "phone"]

# Strict formats.  Each starts only where a longest match can start, so runs
# of digits or letters are read once; the repetitions never back up.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9](?:[\x20().-]*+[0-9]){9,14}(?![\x20().-]*+[0-9])"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Looser formats that the trees judge.
NUMBER_LIKE = r"(?<![0-9A-Za-z.+])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])"
ADDRESS_LIKE = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++"
PROPOSALS = [(["email"], ADDRESS_LIKE), (["ip", "card", "phone"], NUMBER_LIKE)]

CONTEXT = 24
PRECISION = 0.98
_SPAN = "array<struct<kind:int,start:int,stop:int,found:string>>"


def located(text: Column, kind: int, pattern: str) -> Column:
    """Matches of ``pattern`` with their places, in characters, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), piece["found"].alias("found"))
        spans = F.when(piece["found"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span)))
        return F.struct(stop.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def luhn(found: Column) -> Column:
    """Whether the digits pass the check-digit test of payment cards."""
    # A leading zero changes no sum, and gives text without digits one.
    digits = F.concat(F.reverse(F.regexp_replace(found, "[^0-9]", "")), F.lit("0"))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, F.lit(2)).otherwise(F.lit(1))
        return total + digit - F.when(digit > 9, F.lit(9)).otherwise(F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the strict rules, by start and then kind."""
    ip = F.filter(located(text, 1, IP), lambda s: F.regexp_like(s["found"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
    card = F.filter(located(text, 2, CARD), lambda s: luhn(s["found"]))
    return ordered(F.concat(located(text, 0, EMAIL), ip, card, located(text, 3, PHONE)))


def ordered(spans: Column) -> Column:
    by_place = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["found"].alias("found")))
    return F.transform(F.sort_array(by_place), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["found"].alias("found")))


def features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a proposed span."""
    found = span["found"]
    before = F.lower(F.substr(text, F.greatest(span["start"] - (CONTEXT - 1), F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, "")).cast("double")
    flag = lambda condition: condition.cast("double")
    return {
        "kind": span["kind"].cast("double"),
        "digits": count("[^0-9]"),
        "separators": count("[0-9A-Za-z]"),
        "letters": count("[^A-Za-z]"),
        "plus": flag(found.startswith("+")),
        "dots": count(r"[^.]"),
        "at": flag(found.contains("@")),
        "check_digit": flag(luhn(found)),
        "bytes": flag(F.regexp_like(found, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        "cue": flag(F.regexp_like(before, F.lit(r"(?:phone|call|tel|mobile|fax|card|visa|credit|mail|contact|address|ip)\W{0,3}\w*\W{0,3}$"))),
        "numbered": flag(F.regexp_like(before, F.lit(r"(?:no|nr|id|version|isbn|order|invoice|#)\W{0,3}$"))),
    }


def loosened(text: Column, base: Column) -> Column:
    """``text`` with its base spans in looser formats, and where those are.

    Numbers lose the + and sometimes the country code, and most change their
    separators; addresses have the @ spaced or written out.  A span's own text
    chooses its format.  IPv4 addresses stay.
    """

    def rewritten(span: Column) -> Column:
        found = span["found"]
        choice = lambda *formats: F.element_at(F.array(*[F.lit(x) if isinstance(x, str) else x for x in formats]), (F.pmod(F.xxhash64(found), F.lit(len(formats))) + 1).cast("int"))
        bare = choice(*[F.regexp_replace(found, pattern, "") for pattern in (r"^\+", r"^\+", r"^\+", r"^\+[0-9]{1,3}[\x20.-]+", r"^\+")])
        number = choice(bare, *[F.regexp_replace(bare, "[^0-9]+", mark) for mark in ("-", ".", " ")])
        written_out = F.regexp_replace(F.regexp_replace(found, r"\.(?=[^@]*$)", " (dot) "), "@", " (at) ")
        address = choice(written_out, *[F.regexp_replace(found, "@", at) for at in (" (at) ", "[at]", " @ ")])
        return F.when(span["kind"] == 0, address).when(span["kind"] == 1, found).otherwise(number)

    def step(seen: Column, span: Column) -> Column:
        out = F.concat(seen["out"], F.substr(text, seen["at"] + 1, span["start"] - seen["at"]))
        new = rewritten(span)
        place = F.struct(span["kind"].alias("kind"), F.length(out).alias("start"), (F.length(out) + F.length(new)).alias("stop"), new.alias("found"))
        moved = F.struct(span["stop"].alias("at"), F.concat(out, new).alias("out"), F.concat(seen["spans"], F.array(place)).alias("spans"))
        return F.when(span["start"] >= seen["at"], moved).otherwise(seen)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"), F.array().cast(_SPAN).alias("spans"))
    rest = lambda seen: F.struct(F.concat(seen["out"], F.substr(text, seen["at"] + 1)).alias("text"), seen["spans"].alias("spans"))
    return F.aggregate(base, start, step, rest)


def proposals(text: Column, base: Column) -> Column:
    """Spans of the looser formats with their features.

    ``known`` marks a proposal that meets a base span of its kind, ``taken``
    one that meets any base span.
    """

    def in_kinds(kinds: list[str]):
        place = lambda s: [s["start"].alias("start"), s["stop"].alias("stop"), s["found"].alias("found")]
        return lambda s: F.array(*[F.struct(F.lit(KINDS.index(kind)).alias("kind"), *place(s)) for kind in kinds])

    parts = [F.flatten(F.transform(located(text, 0, pattern), in_kinds(kinds))) for kinds, pattern in PROPOSALS]

    def described(span: Column) -> Column:
        meets = lambda b: (b["start"] < span["stop"]) & (b["stop"] > span["start"])
        return F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"), span["found"].alias("found"),
            F.exists(base, lambda b: meets(b) & (b["kind"] == span["kind"])).alias("known"),
            F.exists(base, meets).alias("taken"),
            F.struct(*[value.alias(name) for name, value in features(text, span).items()]).alias("features"),
        )

    return F.transform(F.concat(*parts), described)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over span features, and the least score to accept by kind."""

    trees: list
    thresholds: dict[int, float]

    def score(self, features: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, low, high = node
            return F.when(features[name] <= limit, value(low)).otherwise(value(high))

        margin = sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _tree(lines: list[str], names: list[str]):
    """One tree from the model's printed form: nested (name, limit, low, high), leaves as numbers."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, names)
    lines.pop(0)  # Else
    return names[int(feature)], float(limit), low, _tree(lines, names)


def fit(docs: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Fit trees and thresholds on the proposals of all documents.

    Half of the texts, chosen by hash, train the trees.  On the other half, each
    kind gets the lowest threshold from which ``precision`` of the accepted
    proposals meet a rewritten base span.  Without enough examples nothing is
    ever added.
    """
    none = SpanModel([], {})
    # Every looser format holds a digit or an "at".
    rows = texts(docs).where(F.regexp_like("text", F.lit("[0-9@]|[(\\[]at[)\\]]"))).withColumn("base", base_spans(F.col("text")))
    rows = rows.select((F.xxhash64("text") % 2 == 0).alias("trains"), loosened(F.col("text"), F.col("base")).alias("loose"))
    found = rows.select("trains", F.explode(proposals(F.col("loose.text"), F.col("loose.spans"))).alias("p"))
    found = found.select("trains", F.col("p.known").cast("double").alias("label"), "p.kind", "p.features")
    found = pinned(found.groupBy("trains", "label", "kind", "features").agg(F.count("*").alias("times")))
    names = found.schema["features"].dataType.names
    inputs = found.where("trains").select("label", F.col("times").cast("double").alias("weight"), *[F.col("features")[n].alias(n) for n in names])
    train = VectorAssembler(inputCols=names, outputCol="inputs").transform(inputs)
    if len(train.select("label").distinct().take(2)) < 2:
        return none
    model = GBTClassifier(featuresCol="inputs", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1).fit(train.coalesce(4))
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        trees.append((weight, _tree(tree.toDebugString.splitlines()[1:], names)))
    fitted = SpanModel(trees, {})
    scored = found.where("not trains").select("kind", fitted.score(F.col("features")).alias("score"), "label", "times")
    # Scores take few values, so this is a short table.
    steps = scored.groupBy("kind", F.round("score", 3).alias("score")).agg(F.sum(F.col("label") * F.col("times")).alias("hits"), F.sum("times").alias("rows")).orderBy("kind", F.desc("score")).collect()
    thresholds: dict[int, float] = {}
    seen: dict[int, list[float]] = {}
    for step in steps:
        hits, rows_seen = seen.get(step["kind"], [0.0, 0.0])
        seen[step["kind"]] = [hits + step["hits"], rows_seen + step["rows"]]
        if hits + step["hits"] >= precision * (rows_seen + step["rows"]) and step["score"] > 0.5:
            thresholds[step["kind"]] = step["score"] - 0.0005
    return SpanModel(trees, thresholds)


def all_spans(text: Column, base: Column, model: SpanModel) -> Column:
    """``base`` and the spans that the model adds, by start and then kind.

    Added spans never meet a base span or each other; the better score wins.
    """
    if not model.thresholds:
        return base
    thresholds = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
    plain = lambda s: [s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["found"].alias("found")]
    untaken = F.filter(proposals(text, base), lambda s: ~s["taken"])
    scored = F.transform(untaken, lambda s: F.struct(model.score(s["features"]).alias("score"), *plain(s)))
    accepted = F.filter(scored, lambda s: s["score"] >= F.coalesce(F.element_at(thresholds, s["kind"]), F.lit(2.0)))

    def beats(a: Column, b: Column) -> Column:
        earlier = F.struct(a["start"], a["kind"]) < F.struct(b["start"], b["kind"])
        return (a["start"] < b["stop"]) & (a["stop"] > b["start"]) & ((a["score"] > b["score"]) | ((a["score"] == b["score"]) & earlier))

    alone = lambda spans: F.filter(spans, lambda b: ~F.exists(spans, lambda a: beats(a, b)))
    added = F.element_at(F.transform(F.array(accepted), alone), 1)
    return ordered(F.concat(base, F.transform(added, lambda s: F.struct(*plain(s)))))


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """One row per row: doc_id, text, base and spans.

    ``base`` has the spans of the strict rules and ``spans`` also those the
    model adds.  A null text counts as empty and has no spans.
    """
    rows = texts(docs).withColumn("base", base_spans(F.col("text")))
    return rows.withColumn("spans", all_spans(F.col("text"), F.col("base"), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, all columns kept; null texts stay null."""
    text = F.coalesce("text", F.lit(""))
    marked = docs.withColumn("_strict_spans", base_spans(text))
    marked = marked.withColumn("_all_spans", all_spans(text, F.col("_strict_spans"), model))
    return marked.withColumn("text", F.when(F.col("text").isNotNull(), redacted(text, F.col("_all_spans")))).drop("_strict_spans", "_all_spans")


def count_of(kind: str, spans: Column) -> Column:
    """How many of ``spans`` are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    Of overlapping spans the first names the kind, and all of them go.
    """
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def step(seen: Column, span: Column) -> Column:
        kept = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        fresh = span["start"] >= seen["at"]
        return F.struct(
            F.greatest(seen["at"], span["stop"]).alias("at"),
            F.when(fresh, F.concat(seen["out"], kept, F.element_at(names, span["kind"] + 1))).otherwise(seen["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))

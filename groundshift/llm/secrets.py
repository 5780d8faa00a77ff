"""Secrets in texts: fixed forms by pattern, and other random strings by character Markov models.

The fixed forms are ``assign`` (a password, token or key given a value), ``access`` (a cloud access key) and ``hex`` (a
long hexadecimal string). Other long tokens are found as ``random`` when a first-order character model of random
strings explains them clearly better than one of ordinary identifiers. Both models are trained from labelled samples.

A span is a kind, a start and an end, in code points, the end exclusive. Null texts are scanned as empty ones. Rows
with null or repeated ids are scanned row by row. Without samples of a label its model is uniform.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Pattern of each fixed form, the part of it that has to be long enough, and the least length.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{7,}"
#: Log-likelihood ratio, in nats for each character and in total, from which a token counts as random.
LEAST_RATIO, LEAST_TOTAL = 0.5, 15.0
_SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def _hits(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans of all matches of ``pattern`` that ``valid`` accepts. Lengths before and in the matches give the places."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<gap:int,hit:string>>")
    pairs = F.when(F.size(hits) > 0, F.zip_with(F.split(text, pattern, -1), hits, lambda a, b: F.struct(F.length(a).alias("gap"), b.alias("hit")))).otherwise(none)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        out = F.when(F.coalesce(valid(pair["hit"]), F.lit(False)), F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
    return F.aggregate(pairs, start, step, lambda state: state["out"])


def fixed_spans(text: Column, kind: str) -> Column:
    pattern, group, least = FORMS[kind]
    return _hits(text, pattern, kind, lambda hit: F.length(F.regexp_extract(hit, pattern, group)) >= least)


def train(samples: DataFrame) -> list[float]:
    """Log ratios of the two models, for each character (row) and the next one (column), end to end.

    ``samples`` has ``token`` and ``random`` (whether it is a random string).
    """
    size = len(ALPHABET) + 1
    tokens = samples.groupBy("random", "token").agg(F.count("*").alias("n"))  # most words occur many times
    codes = tokens.select("random", "n", code_points(F.col("token")).alias("codes")).where(F.size("codes") > 1)
    steps = codes.select("random", "n", F.explode(F.arrays_zip(F.slice("codes", F.lit(1), F.size("codes") - 1).alias("a"), F.slice("codes", F.lit(2), F.size("codes") - 1).alias("b"))).alias("s"))
    counts = {label: [[0.0] * size for _ in range(size)] for label in (True, False)}
    # At most two rows for each pair of characters of the alphabet.
    for row in steps.groupBy("random", F.col("s.a").alias("a"), F.col("s.b").alias("b")).agg(F.sum("n").alias("n")).collect():
        counts[bool(row["random"])][row["a"]][row["b"]] += row["n"]
    random, ordinary = _log_probabilities(counts[True]), _log_probabilities(counts[False])
    return [x - y for x, y in zip(random, ordinary, strict=True)]


def _log_probabilities(counts: list[list[float]], weight: float = 5.0) -> list[float]:
    """Each character given the one before, leaning on how frequent it is overall where the pair is rare."""
    size = len(counts)
    alone = [sum(row[b] for row in counts) + 0.5 for b in range(size)]
    alone = [x / sum(alone) for x in alone]
    return [math.log((row[b] + weight * alone[b]) / (sum(row) + weight)) for row in counts for b in range(size)]


def code_points(token: Column) -> Column:
    """The place of each character in the alphabet, from 1; others are 0."""
    places = F.create_map(*[F.lit(x) for i, c in enumerate(ALPHABET) for x in (c, i + 1)])
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.coalesce(F.try_element_at(places, c), F.lit(0)))


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of long tokens that the model of random strings explains better."""
    size = len(ALPHABET) + 1
    # One literal, folded before the query runs.
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")

    def valid(hit: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))

        def step(state: Column, code: Column) -> Column:
            ratio = F.when(state["last"] >= 0, F.get(table, state["last"] * size + code)).otherwise(0.0)
            return F.struct((state["sum"] + ratio).alias("sum"), code.alias("last"))

        total = F.aggregate(code_points(hit), start, step, lambda state: state["sum"])
        return (total >= LEAST_TOTAL) & (total >= LEAST_RATIO * F.length(hit))

    return _hits(text, TOKEN, "random", valid)


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples from all documents: values of fixed forms as random strings, other words as ordinary."""
    text = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        value = F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
        found.append(text.select(value.alias("token"), F.lit(True).alias("random")).where(F.length("token") >= max(least, 12)))
    rest = F.col("text")
    for pattern, _, _ in FORMS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    found.append(text.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("token"), F.lit(False).alias("random")))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def all_spans(text: Column, ratios: list[float]) -> tuple[Column, Column]:
    """The spans of the fixed forms, and those of random strings that none of them touches."""
    base = F.concat(*[fixed_spans(text, kind) for kind in FORMS])
    return base, random_spans(text, ratios)


def find(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: arrays of spans, in order of start and kind, for every row."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base, added = all_spans(F.col("text"), ratios)
    found = text.select("doc_id", F.array_sort(base).alias("base"), added.alias("added"))
    return found.withColumn("added", _apart("added", "base"))


def _apart(added: str, base: str) -> Column:
    return F.filter(added, lambda x: ~F.exists(base, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def mask(docs: DataFrame, ratios: list[float], by: str = "<secret>") -> DataFrame:
    """``docs`` with every span in ``text`` replaced. Other columns, and texts without a secret, stay as they are."""
    text = F.col("text")
    base, added = all_spans(text, ratios)
    spans = F.array_sort(F.concat(base, added))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        more = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(by))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return docs.withColumn("text", masked)

"""Credentials in text: known shapes, and strings that pass for random.

Known shapes are found by pattern.  Other long tokens are read in the densest
encoding that fits them and put to a battery of tests: whether their symbols
are as uniform as random ones, and whether runs and neighbouring symbols show
order.  How often symbols repeat in ordinary tokens is learned from the corpus.
The longer a token, the surer the answer; control of the false discovery rate
over all tokens of the corpus turns that into a decision, so short tokens are
reported only if the evidence suffices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.session import checkpoint_dir, settle

#: kind: (pattern, group that must be long enough, its least length), in order of report.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*SHAPES, "random"]
#: Long tokens, but for rules drawn with signs alone.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{16,}"
#: Encodings by rising size; a token has the first whose symbols cover it.
ENCODINGS = {
    "^[0-9]+$": "0123456789",
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[2-7A-Z]+$": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "^[0-9A-Z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[0-9A-Za-z+/]+$": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "^[0-9A-Za-z_-]+$": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
SPAN = "array<struct<start:int,stop:int,kind:int,token:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches that do not overlap, with places in code points; short ones are dropped afterwards."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("token"), held.alias("held"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["token"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("stop"), F.lit(KINDS.index(kind)).alias("kind"), x["token"].alias("token"))
        found = F.when(F.length(x["held"]) >= least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    found = F.aggregate(parts, start, step, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _evidence(token: Column) -> Column:
    """``(k, pairs, equal, ordered)``: the size of the token's alphabet, how many pairs of symbols it has, how many
    of them are equal, and whether a test finds order; null if no encoding fits."""
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS.items()])

    def tests(x: Column) -> Column:
        k, v, n = x["k"], x["v"], F.size(x["v"])
        pairs = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(v, lambda y: y == c)), F.lit(2)))
        equal = (pairs - n) / 2
        chi2 = pairs * k / n - n
        high = F.transform(v, lambda y: (y * 2 >= k).cast("int"))
        ones = F.aggregate(high, F.lit(0), lambda s, y: s + y)
        runs = 1 + F.aggregate(
            F.zip_with(F.slice(high, F.lit(1), n - 1), F.slice(high, F.lit(2), n - 1), lambda a, b: F.abs(a - b)), F.lit(0), lambda s, y: s + y
        )
        mean_runs = 1 + 2.0 * ones * (n - ones) / n
        run_error = (runs - mean_runs) / F.sqrt(F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(0.25)))
        centre = (k - 1) / 2
        along = F.aggregate(
            F.zip_with(F.slice(v, F.lit(1), n - 1), F.slice(v, F.lit(2), n - 1), lambda a, b: (a - centre) * (b - centre)), F.lit(0.0), lambda s, y: s + y
        )
        serial = along / ((k * k - 1) / 12) / F.sqrt(n - 1)
        ordered = (chi2 > k - 1 + 3 * F.sqrt(2.0 * (k - 1))) | (F.abs(run_error) > 2.58) | (F.abs(serial) > 2.58)
        return F.when(k > 0, F.struct(k.alias("k"), (n * (n - 1) / 2).alias("pairs"), equal.alias("equal"), ordered.alias("ordered")))

    values = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1)
    read = F.struct(F.length(alphabet).cast("double").alias("k"), values.alias("v"))
    return F.element_at(F.transform(F.array(read), tests), 1)


def _chance(seen: Column, rates: dict[float, float]) -> Column:
    """Upper bound on the chance of a token this uniform if it were an ordinary one; 1 when a test finds order.

    Uniformity compares how many pairs of symbols are equal (the chi-squared
    statistic is a linear function of that count) with ordinary tokens of the
    same alphabet, by the Chernoff bound.  Their symbols are taken to collide
    at least twice as often as random ones, should most tokens be keys.
    """
    rate = F.lit(2.0) / seen["k"]
    for k, learned in rates.items():
        rate = F.when(seen["k"] == k, F.greatest(F.lit(learned), F.lit(2.0 / k))).otherwise(rate)
    equal, expected = seen["equal"], seen["pairs"] * rate
    chance = F.exp(-(expected - equal + F.when(equal > 0, equal * F.log(equal / expected)).otherwise(0.0)))
    return F.when(~seen["ordered"] & (equal < expected), chance).otherwise(1.0)


def ordinary_rates(tested: DataFrame) -> dict[float, float]:
    """By size of alphabet, the share of equal pairs in the median token of ``tested(token, seen)``, each token counted once."""
    # In steps of a ten-thousandth, so that the median is exact and needs few counts.
    rate = F.round(F.col("seen.equal") / F.col("seen.pairs"), 4)
    once = tested.where("seen is not null").select("token", F.col("seen.k").alias("k"), rate.alias("rate")).distinct()
    return {r.k: r.rate for r in once.groupBy("k").agg(F.percentile("rate", F.lit(0.5)).alias("rate")).collect()}


def find_secrets(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """``(doc_id, base, spans)`` for each row of ``docs(doc_id, text)``.

    ``base`` holds the spans of known shapes, leftmost and without overlap
    within a kind; ``spans`` also those of kind ``random`` that touch none of
    them.  Each is ``(start, stop, kind, token)`` in code points, the end
    exclusive, ordered by start and kind, a kind being its place in ``KINDS``.
    At most ``false_rate`` of the random spans are expected to be false.
    Null and empty texts have no spans; repeated rows are judged alike.
    """
    checkpoint_dir(docs.sparkSession)
    # Only places and tokens are kept; the texts are read once.
    rows = _with_tests(docs).select("doc_id", "base", "tested").checkpoint()
    return rows.select("doc_id", "base", _reported(*_learned(_tokens(rows), false_rate)).alias("spans"))


def redact_secrets(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """The rows and columns of ``docs``, with the secrets in ``text`` replaced by a mark; clean texts stay as they are."""
    learned = _learned(settle(_tokens(_with_tests(docs))), false_rate)
    rows = _with_tests(docs).withColumn("spans", _reported(*learned))
    text = F.when(F.size("spans") > 0, redact(F.col("own.text"), F.col("spans"))).otherwise(F.col("own.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])


def _with_tests(docs: DataFrame) -> DataFrame:
    """``own`` (the row), ``doc_id``, ``base`` spans and ``tested``: the other long tokens with their evidence."""
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_spans(text, kind, *shape) for kind, shape in SHAPES.items()])
    rows = docs.select(
        F.struct(*docs.columns).alias("own"), "doc_id", F.array_sort(found).alias("base"), _spans(text, "random", TOKEN).alias("other")
    )
    free = F.filter("other", lambda r: ~F.exists("base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"])))
    tested = F.transform(free, lambda r: F.struct(r.alias("span"), _evidence(r["token"]).alias("seen")))
    return rows.select("own", "doc_id", "base", tested.alias("tested"))


def _tokens(rows: DataFrame) -> DataFrame:
    """``(token, seen)``: a hash of each tested token, and its evidence."""
    return rows.select(F.explode("tested").alias("t")).select(F.xxhash64("t.span.token").alias("token"), "t.seen")


def _learned(tokens: DataFrame, false_rate: float) -> tuple[dict[float, float], float]:
    """The rates of ordinary tokens, and the limit for the chances that follow from them."""
    rates = ordinary_rates(tokens)
    return rates, discovery_limit(tokens.select(_chance(F.col("seen"), rates).alias("p")), false_rate)


def _reported(rates: dict[float, float], limit: float) -> Column:
    random = F.transform(F.filter("tested", lambda t: _chance(t["seen"], rates) <= limit), lambda t: t["span"])
    return F.array_sort(F.concat("base", random))


def discovery_limit(chances: DataFrame, false_rate: float) -> float:
    """The Benjamini-Hochberg limit for all of ``chances(p)``, from counts in fixed steps of log p."""
    step = F.least(F.lit(7000), F.floor(-F.log(F.greatest("p", F.lit(1e-300))) * 10))
    counts = sorted(((r[0], r[1]) for r in chances.groupBy(step).count().collect()), reverse=True)
    total, so_far, limit = sum(n for _, n in counts), 0, 0.0
    for s, n in counts:
        so_far += n
        if (highest := math.exp(-s / 10)) <= false_rate * so_far / total:
            limit = highest
    return limit


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or each stretch of overlapping ones, replaced by ``mark``."""
    text = F.coalesce(text, F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        done = F.when(s["start"] >= acc["at"], F.concat(acc["done"], gap, F.lit(mark))).otherwise(acc["done"])
        return F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), done.alias("done"))

    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

"""Find credentials in texts by known forms and by tests of randomness, in Spark expressions only.

Three forms count wherever they stand: values assigned to names like `password`, access keys, and
long hexadecimal strings. Other keys have no form but look random. Each long string of letters and
digits is therefore tested in the encoding that its characters suggest (hexadecimal, base 32, base 36
with or without separators, or base 64):

* a chi-squared test that the characters use the alphabet evenly;
* a runs test that low and high characters alternate as often as chance has it;
* a serial-correlation test that neighbours are independent;
* for letters of one case with separators, a test that digits are strewn in as often as chance has it.
  Paths and names joined by separators are even, but their digits stand together as numbers.

A random key passes all of them. So would many short ordinary strings, which are too short to fail. The
second question is hence how likely an ordinary string of that length uses its alphabet so evenly.
Those probabilities go through the Benjamini-Hochberg procedure, among strings of similar length, which
bounds the share of ordinary strings among the finds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of finds, in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A string that may be a key without a known form: long, and with a digit wherever it stands.
CANDIDATE, DIGIT = r"[A-Za-z0-9+/_-]{20,}", "[0-9]"
#: By encoding: what its strings look like, its alphabet, and how often two characters of an ordinary
#: string in it are the same (a random string has 1 / alphabet size). Each candidate fits at least one.
#: The last value is the share of digits in a random string, or 0 if their places are not tested.
ENCODINGS = (
    (r"^([0-9]+[a-f]|[a-f]+[0-9])[0-9a-f]*$", "0123456789abcdef", 0.125, 0.0),
    (r"^([0-9]+[A-F]|[A-F]+[0-9])[0-9A-F]*$", "0123456789ABCDEF", 0.125, 0.0),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065, 0.0),
    (r"^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.065, 0.0),
    (r"^[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.065, 0.0),
    (r"^[a-z0-9+/_-]+$", "0123456789abcdefghijklmnopqrstuvwxyz+/_-", 0.045, 0.25),
    (r"^[A-Z0-9+/_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-", 0.045, 0.25),
    (
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
        0.05,
        0.0,
    ),
)
#: Probabilities are counted in steps of a tenth of a power of ten, down to the last step.
STEPS, LAST_STEP = 10, 300
#: A string fails the tests of randomness if a random one would deviate as much less often than this.
LEAST_CHANCE = 0.003


def _spans(text: Column, pattern: str, kind: str, least: int = 0, group: int = 0) -> Column:
    """Array of (start, kind, end, found) for each match of a pattern, in characters, end exclusive.

    Texts are cut at the matches, so the lengths of the pieces and matches add up to the places.
    """
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    pieces = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.transform(pieces, F.length).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("found")
        )
        keep = part["value"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(empty)


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds |z| (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = F.lit(0.0)
    for factor in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        series = (series + factor) * t
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series


def _evenness(span: Column) -> Column:
    """Sum of the squared counts of the alphabet's characters in a string."""
    missing = F.transform(F.split(span["alphabet"], ""), lambda c: F.length(F.replace(span["found"], c, F.lit(""))))
    return F.aggregate(missing, F.lit(0.0), lambda total, rest: total + F.pow(F.length(span["found"]) - rest, F.lit(2)))


def _order(span: Column) -> Column:
    """The larger deviation, in standard deviations, of the runs test and the serial-correlation test."""
    n, half = F.length(span["found"]).cast("double"), F.length(span["alphabet"]) / 2
    ranks = F.transform(F.split(span["found"], ""), lambda c: F.instr(span["alphabet"], c).cast("double"))
    start = F.struct(*(F.lit(0.0).alias(x) for x in ("last", "high", "runs", "total", "squares", "products", "first")))

    def step(state: Column, rank: Column) -> Column:
        first = state["last"] == 0
        turned = first | ((state["last"] > half) != (rank > half))
        return F.struct(
            rank.alias("last"),
            (state["high"] + (rank > half).cast("double")).alias("high"),
            (state["runs"] + turned.cast("double")).alias("runs"),
            (state["total"] + rank).alias("total"),
            (state["squares"] + rank * rank).alias("squares"),
            (state["products"] + state["last"] * rank).alias("products"),
            F.when(first, rank).otherwise(state["first"]).alias("first"),
        )

    def finish(s: Column) -> Column:
        expected = 2 * s["high"] * (n - s["high"]) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        mean = s["total"] / n
        variance = F.greatest(s["squares"] / n - mean * mean, F.lit(1e-9))
        # The first character follows the last, so that each has two neighbours.
        serial = ((s["products"] + s["last"] * s["first"]) / n - mean * mean) / variance * F.sqrt(n)
        return F.greatest(F.abs((s["runs"] - expected) / spread), F.abs(serial))

    return F.aggregate(ranks, start, step, finish)


def _strewn(span: Column) -> Column:
    """How far the number of changes between digits and other characters deviates, in standard deviations."""
    n, both = F.length(span["found"]), span["digits"] * (1 - span["digits"])
    changes = F.size(F.regexp_extract_all(span["found"], F.lit("[0-9]+|[^0-9]+"), F.lit(0))) - 1
    spread = F.sqrt(4 * n * both * (1 - 3 * both) - 2 * both * (3 - 10 * both))
    return F.when(span["digits"] > 0, F.abs(changes - 2 * (n - 1) * both) / spread).otherwise(0.0)


def _judged(span: Column) -> Column:
    """Adds `step`: how unlikely an ordinary string is to be as even; -1 if a test of randomness fails."""
    n, size = F.length(span["found"]).cast("double"), F.length(span["alphabet"])
    spread = F.sqrt(2 * (size - 1) * (n - 1) / n)
    uneven = (size / n * span["squares"] - n - (size - 1)) / spread
    random = 2 * _tail(F.greatest(span["order"], uneven)) >= LEAST_CHANCE
    same, likely = (span["squares"] - n) / 2, span["ordinary"] * n * (n - 1) / 2
    gap = 2 * (F.sqrt(likely) - F.sqrt(same + 0.375))
    power = F.floor(-STEPS * F.log10(F.greatest(_tail(gap), F.lit(1e-99))))
    step = F.when(~random, -1).when(gap <= 0, 0).otherwise(F.least(F.lit(LAST_STEP), power))
    return span.withField("step", step.cast("int"))


def _candidates(text: Column) -> Column:
    """Array of the strings without a known form that are long enough to test, with `band` and `step`.

    `band` is the power of two of the length, `step` the scaled logarithm of the probability that an
    ordinary string is as even.
    """

    def encoding(span: Column, value: int) -> Column:
        chosen = F.lit(None)
        for encoding in reversed(ENCODINGS):
            chosen = F.when(span["found"].rlike(encoding[0]), F.lit(encoding[value])).otherwise(chosen)
        return chosen

    spans = F.filter(_spans(text, CANDIDATE, "random"), lambda s: s["found"].rlike(DIGIT))
    spans = F.transform(spans, lambda s: s.withField("alphabet", encoding(s, 1)).withField("ordinary", encoding(s, 2)))
    spans = F.transform(spans, lambda s: s.withField("digits", encoding(s, 3)))
    spans = F.transform(spans, lambda s: s.withField("squares", _evenness(s)))
    spans = F.transform(spans, lambda s: s.withField("order", F.greatest(_order(s), _strewn(s))))
    spans = F.transform(spans, _judged)
    return F.transform(spans, lambda s: s.withField("band", F.floor(F.log2(F.length(s["found"]))).cast("int")))


def discovery_steps(docs: DataFrame, text: str = "text", share: float = 0.01) -> dict[int, int]:
    """For each length band, the least step at which at most `share` of the finds are ordinary strings.

    The strings of all documents are counted by band and step in Spark. The driver gets one row for each
    of the few bands in which anything is found.
    """
    counts = docs.select(F.explode(_candidates(F.col(text))).alias("c")).groupBy("c.band", "c.step").count()
    of_band = Window.partitionBy("band")
    least = (
        counts.withColumn("tested", F.sum("count").over(of_band))
        .withColumn("found", F.sum("count").over(of_band.orderBy(F.desc("step"))))
        .where((F.col("step") >= 0) & (F.col("tested") * F.pow(F.lit(10.0), -F.col("step") / STEPS) <= share * F.col("found")))
        .groupBy("band")
        .agg(F.min("step"))
    )
    return dict(map(tuple, least.collect()))


def secret_spans(text: Column, steps: dict[int, int]) -> Column:
    """Array of (start, kind, end) of all finds in a text, by start, then kind.

    `steps` comes from `discovery_steps`. Null and empty texts have no finds. Random-looking strings
    count only where they don't overlap a find of a known form.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(_spans(text, ASSIGN, "assign", 8, 1), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    bare = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    if not steps:
        return F.array_sort(bare)
    limits = F.create_map(*(F.lit(x) for pair in steps.items() for x in pair))

    def new(span: Column) -> Column:
        apart = ~F.exists(bare, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return (span["step"] >= F.coalesce(limits[span["band"]], F.lit(LAST_STEP + 1))) & apart

    random = F.transform(
        F.filter(_candidates(text), new),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    return F.array_sort(F.concat(bare, random))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text: str = "text", share: float = 0.01) -> DataFrame:
    """Append `secrets`, the array of (start, kind, end) of each text's finds; `kind` indexes KINDS.

    A column of that name is replaced. Every row of the input is kept.
    """
    return docs.withColumn("secrets", secret_spans(F.col(text), discovery_steps(docs, text, share)))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with `mask` in place of each span; spans that overlap are masked as one."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["out"], gap, F.lit(mask))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)

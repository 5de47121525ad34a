"""Secrets in texts: fixed patterns, and Markov models that tell random strings from names.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Other long strings are judged letter by letter: one model of which character
follows which is trained on secrets, another on ordinary identifiers, and a string
whose mean log-likelihood ratio favours the first is reported as ``random``.

Only column functions are used. A pattern's positions come from the lengths of its
matches and of the text between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import stored
from courtline.sources.tables import read_table

#: The look-ahead tells most places apart by two characters.
ASSIGN = r"""(?=[PpSsTtAa][AaEeOoPp])((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
]
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
MIN_RATIO = 0.5
#: Observations that the frequency of single characters counts as.
PRIOR = 200
#: Numbers that are summed up one after another before the next block starts.
BLOCK = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, start: Column) -> Column:
    """The sums of ``start`` and the values up to each one; copies what it has for each value."""
    first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(values, first, lambda done, x: F.struct(
        (done["at"] + x).alias("at"), F.concat(done["sums"], F.array(done["at"] + x)).alias("sums")), lambda done: done["sums"])


def _running_totals(numbers: Column) -> Column:
    """The sum up to each element of an array of integers, in blocks so that long ones take no longer an element."""
    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda done, x: done + x)

    def summed(blocks: Column) -> Column:
        ends = _running(F.transform(blocks, total), F.lit(0))
        return F.flatten(F.zip_with(blocks, ends, lambda block, end: _running(block, end - total(block))))

    def cut(n: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(n) - 1) / BLOCK).cast("int"))
        return F.when(F.size(n) > 0, F.transform(places, lambda i: F.slice(n, i * BLOCK + 1, F.lit(BLOCK)))).otherwise(
            F.array().cast("array<array<int>>"))

    return _once(_once(numbers, cut), summed)


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, rank, kind, end, value) of all matches whose ``group`` is long enough.

    Matches are leftmost and don't overlap; short ones are left out, not tried again.
    """
    rank = [k for k, *_ in PATTERNS].index(kind) if kind in [k for k, *_ in PATTERNS] else len(PATTERNS)
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda whole, value: F.struct(F.char_length(whole).alias("n"), value.alias("value")))
    kind_of_span = "array<struct<start: int, rank: int, kind: string, end: int, value: string>>"

    def placed(m: Column) -> Column:
        # The last gap has no match behind it.
        gaps = F.slice(m["gaps"], F.lit(1), F.size(m["found"]))
        ends = _running_totals(F.zip_with(gaps, m["found"], lambda gap, match: gap + match["n"]))
        return F.zip_with(ends, m["found"], lambda end, match: F.struct(
            (end - match["n"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
            match["value"].alias("value")))

    spans = _once(F.struct(gaps.alias("gaps"), found.alias("found")), placed)
    enough = F.filter(spans, lambda s: F.char_length(s["value"]) >= least)
    return F.when(text.rlike(pattern), enough).otherwise(F.array().cast(kind_of_span))


def known_secrets(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERNS``."""
    return F.array_sort(F.concat(*[find_spans(text, *p) for p in PATTERNS]))


def _symbol(string: Column, i: Column) -> Column:
    """Place of the i-th character in ``ALPHABET``, from 1; 0 for others."""
    return F.call_function("locate", F.substr(string, i, F.lit(1)), F.lit(ALPHABET))


def _steps(string: Column) -> Column:
    """The pairs of neighbouring characters as numbers from 1."""
    size = len(ALPHABET) + 1
    places = F.sequence(F.lit(1), F.char_length(string) - 1)
    steps = F.transform(places, lambda i: _symbol(string, i) * size + _symbol(string, i + 1) + 1)
    return F.when(F.char_length(string) > 1, steps).otherwise(F.array().cast("array<int>"))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, secrets over ordinary strings.

    ``samples`` has ``string`` and ``secret`` (boolean) and may hold any number of rows:
    they are counted in Spark, and one number a pair comes back. Without samples of
    both kinds, all ratios are 0.
    """
    size = len(ALPHABET) + 1
    steps = samples.where("string is not null and secret is not null").select("secret", F.explode(_steps(F.col("string"))).alias("step"))
    counts = {True: [0] * size**2, False: [0] * size**2}
    for row in steps.groupBy("secret", "step").count().collect():
        counts[row["secret"]][row["step"] - 1] = row["count"]
    if not any(counts[True]) or not any(counts[False]):
        return [0.0] * size**2
    after = {k: [sum(c[i * size : (i + 1) * size]) for i in range(size)] for k, c in counts.items()}
    single = {k: [(sum(c[i::size]) + 0.5) / (sum(c) + 0.5 * size) for i in range(size)] for k, c in counts.items()}

    def likelihood(kind: bool, step: int) -> float:
        """Rare pairs lean on how common the second character is."""
        before, character = divmod(step, size)
        return math.log((counts[kind][step] + PRIOR * single[kind][character]) / (after[kind][before] + PRIOR))

    return [likelihood(True, i) - likelihood(False, i) for i in range(size**2)]


def likely_random(spans: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Those of some spans of strings whose characters follow each other as in secrets."""
    table = F.lit(ratios)

    def ratio(string: Column) -> Column:
        steps = _steps(string)
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.element_at(table, step)) / F.size(steps)

    return F.filter(spans, lambda s: ratio(s["value"]) >= min_ratio)


def labelled_strings(found: DataFrame) -> DataFrame:
    """(string, secret): what the fixed patterns found, against all other long strings."""
    values, strings = (F.transform(c, lambda s: s["value"]) for c in ("known", "strings"))
    secret = found.select(F.explode(values).alias("string"), F.lit(True).alias("secret"))
    other = found.select(F.explode(F.array_except(strings, values)).alias("string"), F.lit(False).alias("secret"))
    return secret.union(other)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: DataFrame | None = None,
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """(id, known, random): the spans of both ways, one row per row of ``docs``.

    Positions count characters from 0, the end is not included. Null texts count as
    empty. Without ``samples`` (string, secret), the models learn from ``docs``: secrets are
    what the fixed patterns find in all texts. The texts are read once; what is judged
    later are the strings found in them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(F.col(id_col).alias(id_col), known_secrets(text).alias("known"),
                               find_spans(text, "random", STRING).alias("strings")), "strings")
    ratios = fit_ratios(labelled_strings(found) if samples is None else samples)
    return found.select(id_col, "known", likely_random(F.col("strings"), ratios, min_ratio).alias("random"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; where spans overlap, by the first."""
    def cut(done: Column, s: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        taken = F.struct(s["end"].alias("at"), piece.alias("out"))
        return F.when(s["start"] >= done["at"], taken).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(spans), start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("known", "random"))).alias("spans"))

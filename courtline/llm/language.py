"""Language identification with interpolated Kneser-Ney character models.

Letters become 7-bit symbols: a-z, a hundred classes for all other letters, and one for
the edge of a word. Each language has a model of a symbol after the two before it in
the same word, counted over all its texts. A text belongs to the language whose model
needs the fewest bits a symbol for it. A language's usual range of bits comes from all
its texts, copies counting once; a text beyond it is marked as not accepted.

Three symbols are a hash of 21 bits, so a model never has more than two million
entries. They are kept in one sorted array for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.splits import in_part
from courtline.llm.storage import shared_object
from courtline.llm.words import Remembered
from courtline.sources.tables import read_table

UNKNOWN = "und"
SYMBOLS, RUNS = 1 << 7, 1 << 21
BLOCK_CHARS = 1 << 20
MAX_HELD = 16
USUAL_SHARE = 0.995
#: Symbols that count in full towards the score; longer texts are not surer than this.
SURE_LENGTH = 50


_tables = Remembered()


def symbol_table() -> np.ndarray:
    """The symbol of every code point; 0 for all but letters."""
    def symbol(code: int) -> int:
        letter = chr(code).lower()[0]
        return 0 if not letter.isalpha() else ord(letter) - 96 if letter.isascii() else 27 + ord(letter) * 40503 % 65521 % 100

    if "symbols" not in _tables:
        _tables["symbols"] = np.array([symbol(code) for code in range(0x110000)], np.uint8)
    return _tables["symbols"]


def symbol_runs(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: (first text, hashes of three symbols, where each text's hashes start and end)."""
    first = 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size + len(texts[end]) < BLOCK_CHARS):
            size += len(texts[end]) + 1
            end += 1
        joined = np.frombuffer(("\n".join(texts[first:end]) + "\n").encode("utf-32-le", "replace"), np.uint32)
        s = symbol_table()[joined].astype(np.int64)
        before = np.concatenate([[0], s[:-1]])
        older = np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))
        used = (s > 0) | (before > 0)
        places = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts[first:end]])])
        bounds = np.concatenate([[0], np.cumsum(used)])[places]
        yield first, ((older << 14) | (before << 7) | s)[used], bounds
        first = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                                             ["lang", "run", "n"])
        counts.clear()

    for batch in batches:
        texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
        for lang in sorted(set(langs)):
            if lang not in counts and len(counts) == MAX_HELD:
                yield from flush()
            held = counts.setdefault(lang, np.zeros(RUNS, np.int64))
            for _, runs, _ in symbol_runs([texts[i] for i in np.flatnonzero(langs == lang)]):
                held += np.bincount(runs, minlength=RUNS)
    yield from flush()


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


class LanguageModels:
    """Bits of every symbol after its two predecessors, in each language."""

    def __init__(self, langs: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = langs
        self.runs = np.unique(np.concatenate([counts[x][0] for x in langs] or [np.empty(0, np.int64)]))
        self.bits = np.empty((len(langs), len(self.runs)), np.float32)
        self.pair_bits = np.empty((len(langs), SYMBOLS**2), np.float32)
        self.context_bits = np.empty((len(langs), SYMBOLS**2), np.float32)
        self.usual = np.full(len(langs), np.inf)
        for i, lang in enumerate(langs):
            self._fit(i, *counts[lang])

    def _fit(self, i: int, runs: np.ndarray, n: np.ndarray) -> None:
        """Interpolates counts of runs with those of pairs and symbols by the runs that they end."""
        context, pair = runs >> 7, runs & (SYMBOLS**2 - 1)
        ends = np.bincount(pair, minlength=SYMBOLS**2).astype(float).reshape(SYMBOLS, SYMBOLS)
        single = (ends > 0).sum(0)
        lowest = (single + 1) / (single.sum() + SYMBOLS)
        cut, total = _discount(ends[ends > 0]), np.maximum(ends.sum(1, keepdims=True), 1)
        left = np.where(ends.sum(1, keepdims=True) > 0, cut * (ends > 0).sum(1, keepdims=True) / total, 1)
        pairs = (np.maximum(ends - cut, 0) / total + left * lowest).ravel()
        cut = _discount(n)
        total = np.bincount(context, n, SYMBOLS**2)
        weight = np.where(total > 0, cut * np.bincount(context, minlength=SYMBOLS**2) / np.maximum(total, 1), 1)
        self.pair_bits[i], self.context_bits[i] = -np.log2(pairs), -np.log2(weight)
        own = np.zeros(len(self.runs))
        own[np.searchsorted(self.runs, runs)] = (n - cut) / total[context]
        self.bits[i] = -np.log2(own + weight[self.runs >> 7] * pairs[self.runs & (SYMBOLS**2 - 1)])

    def entropies(self, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits a symbol of each text in each language; texts without letters get 0."""
        out = np.zeros((len(bounds) - 1, len(self.langs)))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        if not len(full) or not len(self.runs):
            return out
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        new = np.flatnonzero(self.runs[at] != runs)
        for i in range(len(self.langs)):
            bits = self.bits[i][at]
            bits[new] = self.context_bits[i][runs[new] >> 7] + self.pair_bits[i][runs[new] & (SYMBOLS**2 - 1)]
            out[full, i] = np.add.reduceat(bits, bounds[:-1][full], dtype=float) / sizes[full]
        return out

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float, float, bool]]:
        """(language, score, bits a symbol, accepted) of each text."""
        for _, runs, bounds in symbol_runs(texts):
            entropy = self.entropies(runs, bounds)
            for bits, size in zip(entropy, np.diff(bounds), strict=True):
                if not size or not self.langs:
                    yield UNKNOWN, 0.0, 0.0, False
                    continue
                best = int(bits.argmin())
                share = 1 / np.exp2(-(bits - bits[best]) * min(size, SURE_LENGTH)).sum()
                yield self.langs[best], float(share), float(bits[best]), bool(bits[best] <= self.usual[best])


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of all languages of ``docs``, from all texts with a language."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = rows.mapInArrow(_counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = found.orderBy("lang", "run").toArrow()
    names, runs, n = (table[c].to_numpy() for c in ("lang", "run", "n"))
    langs = sorted(set(names))
    models = LanguageModels(langs, {x: (runs[names == x], n[names == x].astype(float)) for x in langs})
    texts = identify_languages(rows, models).groupBy("lang", F.xxhash64("text")).agg(F.min("language.bits").alias("bits"))
    # Its rank is at most a ten-thousandth of the texts off; up to 10,000 texts it is exact.
    limits = dict(texts.groupBy("lang").agg(F.percentile_approx("bits", USUAL_SHARE, 10_000)).collect())
    models.usual = np.array([limits[x] for x in langs])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text", result: str = "language") -> DataFrame:
    """Adds ``result``: lang, score (0 to 1), bits a symbol, accepted.

    Texts that are null or have no letter get ``und`` and a score of 0. ``score`` is the
    share of the best language in the likelihood of ``SURE_LENGTH`` symbols. Equally likely
    languages go by name.
    """
    shared = shared_object(docs.sparkSession, models)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("lang string, score double, bits double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = shared().identify(texts.to_pylist())
        return pa.array([dict(zip(("lang", "score", "bits", "accepted"), x, strict=True)) for x in found], kind)

    return docs.withColumn(result, identify(F.coalesce(F.col(text_col), F.lit(""))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by models of three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_part(F.col("doc_id"), 2, 4)
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.bits", "language.accepted")

"""Finding and removing benchmark passages in training texts with a suffix automaton.

Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. A
window is 13 consecutive words of a benchmark item, or a whole item that is shorter. A
generalised suffix automaton of all items takes a text word by word and knows at each
word how long a run of words, ending there, some item contains. Runs of a window's
length or more are marked.

Words that no item has end every run, so only stretches of known words that are long
enough for a window go through the automaton. A task gets the items as word hashes, 8
bytes a word, and builds one automaton of at most ``AUTOMATON_WORDS`` words (or one item).
A larger benchmark is gone through in parts of that size: each part takes a pass over the
texts that keeps hits only, and the hits of all parts are united.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import stored
from courtline.llm.words import ALPHANUMERIC, words_of_texts
from courtline.sources.tables import read_table

WINDOW = 13
MIN_PERCENT = 5
AUTOMATON_WORDS = 200_000
#: The characters of words and all others.
WORD, NO_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


class SuffixAutomaton:
    """All runs of words of some items.

    ``step`` maps a state and a word to a state; ``length`` is a state's longest run;
    ``link`` leads to the longest suffix that also occurs elsewhere.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.items: list[set[int]] = [set()]
        self.short: dict[int, set[int]] = {}

    def _state(self, length: int, link: int, step: dict[int, int], items: set[int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        self.items.append(items)
        return len(self.length) - 1

    def _split(self, parent: int, word: int, child: int) -> int:
        """A state of its own for the runs of ``child`` that continue ``parent``."""
        copy = self._state(self.length[parent] + 1, self.link[child], dict(self.step[child]), set())
        self.link[child] = copy
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, item: int, words: list[int]) -> None:
        at = 0
        for word in words:
            known = self.step[at].get(word)
            if known is not None:
                at = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
            else:
                parent, at = at, self._state(self.length[at] + 1, 0, {}, set())
                while parent >= 0 and word not in self.step[parent]:
                    self.step[parent][word] = at
                    parent = self.link[parent]
                if parent >= 0:
                    child = self.step[parent][word]
                    direct = self.length[child] == self.length[parent] + 1
                    self.link[at] = child if direct else self._split(parent, word, child)
            self.items[at].add(item)
        if 0 < len(words) < self.window:
            self.short.setdefault(at, set()).add(item)

    def finish(self) -> None:
        """Hands each state the items of all states whose runs end with its own."""
        for state in sorted(range(1, len(self.length)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= self.window:
                self.items[self.link[state]] |= self.items[state]

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """(marked stretches of words, items with a window among them)."""
        step, link, length, window = self.step, self.link, self.length, self.window
        state, run, marked, seen = 0, 0, [], set()
        for i, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                run = length[state]
            if word in step[state]:
                state = step[state][word]
                run += 1
            if run >= window:
                marked.append((i + 1 - run, i + 1))
                top = state
                while length[link[top]] >= window:
                    top = link[top]
                seen.add(top)
            if self.short:
                top = state
                while top > 0:
                    if top in self.short and length[top] <= run:
                        marked.append((i + 1 - length[top], i + 1))
                        seen.add(-top)
                    top = link[top]
        return marked, set().union(*(self.items[s] if s > 0 else self.short[-s] for s in seen))


class Matcher:
    """An automaton over word hashes, with the vocabulary that it needs."""

    def __init__(self, items: list[tuple[int, np.ndarray]], window: int = WINDOW):
        self.vocabulary = np.unique(np.concatenate([w for _, w in items] or [np.empty(0, np.uint64)]))
        self.shortest = min([window, *(len(w) for _, w in items if len(w))])
        self.automaton = SuffixAutomaton(window)
        for item, words in items:
            self.automaton.add(item, np.searchsorted(self.vocabulary, words).tolist())
        self.automaton.finish()

    def match(self, words: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """(for each word, whether it is in a window; the items whose windows occur)."""
        hit, items = np.zeros(len(words), bool), set()
        if not len(self.vocabulary) or not len(words):
            return hit, items
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(np.diff(np.concatenate([[False], self.vocabulary[ids] == words, [False]])))
        for start, end in known.reshape(-1, 2):
            if end - start >= self.shortest:
                marked, found = self.automaton.scan(ids[start:end].tolist())
                items |= found
                for a, b in marked:
                    hit[start + a : start + b] = True
        return hit, items


#: Stands for items without an id: they mark words and are in no list of items.
NO_ID = None


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The items' word hashes, in lists of at most ``AUTOMATON_WORDS`` words or one item; at least one list."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    part, size = [], 0
    for row in rows.where("text is not null").toLocalIterator():
        words = next(words_of_texts(pa.array([bytes(row["text"])], pa.binary()), ALPHANUMERIC))
        if part and size + len(words) > AUTOMATON_WORDS:
            yield part
            part, size = [], 0
        part.append((row["id"], words))
        size += len(words)
    yield part


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
HITS = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<long>"


def _hits(hit: np.ndarray, items: set[int | None]) -> dict:
    spans = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2).tolist()
    return {"n_words": len(hit), "n_hit": int(hit.sum()), "items": sorted(items - {NO_ID}), "spans": [{"start": a, "end": b} for a, b in spans]}


HITS_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.int64()))])


def _part_hits(spark: SparkSession, part: list[tuple[int | None, np.ndarray]], text: Column, window: int) -> Column:
    """The hits of one part of a benchmark in each text."""
    shared = spark.sparkContext.broadcast(part)
    built = []  # the task's automaton

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Matcher(shared.value, window))
        return pa.array([_hits(*built[0].match(words)) for words in words_of_texts(texts, ALPHANUMERIC)], HITS_TYPE)

    return find(F.coalesce(text, F.lit("")).cast("binary"))


def _united(found: pa.Array) -> pa.Array:
    """The hits of all parts of a benchmark in each text, as one."""
    out = []
    for parts in found.to_pylist():
        hit = np.zeros(parts[0]["n_words"], bool)
        for part in parts:
            for span in part["spans"]:
                hit[span["start"] : span["end"]] = True
        out.append(_hits(hit, {i for part in parts for i in part["items"]}))
    return pa.array(out, HITS_TYPE)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW, result: str = "hits") -> DataFrame:
    """Adds a struct ``result`` to ``docs``: n_words, n_hit, spans of marked words and items.

    ``items`` are the ids of items with a window in the text; items without an id mark words
    only. Null and empty texts have no words; benchmark rows without words match nothing. In
    spans, words count from 0 and the end is not included.
    """
    spark, parts = docs.sparkSession, _parts(benchmark, item_id_col, item_text_col)
    part, more = next(parts), next(parts, None)
    if more is None:
        return docs.withColumn(result, _part_hits(spark, part, F.col(text_col), window))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != result]).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), row), "numbered")
    text = F.col("row")[text_col]
    rows = rows.withColumn("first", _part_hits(spark, part, text, window))
    later = [stored(rows.select("number", _part_hits(spark, p, text, window).alias("hits")).where("hits.n_hit > 0"), "part-hits")
             for p in chain([more], parts)]
    others = reduce(DataFrame.union, later).groupBy("number").agg(F.collect_list("hits").alias("others"))
    found = rows.join(others, "number", "left")
    hits = F.when(F.col("others").isNull(), F.col("first")).otherwise(
        F.arrow_udf(_united, HITS)(F.concat(F.array("first"), F.coalesce("others", F.array()))))
    return found.select("row.*", hits.alias(result))


def contaminated(hits: Column, min_percent: int = MIN_PERCENT) -> Column:
    """Whether marked words make up at least ``min_percent`` of a text."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= min_percent * hits["n_words"])


def without_passages(text: Column, hits: Column, max_words: int = WINDOW) -> Column:
    """The text without its marked passages of at least ``max_words`` words."""
    pieces = F.regexp_extract_all(text, F.lit(f"{NO_WORD}*{WORD}+"), F.lit(0))
    long_spans = F.filter(hits["spans"], lambda s: s["end"] - s["start"] >= max_words)
    kept = F.filter(pieces, lambda _, i: ~F.exists(long_spans, lambda s: (i >= s["start"]) & (i < s["end"])))
    rest = F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{NO_WORD}*$", 0))
    return F.when(F.size(long_spans) > 0, rest).otherwise(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` of which benchmark passages make up too little to matter, unchanged."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return benchmark_hits(row, benchmark).where(~contaminated(F.col("hits"), **limits)).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from which benchmark items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("hits.items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(names.cast("binary"), 256).alias("items_sha256"), contaminated(F.col("hits")).alias("contaminated"))

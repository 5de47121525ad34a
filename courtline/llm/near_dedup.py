"""Near-duplicate documents: circulant MinHash, banding, then exact Jaccard similarity.

A document's set holds its distinct runs of five words (white space apart, A-Z in
lower case); a shorter document has all its words as its only run, and one without
words has no set and is like no other.

1. Each shingle gets a slot by a first fixed permutation. A second permutation,
   shifted by one place for every coordinate, gives all coordinates of the signature:
   coordinate k is the least value found k places after the slots. The coordinates of
   a slot lie side by side, so a signature is one gather and one column minimum.
2. Documents with equal sets form a class, and one of each class goes on. Bands of
   coordinates link each of them with the smallest document that shares the band, and
   the connected groups of these links hold all candidates.
3. Every group is settled exactly on full sets: a search from a document finds all
   that are similar enough, then all that are like those. What has been reached leaves
   the search, so thousands of near copies cost about one pass. No list of all pairs is
   ever made.

A group with more words than a task should hold is dealt out in blocks, and each pair of
blocks is searched in a task of its own; the links found join the groups again.
With 48 bands of 7 coordinates, a pair at a similarity of 0.8 shares no band once in
80,000 cases, one at 0.85 once in four million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.bloom import KeyFilter, without_keys
from courtline.llm.components import connected_components
from courtline.llm.storage import stored
from courtline.llm.words import SPACED, mix, words_of_texts
from courtline.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 48, 7
SLOT_BITS = 18
MIN_PERCENT = 80
#: Words of one group that a task holds at once.
BLOCK_WORDS = 8_000_000


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words, if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i : i + len(runs)])
    return np.unique(runs)


def permutations(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and every shift of the second one as a row of a view."""
    rng = np.random.default_rng(seed)
    first, second = (rng.permutation(1 << SLOT_BITS).astype(np.uint32) for _ in range(2))
    ring = np.concatenate([second, second[: BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def signature(shingles: np.ndarray, first: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    slots = first[(shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    parts = [shifts[slots[i : i + 4096]].min(axis=0) for i in range(0, len(slots), 4096)]
    return np.minimum.reduce(parts)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band; equal bands at different places differ."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, shifts = permutations()
    for batch in batches:
        n, a, b, bands = [], [], [], []
        for words in words_of_texts(batch["text"], SPACED):
            shingles = shingle_set(words)
            n.append(len(shingles))
            a.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            b.append(int(mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(signature(shingles, first, shifts)) if n[-1] else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n", "a", "b", "bands"])


def similar_groups(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set, the first set of its group; similar sets are in one group.

    Similar: 100 * shared >= min_percent * united, over all elements.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = [ids[e - s : e] for s, e in zip(sizes, ends, strict=True)]
    group = np.full(len(sets), -1)
    marked = np.zeros(len(ids), bool)
    open_ids, open_owner, gone = ids, owner, 0
    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start] = start
        waiting = [start]
        while waiting:
            at = waiting.pop()
            marked[own[at]] = True
            shared = np.bincount(open_owner[marked[open_ids]], minlength=len(sets))
            marked[own[at]] = False
            near = np.flatnonzero((shared > 0) & (group < 0) & (100 * shared >= min_percent * (sizes + sizes[at] - shared)))
            group[near] = start
            waiting += near.tolist()
            gone += sizes[near].sum() + sizes[start] * (at == start)
            if 4 * gone > len(open_ids):  # what has been reached leaves the search
                left = group[open_owner] < 0
                open_ids, open_owner, gone = open_ids[left], open_owner[left], 0
    return group


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """(ids, shingle sets) of each run of rows with an equal key; a run may cross batches."""
    now, ids, sets = None, [], []
    for batch in batches:
        for key, doc_id, words in zip(batch["key"].to_pylist(), batch["id"].to_pylist(), words_of_texts(batch["text"], SPACED), strict=True):
            if key != now:
                if ids:
                    yield ids, sets
                now, ids, sets = key, [], []
            ids.append(doc_id)
            sets.append(shingle_set(words))
    if ids:
        yield ids, sets


def _settle(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "linked"]
    a, b = [], []
    for ids, sets in _by_key(batches):
        group = similar_groups(sets, min_percent)
        linked = np.flatnonzero(group != np.arange(len(ids)))
        a += [ids[i] for i in linked]
        b += [ids[i] for i in group[linked]]
        if len(a) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names)
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names)


def _tasks(candidates: DataFrame) -> DataFrame:
    """(id, key): the tasks that need a document; one for all but the largest groups."""
    blocks = candidates.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_WORDS).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    return candidates.join(blocks, "component").select("id", F.explode(pairs).alias("key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share ``min_percent`` of all their shingles;
    ``component_id`` is the smallest id that links of similar documents reach, and the
    document with that id is kept. Ids are integers; rows that repeat an id count as one
    document. Null and empty texts are in no group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, "id long, n long, a long, b long, bands array<long>"), "sketches")
    classes = stored(sketches.where("n > 0 and id is not null").groupBy("a", "b").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.max("n").alias("n")), "classes")
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("members")).where("members > 1")
    candidates = connected_components(bands.join(shared, "band").select("id", "least"))
    tasks = stored(_tasks(candidates.join(classes, F.col("node") == F.col("id")).select("id", "component", "n")), "tasks")
    wanted = KeyFilter(tasks, "id")
    rows = texts.where(wanted.may_have(F.col("id"))).join(tasks, "id").repartition("key").sortWithinPartitions("key")
    linked = connected_components(rows.mapInArrow(lambda batches: _settle(batches, min_percent), "id long, linked long"))
    names = classes.join(linked, F.col("id") == F.col("node"), "left").select(
        "a", "b", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(names, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Rows are told apart by their place in the table, of which the first of each group stays;
    their ids may be of any type, null or repeated.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), row), "numbered")
    texts = rows.select("number", F.col("row")[text_col].alias("text"))
    dropped = near_duplicates(texts, "number", "text", min_percent).where("not kept").select("number")
    return without_keys(rows, "number", dropped).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), min_percent=85)

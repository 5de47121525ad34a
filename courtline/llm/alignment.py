"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Each text is encoded by both tokenizers. Wherever a token of each ends at the same byte,
a group ends; tokens whose bytes overlap are linked. A pair of ids counts once for every
document that links it, which tells how to carry embeddings or scores from one
vocabulary to the other.

Most links are between an id and the id with the same bytes. An array made once from both
vocabularies maps the one to the other, and these links are counted in vectors as long as
the first vocabulary. Only other pairs are shuffled, each once for a chunk of documents
rather than for each document. The totals then return to the chunks that need them, where
every document is measured against them. A chunk's size is bounded, so its tables fit in
a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import stored
from courtline.llm.tokens import ByteTokenizer, PieceTokenizer, tokenizer_file
from courtline.llm.words import text_blocks
from courtline.sources.tables import read_table

#: Different pairs of documents after which a chunk ends.
CHUNK_PAIRS = 2_000_000
MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKS = "same array<int>, same_times array<long>, pairs array<long>, times array<long>"
CHUNKS = "vector binary, chunk_pairs array<long>, chunk_docs array<long>"


class Aligner:
    """Groups and links of texts under two tokenizers; ``a`` sees a space before each text."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.size_a, self.size_b = len(a.token_bytes), len(b.token_bytes)
        self.bytes_a, self.bytes_b = (np.array([len(t) for t in x.token_bytes]) for x in (a, b))
        known = {}
        for i, token in enumerate(b.token_bytes):
            known.setdefault(token, i)
        #: The id in b with the same bytes as each id in a, or -1.
        self.same = np.array([known.get(token, -1) for token in a.token_bytes])
        names = [str(i).encode() for i in range(max(self.size_a, self.size_b))]
        width = len(names[-1]) + 1
        self.names = np.frombuffer(b"".join(n.ljust(width, b"\0") for n in names), np.uint8).reshape(-1, width)
        self.name_sizes = np.array([len(n) + 1 for n in names])

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of texts that begin with a space; none where bytes get lost."""
        plain = [text.decode() for text in texts]
        a, b = self.a.encode(plain), self.b.encode([text[1:] for text in plain])
        for i, text in enumerate(texts):
            if any(b"".join(map(t.token_bytes.__getitem__, ids[i])) != text for t, ids in ((self.a, a), (self.b, b))):
                a[i] = b[i] = []
        return a, b

    def align(self, texts: list[bytes]) -> dict[str, np.ndarray | list[str]]:
        """Measures of each text and its different links.

        ``text`` and ``pair`` (a's id times the size of b, plus b's id) name a link, and
        ``times`` says how often it occurs there.
        """
        a, b = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in x]) for x in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(self.bytes_a[ids_a]), np.cumsum(self.bytes_b[ids_b])
        total = int(ends_a[-1]) if len(ends_a) else 0
        in_a, in_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        in_a[ends_a], in_b[ends_b] = True, True
        upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
        cuts = np.flatnonzero(in_a | in_b)  # each of these ends one overlap of a token of a and one of b
        shared = np.flatnonzero(in_a & in_b)
        last_a = np.cumsum(n_a)
        text_ends = np.where(last_a > 0, ends_a[last_a - 1], 0) if total else np.zeros(len(texts), np.int64)
        n_links = np.diff(np.searchsorted(cuts, text_ends, "right"), prepend=0)
        n_groups = np.diff(np.searchsorted(shared, text_ends, "right"), prepend=0)
        pairs = ids_a[upto_a[cuts] - in_a[cuts]] * self.size_b + ids_b[upto_b[cuts] - in_b[cuts]]
        key, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * (self.size_a * self.size_b) + pairs, return_counts=True)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "times": times,
                "groups": self._digests(ids_a, ids_b, ends_a, ends_b, shared, upto_a, upto_b, n_a + n_b),
                "text": key // (self.size_a * self.size_b), "pair": key % (self.size_a * self.size_b)}

    def _digests(self, ids_a, ids_b, ends_a, ends_b, shared, upto_a, upto_b, sizes) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty without tokens."""
        until_a, until_b = upto_a[shared], upto_b[shared]
        before_b = np.concatenate([[0], until_b])[np.searchsorted(shared, ends_a)]
        place_a = np.arange(len(ids_a)) + before_b
        place_b = np.arange(len(ids_b)) + until_a[np.searchsorted(shared, ends_b)]
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[place_a], ids[place_b] = ids_a, ids_b
        fields = self.names[ids]
        after = np.full(len(ids), ord(","), np.uint8)
        after[place_a[until_a - 1]], after[place_b[until_b - 1]] = ord("|"), ord(";")
        fields[:, -1] = after
        written = fields[fields != 0].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.name_sizes[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
        return [hashlib.sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _lists(owner: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list for each of ``n`` owners from values in the order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _encoded(a: bytes, b: bytes):
    """Rows for documents and, after the documents of each chunk, one row for the chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(a), PieceTokenizer(b))
        chunk, vector, others, size = TaskContext.get().partitionId() << 32, np.zeros(aligner.size_a, np.int64), [], 0
        kind = None

        def summary() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate([*others, np.empty(0, np.int64)]), return_counts=True)
            empty = {f.name: pa.nulls(1, f.type) for f in kind}
            mine = {"chunk": pa.array([chunk]), "vector": pa.array([vector.tobytes()]),
                    "chunk_pairs": pa.array([pairs], pa.list_(pa.int64())), "chunk_docs": pa.array([docs], pa.list_(pa.int64()))}
            return pa.RecordBatch.from_pydict(empty | mine, kind)

        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                texts = [data[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                found, n = aligner.align(texts), len(texts)
                of_a = found["pair"] // aligner.size_b
                same = aligner.same[of_a] == found["pair"] % aligner.size_b
                other = ~same
                rows = {
                    "chunk": pa.array(np.full(n, chunk)), "id": batch["id"].slice(first, n),
                    **{name: pa.array(found[name], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups_sha256": pa.array(found["groups"], pa.string()),
                    "same": _lists(found["text"][same], n, of_a[same], pa.int32()),
                    "same_times": _lists(found["text"][same], n, found["times"][same], pa.int64()),
                    "pairs": _lists(found["text"][other], n, found["pair"][other], pa.int64()),
                    "times": _lists(found["text"][other], n, found["times"][other], pa.int64()),
                    "vector": pa.nulls(n, pa.binary()), "chunk_pairs": pa.nulls(n, pa.list_(pa.int64())),
                    "chunk_docs": pa.nulls(n, pa.list_(pa.int64()))}
                out = pa.RecordBatch.from_pydict(rows)
                kind = out.schema
                yield out
                vector += np.bincount(of_a[same], minlength=aligner.size_a)
                others.append(found["pair"][other])
                size += len(found["pair"])
                if size > CHUNK_PAIRS:
                    yield summary()
                    chunk, others, size = chunk + 1, [], 0
                    vector[:] = 0
        if size:
            yield summary()

    return run


def encode_documents(docs: DataFrame, a: bytes, b: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's groups and links under the tokenizer files ``a`` (byte-level) and ``b`` (pieces).

    Null and empty texts, and texts that a tokenizer changes, have no tokens.
    """
    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col))).otherwise("")
    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return stored(rows.mapInArrow(_encoded(a, b), f"chunk long, id {kind}, {MEASURES}, {LINKS}, {CHUNKS}"), "encoded")


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for vector in batch["vector"]:
            total = total + np.frombuffer(vector.as_buffer(), np.int64)
    ids = np.flatnonzero(total)
    if len(ids) and not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["a", "docs"])


def link_counts(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids of a with the documents that link them to the same bytes, other pairs with theirs)."""
    same = encoded.where("vector is not null").select("vector").mapInArrow(_sum_vectors, "a long, docs long")
    chunks = encoded.where("vector is not null").select("chunk", F.arrays_zip("chunk_pairs", "chunk_docs").alias("links"))
    pairs = chunks.select("chunk", F.inline("links").alias("pair", "docs"))
    return same.groupBy("a").agg(F.sum("docs").alias("docs")), pairs


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    found, out = rows.toArrow(), np.zeros(size, np.int64)
    out[found[0].to_numpy()] = found[1].to_numpy()
    return out


def measure_links(encoded: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """One row per document: its measures, ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links whose pair has the highest count of all pairs of its
    first id; ``count_sum`` adds up the counts of all links.
    """
    same, pairs = link_counts(encoded)
    totals = stored(pairs.groupBy("pair").agg(F.sum("docs").alias("docs")), "pairs")
    by_bytes = _vector(same, size_a)
    best = np.maximum(by_bytes, _vector(totals.groupBy(F.expr(f"pair div {size_b}")).agg(F.max("docs")), size_a))
    shared = encoded.sparkSession.sparkContext.broadcast((by_bytes, best))

    def sums(table: pa.Table, name: str, values: np.ndarray) -> np.ndarray:
        ends = np.concatenate([[0], np.cumsum(table[name].combine_chunks().value_lengths().to_numpy())])
        return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

    def flat(table: pa.Table, name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy()

    def measure(counts: pa.Table, docs: pa.Table) -> pa.Table:
        by_bytes, best = shared.value
        known, docs_of = counts["pair"].to_numpy(), counts["docs"].to_numpy()
        order = np.argsort(known)
        same, pairs = flat(docs, "same"), flat(docs, "pairs")
        same_count = by_bytes[same]
        count = docs_of[order][np.searchsorted(known[order], pairs)] if len(pairs) else pairs
        n_best, count_sum = 0, 0
        for name, a, n in (("same", same, same_count), ("pairs", pairs // size_b, count)):
            times = flat(docs, "same_times" if name == "same" else "times")
            n_best = n_best + sums(docs, name, times * (n == best[a]))
            count_sum = count_sum + sums(docs, name, times * n)
        out = docs.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    kind = encoded.schema["id"].dataType.simpleString()
    wanted = pairs.select(F.col("chunk").alias("chunk_of_pair"), "pair").join(totals, "pair").select("chunk_of_pair", "pair", "docs")
    rows = encoded.where("vector is null").select("chunk", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                                                  "same", "same_times", "pairs", "times")
    return wanted.groupBy("chunk_of_pair").cogroup(rows.groupBy("chunk")).applyInArrow(
        measure, f"id {kind}, {MEASURES}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens line up under the byte-level and the piece vocabulary."""
    a, b = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    sizes = len(ByteTokenizer(a).token_bytes), len(PieceTokenizer(b).token_bytes)
    found = measure_links(encode_documents(read_table(spark, data_dir, "documents"), a, b), *sizes)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

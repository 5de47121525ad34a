"""Packing of documents into training sequences of several sizes, almost without padding.

A document's tokens, with an end token, go to the smallest window that holds them; longer
ones first fill whole windows of the largest size. Windows are filled from the largest
size down. What a document leaves free takes the longest of the shorter documents that
fit, and a last gap takes the first part of one that doesn't; its other part is packed
like a document of its own. At the end of a task, what can't fill a window goes into
sequences of the powers of two that add up to it.

Sequences are then dealt to step groups of about equal numbers of tokens, the largest
first, so that every training step costs about the same whatever sizes it mixes. Each task
packs its own rows, ``BLOCK_TOKENS`` at a time; nothing is shuffled.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tokens import ByteTokenizer, tokenizer_file
from courtline.llm.words import text_blocks
from courtline.sources.tables import read_table

WINDOWS = (256, 512, 1024, 2048)
END_TOKEN = 1
BLOCK_TOKENS = 2_000_000
STEP_TOKENS = 65_536

#: A part of a document: its length, the document's number and its first token there.
Piece = tuple[int, int, int]


def fill_windows(waiting: list[Piece], windows: tuple[int, ...] = WINDOWS) -> tuple[list[list[Piece]], list[Piece]]:
    """(full windows, the pieces that are too few for one)."""
    full, largest = [], windows[-1]
    short = []
    for length, doc, start in waiting:
        whole = length // largest * largest
        full += [[(largest, doc, start + i)] for i in range(0, whole, largest)]
        if length > whole:
            short.append((length - whole, doc, start + whole))
    short.sort()
    while short:
        window = [short.pop()]
        gap = next(w for w in windows if w >= window[0][0]) - window[0][0]
        while gap and short:
            fits = bisect_right(short, (gap + 1,))
            length, doc, start = short.pop(max(fits - 1, 0))
            if length > gap:
                insort(short, (length - gap, doc, start + gap))
                length = gap
            window.append((length, doc, start))
            gap -= length
        if gap:
            return full, window
        full.append(window)
    return full, []


def power_parts(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces, cut into sequences whose sizes are different powers of two, largest first."""
    total, parts, pieces = sum(p[0] for p in pieces), [], list(reversed(pieces))
    for bit in reversed(range(total.bit_length())):
        room = total & (1 << bit)
        if room:
            parts.append([])
        while room:
            length, doc, start = pieces.pop()
            if length > room:
                pieces.append((length - room, doc, start + room))
                length = room
            parts[-1].append((length, doc, start))
            room -= length
    return parts


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence; the groups' sums differ by one sequence at most."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    found = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + sizes[i], group))
        found[i] = group
    return found


def _packed(model: bytes, end_token: int, windows: tuple[int, ...]):
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(model)
        base = TaskContext.get().partitionId() << 33
        docs, waiting, sequence, step, size = [], [], base, base, 0

        def write(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence, step
            steps = step_groups([sum(p[0] for p in pieces) for pieces in sequences])
            columns = [[] for _ in names]
            for pieces, group in zip(sequences, steps, strict=True):
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = docs[doc]
                    row = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset, step + group)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            step += max(steps, default=-1) + 1
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            kind, doc_ids = batch["id"].type, batch["id"].to_pylist()
            for first, data, offsets in text_blocks(batch["text"]):
                texts = [data[i:j].tobytes().decode() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                for i, ids in enumerate(tokenizer.encode(texts)):
                    waiting.append((len(ids) + 1, len(docs), 0))
                    docs.append((doc_ids[first + i], np.array([*ids, end_token], "<u4")))
                    size += len(ids) + 1
                if size >= BLOCK_TOKENS:
                    full, left = fill_windows(waiting, windows)
                    yield write(full)
                    docs = [docs[doc] for _, doc, _ in left]
                    waiting = [(length, i, start) for i, (length, _, start) in enumerate(left)]
                    size = sum(p[0] for p in left)
        if waiting:
            full, left = fill_windows(waiting, windows)
            yield write(full + power_parts(left))

    return run


def pack_documents(docs: DataFrame, tokenizer: bytes, end_token: int = END_TOKEN, windows: tuple[int, ...] = WINDOWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``ids`` holds the piece's tokens as little-endian 32-bit numbers, ``start`` its first
    token within the document of ``doc_tokens`` tokens, ``offset`` its place in the sequence
    ``sequence_id``. Sequences with one ``step_id`` make up a training step. ``windows`` are
    powers of two in ascending order. A null or empty text is its end token alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    packed = rows.mapInArrow(_packed(tokenizer, end_token, windows), f"id {kind}, start long, length long, ids binary, "
                             "doc_tokens long, sequence_id long, offset long, step_id long")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document goes in sequences of at most 2048 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_id")

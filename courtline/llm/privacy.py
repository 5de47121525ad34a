"""Personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A word can
disclose them too: if it keeps turning up next to the same address, it stands for it.
How much a word tells about an entity is their pointwise mutual information over the
corpus, as a share of all that there is to know about the entity. Words above the
limit are reported as ``term`` wherever they stand, also in texts without the entity.

1. Every text is read once for its entities and the words around each of them.
2. Pairs of entity and word that are seen in too few different surroundings are dropped
   as chance.
3. A second reading counts the texts of the words that are left. Tasks get a bit array
   of fixed size to pick those words, and exact counts are joined afterwards. Everything
   is counted in different texts, so copies neither make evidence nor hide it.
4. A last reading marks the entities and every place of a word above the limit. Again
   a bit array picks the words, and a join leaves those that were meant.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.bloom import KeyFilter
from courtline.llm.storage import stored
from courtline.llm.words import SPACED, hash_words, words_of_texts
from courtline.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "term"]
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words on each side of an entity that may disclose it.
REACH = 5
MIN_SURROUNDINGS = 3
MIN_DISCLOSURE = 0.9
SLOT_BITS = 24
WORD = re.compile(r"[^ \t-\r]+")


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and start; matches of a kind don't overlap."""
    found, free = [], 0
    for m in EMAIL_DOMAIN.finditer(text):  # the name before the @ reaches back to the last address at most
        start = m.start()
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _hash(texts: list[str]) -> list[int]:
    """One hash for each text without spaces, as ``hash_words`` gives it."""
    data = [t.encode("utf-8", "replace") for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    return hash_words(np.frombuffer(b"".join(data), np.uint8), offsets, SPACED)[0].view(np.int64).tolist()


def _word_hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return hash_words(data, np.array([0, len(data)]), SPACED)[0].view(np.int64).tolist()


def mentions(text: str, entities: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Each entity with its surroundings and the words in them.

    Those are ``REACH`` whole words on each side. If an entity is part of a longer word, the
    pieces beside it, up to the next entity of its kind, count as words too.
    """
    if not entities:
        return
    spans = [m.span() for m in WORD.finditer(text)]
    hashes = _word_hashes(text)
    starts, ends = zip(*spans, strict=True)
    for i, (kind, start, end) in enumerate(entities):
        left = entities[i - 1][2] if i and entities[i - 1][0] == kind else 0
        right = entities[i + 1][1] if i + 1 < len(entities) and entities[i + 1][0] == kind else len(text)
        first, after = bisect_right(ends, start), bisect_left(starts, end)
        pieces = [(a, b) for a, b in ((max(starts[first], left), start), (end, min(ends[after - 1], right))) if a < b]
        near = [*range(max(0, first - REACH), first), *range(after, min(len(spans), after + REACH))]
        if near or pieces:
            value = text[start:end].lower() if kind < 2 else _digits(text[start:end])
            cut = [text[a:b] for a, b in pieces]
            entity, around, *own = _hash([f"{kind}:{value}", "|".join([*(str(hashes[w]) for w in near), *cut]), *cut])
            found = [(hashes[w], *spans[w]) for w in near] + [(h, *p) for h, p in zip(own, pieces, strict=True)]
            yield {"entity": entity, "around": around, "terms": [dict(zip(("term", "start", "end"), x, strict=True)) for x in found]}


SPANS = "array<struct<kind: int, start: int, end: int>>"
TERMS = "array<struct<term: long, start: int, end: int>>"
MENTIONS = f"array<struct<entity: long, around: long, terms: {TERMS}>>"
TERM = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _mentions(texts: pa.Array) -> pa.Array:
    mention = pa.struct([("entity", pa.int64()), ("around", pa.int64()), ("terms", pa.list_(TERM))])
    return pa.array([list(mentions(t, find_entities(t))) for t in texts.to_pylist()], pa.list_(mention))


def _slots(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def term_slots(terms: DataFrame) -> Broadcast:
    """A bit array that tells tasks which words may be among ``terms``."""
    slots = terms.select(F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots] = True
    return terms.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def text_counts(docs: DataFrame, hashes: DataFrame, terms: DataFrame, text_col: str) -> DataFrame:
    """(term, texts): in how many different texts of ``docs`` each of ``terms`` occurs.

    ``hashes`` has the hash of each row's text. Only texts that may have copies are told
    apart by it; the others are added up at once.
    """
    packed = term_slots(terms)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            single, copied = [np.empty(0, np.uint64)], {}
            for words, copy in zip(words_of_texts(batch["text"], SPACED), batch["copy"].to_pylist(), strict=True):
                if copy is None:
                    single.append(np.unique(words[wanted[_slots(words)]]))
                elif copy not in copied:
                    copied[copy] = np.unique(words[wanted[_slots(words)]])
            terms, n = np.unique(np.concatenate(single), return_counts=True)
            found = np.concatenate([terms, *copied.values()]).view(np.int64)
            copies = [None] * len(terms) + [c for c, words in copied.items() for _ in words]
            n = np.concatenate([n, np.ones(len(found) - len(n), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(copies, pa.int64()), pa.array(n)], ["term", "copy", "n"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    copied = KeyFilter(hashes, "text", min_rows=2).may_have(F.col("hash"))
    texts = docs.select(text.cast("binary").alias("text"), F.xxhash64(text).alias("hash"))
    found = texts.select("text", F.when(copied, F.col("hash")).alias("copy")).mapInArrow(pick, "term long, copy long, n long")
    found = found.groupBy("term", "copy").agg(F.sum("n").alias("n"))
    counts = found.groupBy("term").agg(F.sum(F.when(F.col("copy").isNull(), F.col("n")).otherwise(1)).alias("texts"))
    return counts.join(terms, "term", "left_semi")


def term_places(text: str, words: np.ndarray, entities: list[tuple[int, int, int]], wanted: np.ndarray) -> set[tuple[int, int, int]]:
    """(term, start, end) of the words of a text, and of the pieces beside its entities, with a wanted slot."""
    near = [tuple(t.values()) for m in mentions(text, entities) for t in m["terms"]]
    places = {t for t, hit in zip(near, wanted[_slots(np.array([t[0] for t in near], np.int64))], strict=True) if hit}
    hits = np.flatnonzero(wanted[_slots(words)])
    if len(hits):
        spans = [m.span() for m in WORD.finditer(text)]
        places |= {(h, *spans[i]) for i, h in zip(hits.tolist(), words[hits].view(np.int64).tolist(), strict=True)}
    return places


def marked(text: Column, terms: DataFrame) -> Column:
    """A struct of the text's entities, ``spans``, and of all words that may be among ``terms``, ``places``."""
    packed, any_term = term_slots(terms), not terms.isEmpty()
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"spans: {SPANS}, places: {TERMS}")
    def mark(texts: pa.Array) -> pa.Array:
        plain = texts.to_pylist()
        entities = [find_entities(t) for t in plain]
        places = [()] * len(plain)
        if any_term:
            wanted = np.unpackbits(packed.value).view(bool)
            words = words_of_texts(texts.cast(pa.binary()), SPACED)
            places = [term_places(t, w, e, wanted) for t, w, e in zip(plain, words, entities, strict=True)]
        return pa.array([{"spans": [dict(zip(("kind", "start", "end"), x, strict=True)) for x in e],
                          "places": [dict(zip(("term", "start", "end"), x, strict=True)) for x in p]}
                         for e, p in zip(entities, places, strict=True)], pa.struct([("spans", pa.list_(span)), ("places", pa.list_(TERM))]))

    return mark(text)


def disclosing_terms(docs: DataFrame, read: DataFrame, text_col: str, min_disclosure: float) -> DataFrame:
    """(entity, term) pairs of which the term tells at least ``min_disclosure`` of the entity.

    ``read`` has the hash of each row's text and the mentions in it. With shares p of all
    different texts, the disclosure is log(p(entity, term) / (p(entity) p(term))) / -log p(entity).
    """
    seen = read.select("text", F.explode("mentions").alias("m")).select("text", "m.*")
    entities = seen.groupBy("entity").agg(F.countDistinct("text").alias("places"))
    pairs = seen.select("text", "entity", "around", F.explode("terms.term").alias("term")).groupBy("entity", "term").agg(
        F.countDistinct("text").alias("together"), F.countDistinct("around").alias("surroundings"))
    pairs = stored(pairs.where(F.col("surroundings") >= MIN_SURROUNDINGS), "pairs")
    hashes = read.select("text")
    counts = text_counts(docs, hashes, pairs.select("term").distinct(), text_col)
    total = F.lit(float(max(2, hashes.distinct().count())))
    told = F.log(F.col("together") * total / (F.col("places") * F.greatest("texts", "together")))
    known = F.greatest(F.log(total / F.col("places")), F.lit(1e-9))
    return pairs.join(entities, "entity").join(counts, "term").where(told / known >= min_disclosure).select("entity", "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """(id, spans, terms), one row per row of ``docs``: entities, and words that disclose them.

    Spans are (kind, start, end), the kind a place in ``KINDS``; positions count characters
    from 0, the end is not included. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = stored(docs.select(F.xxhash64(text).alias("text"), F.arrow_udf(_mentions, MENTIONS)(text).alias("mentions")), "mentions")
    telling = stored(disclosing_terms(docs, read, text_col, min_disclosure).select("term").distinct(), "disclosing")
    found = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), marked(text, telling).alias("found"))
    found = stored(found.select("id", "row", "found.spans", "found.places"), "entities")
    places = found.select("row", F.explode("places").alias("t")).select("row", "t.*")
    span = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")
    terms = places.join(telling, "term", "left_semi").groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("terms"))
    return found.join(terms, "row", "left").select(F.col("id").alias(id_col), "spans", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, such as [email]; terms are removed.

    Where spans overlap, the first one counts.
    """
    names = F.array(*[F.lit(f"[{k}]" if k != "term" else "") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["kind"] + 1))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), piece.alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.concat("spans", "terms")).alias("spans"))

"""Token alignment, packing and the conversation trie, against plain Python versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.llm import alignment, packing, prefix_trie
from courtline.llm.tokens import ByteTokenizer, PieceTokenizer, tokenizer_file

DOCS = "doc_id int, text string, id string, chunk string, ids long"


@pytest.fixture(scope="module")
def tokenizers():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: odd characters, control strings, copies, empty, null and long ones."""
    texts = ["The quick brown fox", "The quick brown fox", "naïve 語 😀 \x00 tab\tend", "<|endoftext|> </s> <unk> <0x41>", "", None, " ", "a▁b",
             "\n\n  indented\n", "word " * 3000, " " * 1500 + "x", "uncharacteristically antidisestablishmentarian " * 40]
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate([*texts, texts[-1]])] + [(None, "The end", "x", "y", 1)], DOCS)


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True))


def plain_alignment(texts, a, b):
    """(measures, links, digest) of each text, from the overlap of every two tokens."""
    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        ids = [a.encode([whole.decode()])[0], b.encode([text])[0]] if text else [[], []]
        parts = [[t.token_bytes[i] for i in x] for t, x in zip((a, b), ids, strict=True)]
        if not text or any(b"".join(p) != whole for p in parts):
            found.append(((0, 0, 0), [], ""))
            continue
        in_a, in_b = map(spans, parts)
        links = [(ids[0][i], ids[1][j]) for j, (p, q) in enumerate(in_b) for i, (x, y) in enumerate(in_a) if x < q and p < y]
        cuts = sorted({y for _, y in in_a} & {q for _, q in in_b})
        groups = ["|".join(",".join(str(i) for i, (_, end) in zip(x, s, strict=True) if low < end <= high) for x, s in zip(ids, (in_a, in_b), strict=True))
                  for low, high in zip([0, *cuts[:-1]], cuts, strict=True)]
        found.append(((len(ids[0]), len(ids[1]), len(groups)), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


@pytest.mark.parametrize("chunk_pairs", [1, 2_000_000])
def test_alignment_equals_overlaps(spark, docs, tokenizers, monkeypatch, chunk_pairs):
    monkeypatch.setattr(alignment, "CHUNK_PAIRS", chunk_pairs)
    a, b = ByteTokenizer(tokenizers[0]), PieceTokenizer(tokenizers[1])
    rows = docs.where("doc_id is null or doc_id != 9").collect()  # the longest one takes too many comparisons
    plain = plain_alignment([r.text for r in rows], a, b)
    count = Counter(link for _, links, _ in plain for link in set(links))
    best = Counter()
    for (first, _), n in count.items():
        best[first] = max(best[first], n)
    want = sorted((str(r.doc_id), *sizes, len(links), digest, sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links))
                  for r, (sizes, links, digest) in zip(rows, plain, strict=True))
    encoded = alignment.encode_documents(docs.where("doc_id is null or doc_id != 9"), *tokenizers)
    got = alignment.measure_links(encoded, len(a.token_bytes), len(b.token_bytes)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == want


def test_alignment_of_no_documents(docs, tokenizers):
    assert alignment.measure_links(alignment.encode_documents(docs.limit(0), *tokenizers), 50257, 32000).count() == 0


@pytest.mark.parametrize("block_tokens", [100, 2_000_000])
def test_packed_pieces_make_up_all_documents(docs, tokenizers, monkeypatch, block_tokens):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block_tokens)
    tokenizer = ByteTokenizer(tokenizers[0])
    pieces = packing.pack_documents(docs, tokenizers[0]).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for row in docs.collect():
        parts = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist()
        assert ids == [*tokenizer.encode([row.text or ""])[0], packing.END_TOKEN]
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert not by_doc
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts]).tolist()
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1].bit_count() == 1
    assert packing.pack_documents(docs.limit(0), tokenizers[0]).count() == 0


def test_windows_prefer_whole_documents_and_steps_are_even():
    full, left = packing.fill_windows([(200, 0, 0), (56, 1, 0), (5000, 2, 0), (1000, 3, 0), (24, 4, 0)])
    # Two whole windows of the long document, its rest with the others, the 1000 with what fits best.
    assert full[:2] == [[(2048, 2, 0)], [(2048, 2, 2048)]]
    assert full[2] == [(1000, 3, 0), (24, 4, 0)]
    assert full[3][0] == (904, 2, 4096) and sum(p[0] for p in full[3]) == 1024 and (56, 1, 0) in full[3]
    assert sum(p[0] for window in [*full, left] for p in window) == 6280
    sizes = [2048] * 70 + [512] * 90 + [256] * 33
    totals = Counter()
    for size, group in zip(sizes, packing.step_groups(sizes), strict=True):
        totals[group] += size
    assert len(totals) == round(sum(sizes) / packing.STEP_TOKENS) and max(totals.values()) - min(totals.values()) <= 2048


def plain_nodes(talks):
    """All nodes from the members of every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def subtree(node):
        below = [subtree(child) for child in children[node]]
        text = len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * text

    found = []
    for node, of in members.items():
        ends = sorted(conv for conv, n in of if n == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        parent = min(members[node[:-1]])[0] if node else None
        found.append((min(of)[0], len(node), parent, len(of), len(children[node]), *subtree(node), digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bits", [0, 2, 12])
def test_trie_equals_plain_prefixes(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", block_bits)
    rng = np.random.default_rng(5)
    # Made-up talks from few turns, so that many begin alike; a common first turn and many copies.
    turn = [("user", "hi"), ("assistant", "hé"), ("user", "x" * 50), ("", ""), ("a", "1:b")]
    talks = [(i, tuple(turn[j] for j in rng.integers(0, 5, rng.integers(0, 7)))) for i in range(60)]
    talks += [(100 + i, (turn[0], turn[1], turn[2])) for i in range(40)] + [(7, (turn[0],)), (-3, ()), (500, tuple(turn[i % 2] for i in range(300)))]
    kind = "conv_id long, turns array<struct<role: string, text: string>>, path string, place string"
    rows = [(c, [(r or None, t or None) for r, t in turns] or None, "p", "q") for c, turns in talks]
    frame = spark.createDataFrame([*rows, (None, [("user", "hi")], "p", "q")], kind)
    got = [tuple(r) for r in prefix_trie.prefix_nodes(frame).collect()]
    assert sorted(got, key=str) == plain_nodes(talks)
    assert prefix_trie.prefix_nodes(frame.limit(0)).count() == 0

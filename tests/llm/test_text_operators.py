"""The corpus operators on small made-up rows, against plain Python versions."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import chat, decontamination, exact_dedup, language, mixing, near_dedup, privacy, quality, secrets, words
from courtline.llm.components import connected_components
from courtline.llm.storage import stored

DOCS = "doc_id long, text string, source string, row string, id string, copy string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd white space, empty and null ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(12)]
    near = [b.replace(b.split()[30], "CHANGED", 1) for b in base[:4]]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    return [*base, *near, base[0] + "\n", base[0].upper(), long, long + " more", "", " \t", None, None, "one two", "one  TWO", "é ß 語"]


def frame(spark, texts, repeat_last=True):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "r", "i", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] * repeat_last, DOCS)


def test_word_hashes_follow_words_not_texts():
    column = pa.array([b"One two", b"", b"tone\ttwo", b"one", "é one".encode()], pa.binary())
    got = [w.tolist() for w in words.words_of_texts(column, words.SPACED)]
    assert [len(w) for w in got] == [2, 0, 2, 1, 2]
    assert got[0][0] == got[3][0] == got[4][1] and got[0][1] == got[2][1] and got[2][0] != got[0][0]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (100, 101)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_exact_duplicates(spark, texts):
    docs = frame(spark, texts)
    rows = exact_dedup.duplicate_groups(docs).collect()
    bare = lambda t: "".join((t or "").split(None)) if (t or "").isascii() else (t or "").replace(" ", "")
    groups = {}
    for i, t in [*enumerate(texts), (len(texts) - 1, texts[-1])]:
        groups.setdefault(bare(t), []).append((-len(t or ""), i))
    assert len(rows) == len(texts) + 1 and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        group = groups[bare(texts[r.doc_id])]
        assert (r.keep_id, r.group_size) == (min(group)[1], len(group))
        assert r.text_sha256 == hashlib.sha256(bare(texts[r.doc_id]).encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = frame(spark, texts)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id) for r in rows)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [[1, 2, 3], [5, 5, 5], [None, None, None]])
def test_near_copies_go_whatever_their_ids(spark, texts, ids):
    rows = list(zip(ids, [texts[0], texts[12], texts[5]], strict=True))  # the second is a near copy of the first
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted([texts[0], texts[5]])


def test_labelled_texts_stay_within_their_bound(spark):
    docs = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    seen = []

    class Model(quality.AttentionModel):
        def fit(self, counts, sizes, bounds, marks):
            seen.append(len(marks))
            return self

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "AttentionModel", Model)
        quality.fit_quality(docs, labels)
        quality.fit_quality(docs, labels, max_bytes=10_500)
    assert seen == [50, 10]


def test_groups_in_blocks_keep_every_link(spark, monkeypatch):
    """Chains of copies that each differ a little from the last stay whole when dealt over many tasks."""
    start = [f"a{i}" for i in range(100)]
    chain = [" ".join([f"b{i}" for i in range(3 * n)] + start[3 * n :]) for n in range(25)]
    docs = frame(spark, chain, repeat_last=False)
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 300)
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_mix_meets_targets(spark, texts):
    docs = frame(spark, texts, repeat_last=False)
    rows = mixing.plan_mix(docs, seed=5).collect()
    again = mixing.plan_mix(docs.repartition(3), seed=5).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert len(rows) == len(texts)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) == sum(len((texts[r.doc_id] or "").split()) for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    mixed = mixing.mix_documents(docs, seed=5)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_full_sources_hand_on_their_share(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 970), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5, 2 in the order a, b, c, d, null: a, c and d stop at three times their size.
    assert got["a"] == 30 and got["c"] == 60 and got["d"] == 0
    assert got["b"] == pytest.approx(955) and got[None] == pytest.approx(955)


def test_benchmark_hits_equal_window_search(spark, monkeypatch):
    rng = random.Random(1)
    known = [f"w{i}" for i in range(6)]  # few words, so that windows repeat and overlap
    items = [" ".join(rng.choices(known, k=n)) for n in (16, 14, 13, 20, 6, 13)] + ["", None, "Zwölf, Boxkämpfer"]
    texts = [" ".join(rng.choices(known, k=80)) for _ in range(30)]
    texts += [f"x {items[0].upper()} y", f"{items[1]} z {items[3]}", "so zwölf boxkämpfer!", items[4], "", None, items[2][:-3]]
    cut = lambda t: "".join(c.lower() if c.isascii() else c for c in (t or "") if c.isalnum() or c == " ").split()
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (200_000, 30):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        for r in decontamination.benchmark_hits(frame(spark, texts), benchmark).collect():
            text, hit, seen = cut(texts[r.doc_id]), set(), set()
            for i, item in enumerate(map(cut, items)):
                size = min(13, len(item))
                windows = {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if item else set()
                for j in range(len(text) - size + 1):
                    if tuple(text[j : j + size]) in windows:
                        hit |= set(range(j, j + size))
                        seen.add(i)
            assert (r.hits.n_words, r.hits.n_hit, r.hits["items"]) == (len(text), len(hit), sorted(seen))


@pytest.mark.parametrize("limit", [1, 200_000])
def test_items_without_an_id_mark_words(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
    benchmark = spark.createDataFrame([(None, "one two three"), (4, "five six")], "item_id long, text string")
    docs = spark.createDataFrame([("One, two, three: four five six", 1), ("none", 2)], "text string, hits int")
    rows = [r.hits for r in decontamination.benchmark_hits(docs, benchmark).orderBy("text").collect()]
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [(6, 5, [4]), (1, 0, [])]


def test_passages_are_cut_and_contaminated_texts_dropped(spark):
    item = " ".join(f"q{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, [f"before, {item}! after.", "clean text", item + " w" * 400])
    hits = stored(decontamination.benchmark_hits(docs, benchmark), "hits")
    cut = {r.doc_id: r.t for r in hits.select("doc_id", decontamination.without_passages(F.col("text"), F.col("hits")).alias("t")).collect()}
    assert cut[0] == "before! after." and cut[1] == "clean text"
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_attention_gradients_and_learning():
    rng = np.random.default_rng(0)
    x, bounds = rng.normal(size=(7, quality.FEATURES)).astype(np.float32), np.array([0, 3, 4, 7])
    model, labels = quality.AttentionModel(), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.forward(x, bounds)["score"], 1 - s)))
    for name, gradient in model.gradients(x, bounds, labels).items():
        model.weights = {k: v.astype(float) for k, v in model.weights.items()}
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-4
        above = loss()
        model.weights[name][at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(gradient[at], rel=0.02)
        model.weights[name][at] += 1e-4


def test_quality_finds_the_bad_passage(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(["the", "house", "river", "walks", "slowly", "green"], k=150))
    junk = lambda: "".join(rng.choices("#$%&*!", k=500))
    texts = [good() + (junk() + good() if i % 2 else "") for i in range(120)] + ["", None]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(80)] + [(81, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.quality.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120)) and 0 <= scores[120] == scores[121] <= 1
    kept = quality.drop_low_quality(docs, model)
    assert kept.columns == docs.columns and {0, 2, 4} <= {r.doc_id for r in kept.collect()}
    untaught = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert quality.score_quality(docs, untaught).where("quality.score between 0 and 1").count() == docs.count()


def test_languages(spark):
    rng = random.Random(4)
    known = {"en": ["the", "river", "thought", "which", "with"], "de": ["der", "schön", "nicht", "fluß", "straße"]}
    rows = [(" ".join(rng.choices(known[x], k=40)), x) for x in ("en", "de") * 30] + [(None, "en"), ("", "de"), ("the", None)]
    models = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["which river", "NICHT schön", "123 !?", "", None, "жук", "the " * 50_000]
    got = {r.doc_id: r.language for r in language.identify_languages(frame(spark, texts), models).collect()}
    assert [got[i].lang for i in range(5)] == ["en", "de", "und", "und", "und"] and got[6].lang == "en"
    assert got[0].accepted is not None and not got[5].accepted and all(0 <= g.score <= 1 for g in got.values())
    # After two known symbols, all next ones together are certain.
    context = (ord("t") - 96) << 14 | (ord("h") - 96) << 7
    runs = context | np.arange(128)
    assert np.exp2(-models.entropies(runs, np.arange(129))[:, 1]).sum() == pytest.approx(1, abs=0.02)
    empty = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang for r in language.identify_languages(frame(spark, texts), empty).collect()} == {"und"}


def test_chat_rebuilds_and_reads_back(spark):
    tricky = "\\b ### user: </turn>\n\\\\h: #### </turn"  # made up to look like the template
    events = [  # a made-up log: a draft is regenerated, a question edited
        (1, 1, 1, "user", "message", "first"), (1, 2, 1, "user", "edit", tricky), (1, 3, 2, "assistant", "delta", "draft"),
        (1, 5, 2, "assistant", "delta", "Hel"), (1, 4, 2, "assistant", "regenerate", None), (1, 6, 2, "assistant", "delta", "lo " + tricky),
        (2, 1, 1, None, "message", None), (None, 1, 1, "odd: role", "message", "x")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    out = chat.format_conversations(log).select("conv_id", "segments", chat.formatted_text(F.col("segments")).alias("t"))
    rows = {r.conv_id: r for r in out.select("*", chat.read_turns(F.col("t")).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", tricky), ("assistant", "Hello " + tricky)]
    assert rows[1].t.count("</turn>") == 2 and rows[1].t.count("###") == 2
    assert [s.loss for s in rows[1].segments] == [False] * 4 + [True, False]
    assert [tuple(t) for t in rows[2].turns] == [("", "")] and rows[None].turns[0].role == "odd: role"
    assert chat.conversation_digests(log.limit(0)).count() == 0


def test_secrets_learn_from_known_ones(spark):
    rng = random.Random(6)
    code = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=32))
    name = lambda: "_".join(rng.choices(["read", "table", "count", "value", "window", "index"], k=5))
    lone = code()
    texts = [f"é password = '{code()}' then {name()} and {name()}" for _ in range(60)]  # made-up credentials
    texts += [f"see {lone} here", name(), "token: abc secret=abcdef", "AKIA" + "A1" * 8 + " " + "0f" * 12, "", None]
    found = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].known] == [("assign", 2, 46)]
    assert [(s.start, s.end) for s in found[60].random] == [(4, 36)] and not found[61].random
    assert [s.kind for s in found[62].known] == ["assign"] and [s.kind for s in found[63].known] == ["access", "hex"]
    assert not found[64].known and not found[65].known
    clean = frame(spark, texts).select("doc_id", secrets.redact(F.col("text"), secrets.known_secrets(F.col("text"))).alias("t"))
    assert {r.doc_id: r.t for r in clean.collect()}[62] == "token: abc [assign]"
    assert secrets.find_secrets(frame(spark, texts).limit(0)).count() == 0


def test_words_that_disclose_an_address(spark):
    rng = random.Random(8)
    filler = lambda k: " ".join(rng.choices([f"w{i}" for i in range(300)], k=k))
    # Made up: one unusual name always stands beside the same address.
    texts = [f"{filler(9)} Quillfeather a.q@mail.example.org {filler(9)}" for _ in range(8)]
    texts += [filler(30) for _ in range(200)] + ["call +1 (555) 010-9999 or 10.0.0.256, 10.0.0.25", "4111 1111 1111 1111", "", None]
    found = {r.doc_id: r for r in privacy.find_personal_data(frame(spark, texts)).collect()}
    for i in range(8):
        assert [texts[i][s.start : s.end] for s in found[i].spans] == ["a.q@mail.example.org"]
        assert [texts[i][s.start : s.end] for s in found[i].terms] == ["Quillfeather"]
    assert not any(found[i].terms for i in range(8, 212))
    assert [privacy.KINDS[s.kind] for s in found[208].spans] == ["ip", "phone"] and [s.kind for s in found[209].spans] == [2]
    spans = F.array(F.struct(F.lit(4).alias("kind"), F.lit(0).alias("start"), F.lit(3).alias("end")),
                    F.struct(F.lit(0).alias("kind"), F.lit(4).alias("start"), F.lit(9).alias("end")))
    assert spark.range(1).select(privacy.sanitise(F.lit("Bob b@c.d!"), spans)).first()[0] == " [email]!"
    assert privacy.find_personal_data(frame(spark, texts).limit(0)).count() == 0


def test_disclosing_words_are_marked_in_all_texts(spark):
    rng = random.Random(9)
    filler = lambda k: " ".join(rng.choices([f"w{i}" for i in range(300)], k=k))
    # Made up: the name also stands far from the address, and in a text without it.
    texts = [f"{filler(9)} Quillfeather a.q@mail.example.org {filler(9)}" for _ in range(8)]
    texts[0] += " é quillfeather"
    texts += [f"{filler(5)} Quillfeather {filler(5)}"] + [filler(30) for _ in range(300)]
    docs = frame(spark, texts)
    found = privacy.find_personal_data(docs)
    terms = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.terms] for r in found.collect()}
    assert terms[0] == ["Quillfeather", "quillfeather"] and terms[1] == terms[8] == ["Quillfeather"] and not any(terms[i] for i in range(9, 309))
    clean = docs.join(found, "doc_id").select(privacy.sanitise(F.col("text"), F.concat("spans", "terms")).alias("t"))
    assert not clean.where("lower(t) like '%quillfeather%'").count()


def test_copies_of_a_text_do_not_hide_disclosing_words(spark):
    rng = random.Random(10)
    filler = lambda k: " ".join(rng.choices([f"w{i}" for i in range(300)], k=k))
    # Made up: one of the texts with the name and the address has many copies.
    texts = [f"{filler(9)} Quillfeather a.q@mail.example.org {filler(9)}" for _ in range(5)]
    texts += texts[:1] * 60 + [filler(30) for _ in range(200)]
    found = {r.doc_id: r.terms for r in privacy.find_personal_data(frame(spark, texts)).collect()}
    assert all([texts[i][s.start : s.end] for s in found[i]] == ["Quillfeather"] for i in range(65))
    assert not any(found[i] for i in range(65, 265))


def test_surroundings_are_whole_words():
    link = "https://people.example.org/" + "x" * 300  # made up, as is the address
    text = f"a Quillfeather é c {link} d <a.q@mail.example.org>, e {link} f g h i"
    (found,) = privacy.mentions(text, privacy.find_entities(text))
    got = sorted((t["start"], text[t["start"] : t["end"]]) for t in found["terms"])
    assert [w for _, w in got] == ["Quillfeather", "é", "c", link, "d", "<", ">,", "e", link, "f", "g", "h"]
    assert {t["term"] for t in found["terms"] if t["end"] - t["start"] > 300} == set(privacy._hash([link]))


def test_rare_languages_have_limits_from_all_their_texts(spark):
    rng = random.Random(11)
    rows = [(f"the river {' '.join(rng.choices(['which', 'with', 'thought'], k=3))} {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", "en")
            for i in range(15_000)]
    rare = [" ".join(rng.choices(["schön", "nicht", "fluß", "straße", "über"], k=4)) for _ in range(12)]
    models = language.fit_languages(spark.createDataFrame(rows + [(t, "de") for t in rare], "text string, lang string"))
    found = list(models.identify(rare))
    assert all(lang == "de" and accepted for lang, _, _, accepted in found)
    assert models.usual[models.langs.index("de")] == max(bits for _, _, bits, _ in found)


def test_secret_positions_match_plain_regular_expressions(spark):
    """Random texts, one of them with thousands of matches, against Python's own search; all strings are made up."""
    rng = random.Random(5)
    pieces = ["token=", "api_key : '", "abc", "deadbeef" * 3, "AKIA" + "Z9" * 9, " ", "\n", "é", "😀", "x1", "Secret:", "0" * 23, "zz-"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)] + ["".join(rng.choices(pieces, k=9000)), ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.known]
           for r in rows.select("doc_id", secrets.known_secrets(F.col("text")).alias("known")).collect()}
    patterns = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for i, text in enumerate(texts):
        want = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
                for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(want)]
    assert len(got[300]) > 1000

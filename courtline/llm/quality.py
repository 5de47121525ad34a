"""Document quality by attention over passages (multiple-instance learning).

Labels belong to whole documents, though often only parts of a document are bad. Each
text is cut into passages, and each passage becomes a small vector: the frequencies of
its characters and of hashed character pairs, how varied they are and how long the text
is, then one layer of a network. A second,
gated layer learns from the document labels how much attention each passage gets, and
the score comes from the weighted sum of the passages.

The network is fitted with numpy on the driver, on at most ``MAX_LABELLED`` labelled
documents and ``MAX_BYTES`` of their texts, chosen by a hash of their ids. Every document is then scored whole, in its
own task. Null and empty texts count as one empty passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.splits import in_part
from courtline.llm.storage import shared_object, stored
from courtline.llm.words import text_blocks
from courtline.sources.tables import read_table

MAX_LABELLED = 6000
MAX_BYTES = 64 << 20
PASSAGE_BYTES = 400
PAIRS = 384
COUNTED = 128 + PAIRS
FEATURES = COUNTED + 2
HIDDEN, GATES = 24, 12
EPOCHS, BATCH, RATE = 30, 64, 3e-3
THRESHOLD = 0.3


def count_characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(counts in each passage, bytes of its text, first passage of each text and the end)."""
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sizes = np.diff(offsets)
    passage = np.repeat(bounds[:-1], sizes) + (np.arange(len(data)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    letter = np.minimum(data, 127).astype(np.int64)
    pair = (letter[:-1] * 131 + letter[1:]) * 40503 % 65521 % PAIRS
    seen = np.bincount(passage * COUNTED + letter, minlength=bounds[-1] * COUNTED)
    seen += np.bincount(passage[1:] * COUNTED + 128 + pair, minlength=bounds[-1] * COUNTED)
    return seen.astype(np.uint16).reshape(-1, COUNTED), np.repeat(sizes, counts), bounds


def passage_vectors(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    variety = (seen > 0).sum(1) / np.sqrt(seen.sum(1) + 1) / 4
    return np.column_stack([np.sqrt(seen / PASSAGE_BYTES), variety, np.log1p(sizes) / 8]).astype(np.float32)


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(passage vectors, first passage of each text and the end) of a block of texts."""
    seen, sizes, bounds = count_characters(data, offsets)
    return passage_vectors(seen, sizes), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage layer, gated attention and output weights."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"w": (FEATURES, HIDDEN), "v": (HIDDEN, GATES), "u": (HIDDEN, GATES), "a": (GATES,), "c": (HIDDEN,)}
        self.weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.weights["b"] = np.zeros(HIDDEN, np.float32)
        self.weights["d"] = np.zeros(1, np.float32)

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        p, starts, sizes = self.weights, bounds[:-1], np.diff(bounds)
        hidden = np.tanh(x @ p["w"] + p["b"])
        tanh, gate = np.tanh(hidden @ p["v"]), _sigmoid(hidden @ p["u"])
        raw = (tanh * gate) @ p["a"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(weight[:, None] * hidden, starts)
        return {"hidden": hidden, "tanh": tanh, "gate": gate, "attention": weight, "pooled": pooled,
                "score": _sigmoid(pooled @ p["c"] + p["d"])}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f, sizes = self.weights, self.forward(x, bounds), np.diff(bounds)
        error = (f["score"] - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * p["c"], sizes, axis=0)
        to_weight = (to_pooled * f["hidden"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * to_weight, bounds[:-1]), sizes)
        to_raw = f["attention"] * (to_weight - mean)
        to_tanh = to_raw[:, None] * p["a"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_raw[:, None] * p["a"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["attention"][:, None] * to_pooled + to_tanh @ p["v"].T + to_gate @ p["u"].T
        to_input = to_hidden * (1 - f["hidden"] ** 2)
        return {"w": x.T @ to_input, "b": to_input.sum(0), "v": f["hidden"].T @ to_tanh, "u": f["hidden"].T @ to_gate,
                "a": (f["tanh"] * f["gate"]).T @ to_raw, "c": f["pooled"].T @ error, "d": error.sum(keepdims=True)}

    def fit(self, seen: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Adam on documents in a random order; without documents, all scores stay near one half.

        The passages of document i are ``bounds[i]:bounds[i + 1]``. Only counts are held; the
        vectors of a batch are made when it is its turn.
        """
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(EPOCHS if len(labels) else 0):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), BATCH):
                chosen, step = order[i : i + BATCH], step + 1
                places = np.concatenate([np.arange(bounds[j], bounds[j + 1]) for j in chosen])
                ends = np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])
                found = self.gradients(passage_vectors(seen[places], sizes[places]), ends, labels[chosen])
                for k, g in found.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - RATE * move).astype(np.float32)
        return self


def counted_texts(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``count_characters`` of a whole binary column, in one array filled block by block."""
    lengths = pc.binary_length(texts).to_numpy()
    bounds = np.concatenate([[0], np.cumsum(np.maximum(1, -(-lengths // PASSAGE_BYTES)))]).astype(np.int64)
    seen, sizes, at = np.empty((bounds[-1], COUNTED), np.uint16), np.empty(bounds[-1], np.int64), 0
    for chunk in texts.chunks:
        for _, data, offsets in text_blocks(chunk):
            found = count_characters(data, offsets)
            end = at + len(found[1])
            seen[at:end], sizes[at:end], at = found[0], found[1], end
    return seen, sizes, bounds


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED,
                max_bytes: int = MAX_BYTES) -> AttentionModel:
    """A model of ``labels`` (id and 0 or 1; null labels are left out) for the texts of ``docs``."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), _bytes(F.col(text_col)).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select(
        F.xxhash64("id").alias("order"), F.monotonically_increasing_id().alias("row"), "text", "label")
    rows = stored(rows, "labelled")
    upto = F.sum("size").over(Window.orderBy("order", "row"))
    within = rows.select("order", "row", F.octet_length("text").alias("size")).withColumn("upto", upto).where(F.col("upto") <= max_bytes)
    found = rows.join(F.broadcast(within.select("row")), "row").select("text", "label").toArrow()
    found = found.sort_by([("text", "ascending"), ("label", "ascending")])  # the same for each run
    counts, marks = counted_texts(found["text"]), found["label"].to_numpy()
    del found  # the texts make room for the training
    return AttentionModel().fit(*counts, marks)


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", result: str = "quality") -> DataFrame:
    """Adds ``result``: score, passages and attention, the weight of the passage that counts most."""
    shared = shared_object(docs.sparkSession, model)
    kind = pa.struct([("score", pa.float64()), ("passages", pa.int64()), ("attention", pa.float64())])

    @F.arrow_udf("score double, passages long, attention double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_blocks(texts):
            x, bounds = encode_passages(data, offsets)
            f = shared().forward(x, bounds)
            most = np.maximum.reduceat(f["attention"], bounds[:-1])
            out.append(pa.StructArray.from_arrays([pa.array(f["score"].astype(float)), pa.array(np.diff(bounds)),
                                                   pa.array(most.astype(float))], fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return docs.withColumn(result, score(_bytes(F.col(text_col))))


def drop_low_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return score_quality(rows, model).where(F.col("quality.score") >= threshold).select("row.*")


def corpus_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """The model of the landed labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where(~in_part(F.col("doc_id"), 0, 5))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score."""
    scored = score_quality(read_table(spark, data_dir, "documents"), corpus_quality_model(spark, data_dir))
    score = F.col("quality.score")
    return scored.select("doc_id", in_part(F.col("doc_id"), 0, 5).alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"), F.col("quality.passages").alias("passages"))

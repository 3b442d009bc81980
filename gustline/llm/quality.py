"""Quality classifier learnt from trusted good texts and unlabelled web text.

Positive-unlabelled learning: the texts labelled good are the only labelled
examples the model sees; unlabelled texts are a mix of good and bad ones. With
the share of good texts in that mix (the class prior), the risk of a classifier
on bad texts follows from its risk on both sets. That estimate can fall below
zero when the model overfits, so its gradient is reversed there (the
non-negative risk).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.common import mix64, read_table
from gustline.llm.words import Texts, piece_hashes, split_pieces, text_runs, words_of

# Byte classes: lower case, upper case, digit, white space, common punctuation,
# other ASCII signs, bytes of non-ASCII characters.
CLASSES = 7
BYTE_CLASS = np.full(256, 5, np.int64)
BYTE_CLASS[[*range(ord("a"), ord("z") + 1)]] = 0
BYTE_CLASS[[*range(ord("A"), ord("Z") + 1)]] = 1
BYTE_CLASS[[*range(ord("0"), ord("9") + 1)]] = 2
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
BYTE_CLASS[[*b".,;:'\"()-?"]] = 4
BYTE_CLASS[0x80:] = 6

NEWLINE = np.zeros(256, bool)
NEWLINE[ord("\n")] = True
ACCEPTED = 0.3


def distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of different hashes in each text."""
    kept = np.unique(mix64(hashes + text.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)), return_index=True)[1]
    return np.bincount(text[kept], minlength=texts)


def features(texts: Texts) -> np.ndarray:
    """One row of measures per text: its mix of characters, word lengths and repetition."""
    n = len(texts.at) - 1
    length = np.diff(texts.at)
    text = np.repeat(np.arange(n), length)
    chars = np.bincount(text * CLASSES + BYTE_CLASS[texts.data], minlength=n * CLASSES).reshape(n, CLASSES)
    words = words_of(texts)
    count = np.diff(words.first)
    owner = words.text
    same = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
    starts, ends, first = split_pieces(texts, NEWLINE)
    lines = np.diff(first)
    line_text = np.repeat(np.arange(n), lines)
    some = np.maximum(count, 1)
    return np.column_stack(
        [
            chars / np.maximum(length, 1)[:, None],
            np.log1p(length),
            (length - chars[:, 3]) / some / 10,
            distinct(words.hashes, owner, n) / some,
            distinct(pairs, owner[:-1], n) / some,
            np.bincount(owner[1:][same], minlength=n) / some,
            distinct(piece_hashes(texts.data, starts, ends), line_text, n) / np.maximum(lines, 1),
            np.log1p(count / np.maximum(lines, 1)),
        ]
    )


FEATURES = CLASSES + 7


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Estimated probability that a text is good."""
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        w, b, v, c = self.layers
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w + b) @ v + c, -30, 30)))


UNDECIDED = Model(np.zeros(FEATURES), np.ones(FEATURES), (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 600, batch: int = 4096, seed: int = 7) -> Model:
    """Minimise the non-negative risk with a small network and the logistic loss.

    Large batches keep the noise of the estimated risk on bad texts below its size.
    """
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    params = [rng.normal(0, 1 / np.sqrt(p.shape[1]), (p.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in params], [np.zeros_like(x) for x in params]
    for step in range(1, steps + 1):
        xp, xu = p[rng.integers(len(p), size=batch)], u[rng.integers(len(u), size=batch)]
        x = np.concatenate([xp, xu])
        h = np.tanh(x @ params[0] + params[1])
        prob = 1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30)))
        # The loss of calling a text bad is -log(1 - prob), with slope prob.
        as_bad = -np.log1p(-np.minimum(prob, 1 - 1e-12))
        negative_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate([-prior * prob[:batch] / batch, prob[batch:] / batch])
        if negative_risk < 0:
            slope = -slope
        else:
            slope[:batch] += prior * (prob[:batch] - 1) / batch
        back = slope[:, None] * params[2] * (1 - h * h)
        for i, g in enumerate([x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]):
            g = g + params[i] / len(p)  # the fewer examples, the smoother the model
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            params[i] = params[i] - 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, (params[0], params[1], params[2], float(params[3][0])))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled.

    Above any score, the unlabelled texts hold at least all their good ones, so
    the ratio of both sets' shares above it is at least the class prior. It is
    read where that bound is tightest, sampling error included.
    """
    model = fit(positive, unlabelled, 0.5)
    good, mixed = model.score(positive), model.score(unlabelled)
    cuts = np.quantile(good, np.linspace(0.002, 0.5, 100))
    above, of_good = (np.array([(scores >= cut).mean() for cut in cuts]) for scores in (mixed, good))
    error = 2 / np.sqrt(len(mixed)) + 2 / np.sqrt(len(good))
    best = np.argmin((above + error) / of_good)
    return float(min(0.99, above[best] / of_good[best]))


def text_features(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Measures of a bounded number of texts, collected to fit a model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                yield pa.record_batch([pa.array(list(features(run)), pa.list_(pa.float64()))], ["x"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(measure, "x array<double>").toArrow()["x"]
    return np.array(rows.to_pylist(), float).reshape(-1, FEATURES)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, prior: float | None = None) -> Model:
    """Fit a model on about ``sample`` texts labelled good and as many of all ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``. Both samples are drawn by a hash of the id. ``prior`` is the
    share of good texts in ``docs``, estimated where it is not given. If none of
    ``docs`` is labelled good there is nothing to learn: every text scores 0.5.
    """
    labelled = max(1, labels.where("quality = 1").count())
    total = docs.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    good = labels.where((F.col("quality") == 1) & (share < sample / labelled)).select("doc_id").distinct()
    columns = docs.select("doc_id", "text")
    positive = text_features(columns.join(good, "doc_id", "left_semi"))
    unlabelled = text_features(columns.where(share < sample / max(total, 1)))
    if not len(positive) or not len(unlabelled):
        return UNDECIDED
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled) if prior is None else prior)


def score_quality(docs: DataFrame, model: Model, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is good, to the columns ``keep`` (default: all).

    NULL and empty texts get the model's score for a text without content. An
    input column named ``score`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "score"]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("score", T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, text):
                own = batch.slice(run.first, run.last - run.first)
                yield pa.record_batch([*(own.column(c) for c in kept), pa.array(model.score(features(run)))], [*kept, "score"])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(rate, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; labels of held-out documents are not used."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs.where(~held_out()), read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )

"""Document quality by co-training two classifiers that see different sides of a document.

One sees the content (which pairs of neighbouring bytes occur how often), the other the metadata and
layout (source, language, length, lines, shares of
character classes, stutter). Each is fitted on the labelled
documents; in every round it then labels all other documents, and the other one learns from those it is
sure of. Both are calibrated on labelled documents set aside, and their calibrated views are combined.

Every document is scored in every round, over its whole text. Only the rows that a classifier is fitted on
are bounded: ``MAX_LABELLED`` labelled documents, and of the sure ones a sample of about ``MAX_LESSONS``,
spread over sources and classes, so that a small source counts as much as a large one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, release_memory
from blockstats.llm.text_sets import TextBlock, split_words, text_blocks

MAX_LABELLED = 8000
MAX_LESSONS = 4000
SOURCE_BUCKETS = 1024
CONTENT_SIZE = 512
NAME_SIZE = 32
ROUNDS = 3
SURE = 0.95


def content_view(block: TextBlock) -> np.ndarray:
    """A row for each text: square roots of the shares of its hashed byte pairs."""
    data, rows = block.data.astype(np.int64), block.rows
    row = np.repeat(np.arange(rows), np.diff(block.offsets))
    pair = (data[:-1] * 1021 + data[1:] * 97) % CONTENT_SIZE
    inside = row[:-1] == row[1:]
    counts = np.bincount(row[:-1][inside] * CONTENT_SIZE + pair[inside], minlength=rows * CONTENT_SIZE)
    counts = counts.reshape(rows, CONTENT_SIZE)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def metadata_view(block: TextBlock, source: list, language: list) -> np.ndarray:
    """A row for each text: its hashed source and language names, length, lines, character classes
    and words said twice running."""
    data, rows = block.data, block.rows

    def total(mask):
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    length = np.maximum(np.diff(block.offsets), 1)
    lines = total(data == 10) + 1
    capital, small, digit = (data - np.uint8(65)) < 26, (data - np.uint8(97)) < 26, (data - np.uint8(48)) < 10
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    other = ~(capital | small | digit | space | (data >= 128))
    numbers = [np.log(length) / 10, np.log(lines) / 5, np.log(length / lines) / 5,
               *[total(mask) / length for mask in (capital, digit, space, other)]]
    words = split_words(data, block.offsets)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.unit[1:] == words.unit[:-1])
    numbers.append(np.bincount(words.unit[1:][again], minlength=rows) / np.maximum(np.bincount(words.unit, minlength=rows), 1))
    names = np.zeros((rows, NAME_SIZE))
    for column, values in enumerate((source, language)):
        place = [zlib.crc32(f"{column}:{v}".encode()) % NAME_SIZE for v in values]
        names[np.arange(rows), place] += 0.5
    return np.column_stack([*numbers, np.sqrt(np.column_stack(numbers[3:])), names])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 150,
                 balanced: bool = True) -> np.ndarray:
    """Coefficients (intercept last) of a logistic regression, by accelerated gradient steps.

    Works in the precision of ``x``, so that thousands of long rows take little of the driver's memory.
    ``balanced`` gives both classes the same total weight.
    """
    total = np.where(y > 0.5, weight[y > 0.5].sum(), weight[y <= 0.5].sum()) * 2 if balanced else weight.sum()
    y, balance = y.astype(x.dtype), (weight / np.maximum(total, 1e-9)).astype(x.dtype)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.column_stack([(x - mean) / spread, np.ones(len(x), x.dtype)])
    steepest = np.ones(x.shape[1], x.dtype)
    for _ in range(10):
        steepest = x.T @ (balance * (x @ (steepest / np.linalg.norm(steepest))))
    step = 3 / np.linalg.norm(steepest)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        gradient = x.T @ (balance * (_sigmoid(x @ ahead) - y)) + penalty * ahead
        moved = ahead - step * gradient
        ahead, w = moved + k / (k + 3) * (moved - w), moved
    raw = w[:-1].astype(float) / spread
    return np.append(raw, w[-1] - raw @ mean)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _logit(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """Coefficients of both views and of their calibrated combination; None where labels lack a class."""

    content: np.ndarray | None
    metadata: np.ndarray | None
    combination: np.ndarray | None

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row; without a fitted model every row counts as good."""
        if self.content is None:
            return np.ones(len(content))
        views = np.column_stack([_logit(self.content, content), _logit(self.metadata, metadata)])
        return _sigmoid(_logit(self.combination, np.clip(views, -20, 20)))


@dataclass
class Lessons:
    """Rows of one view with the labels that the other view's classifier gave them."""

    rows: np.ndarray
    labels: np.ndarray


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray,
             teach: Callable[[list[np.ndarray], float], list[Lessons]], rounds: int = ROUNDS) -> QualityModel:
    """Fits both views on labelled rows and on what they teach each other.

    ``teach`` takes the two classifiers and the share of good labels, and gives the lessons for each view.
    """
    held_out, fitted = np.arange(len(labels))[::4], np.flatnonzero(np.arange(len(labels)) % 4)
    if any(len(np.unique(labels[rows])) < 2 for rows in (held_out, fitted)):
        return QualityModel(None, None, None)
    views = [content, metadata]
    lessons = [Lessons(view[:0], labels[:0]) for view in views]
    for number in range(rounds + 1):
        models = [fit_logistic(np.concatenate([view[fitted], lesson.rows]), np.concatenate([labels[fitted], lesson.labels]),
                               np.concatenate([np.ones(len(fitted)), np.full(len(lesson.labels), 0.5)]))
                  for view, lesson in zip(views, lessons)]
        if number < rounds:
            lessons = teach(models, float(labels[fitted].mean()))
    calibration = np.clip(np.column_stack([_logit(m, v[held_out]) for m, v in zip(models, views)]), -20, 20)
    return QualityModel(*models, fit_logistic(calibration, labels[held_out], np.ones(len(held_out)), balanced=False))


def _views(batch: pa.RecordBatch):
    source, language = (batch.column(k).to_pylist() for k in ("source", "lang"))
    for block in text_blocks(batch.column("text")):
        rows = slice(block.first_row, block.first_row + block.rows)
        yield block, content_view(block), metadata_view(block, source[rows], language[rows])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the classifiers on ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality).

    Labels with a null id or quality are ignored; of several labels for one document the lowest holds.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(MAX_LABELLED).select("doc_id", F.col("quality").cast("double"))

    def measure(batches):
        for batch in batches:
            for block, content, metadata in _views(batch):
                yield pa.record_batch([batch.column("quality").slice(block.first_row, block.rows),
                                       _packed(np.column_stack([content, metadata]))], names=["quality", "view"])

    # at most MAX_LABELLED rows of two numbers
    chosen = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(known), "doc_id").drop("doc_id")
    rows = map_arrow(chosen, measure, "quality double, view binary").toPandas().sort_values(["view", "quality"])
    if rows.empty:
        return QualityModel(None, None, None)
    # equal views stay together, so that a copy rarely sits on both sides of the held-out split
    views = _unpacked(rows["view"])
    others = _spread(docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti"))
    model = co_train(views[:, :CONTENT_SIZE], views[:, CONTENT_SIZE:], rows["quality"].to_numpy(dtype=float),
                     lambda models, good: teach_each_other(others, models, good))
    release_memory()
    return model


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows.astype(np.float32)], pa.binary())


def _unpacked(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float32).reshape(len(column), -1)


def _spread(docs: DataFrame) -> DataFrame:
    """(text, source, lang, rank): a random number over the odds that give every source an equal part of the lessons.

    Documents with a rank below 1 are as many from each source, or all of a small one. Sources are counted by
    the buckets of a hash, so their sizes fit into the query and no text moves.
    """
    bucket = F.pmod(F.xxhash64("source"), F.lit(SOURCE_BUCKETS)).cast("int")
    sizes = {r["bucket"]: r["count"] for r in docs.groupBy(bucket.alias("bucket")).count().collect()}
    odds = F.expr(f"array({', '.join(str(float(sizes.get(k, 0) * len(sizes) / MAX_LESSONS)) + 'D' for k in range(SOURCE_BUCKETS))})")
    random = F.shiftrightunsigned(F.xxhash64(F.lit(6), "doc_id", "text"), 11) / float(1 << 53)
    return docs.select("text", "source", "lang", (random * F.get(odds, bucket)).alias("rank"))


def teach_each_other(docs: DataFrame, models: list[np.ndarray], good: float) -> list[Lessons]:
    """Scores all ``docs`` with both classifiers; what one is sure of is a lesson for the other.

    ``good`` is the expected share of good documents; the rarer class is drawn more often to make up for it.
    """

    def lessons(batches):
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            for block, *views in _views(batch):
                own = rank[block.first_row:block.first_row + block.rows]
                for k, model in enumerate(models):
                    p = _sigmoid(_logit(model, views[k]))
                    label = (p >= 0.5).astype(float)
                    drawn = own * 2 * np.where(label > 0, good, 1 - good)
                    take = np.flatnonzero((np.maximum(p, 1 - p) >= SURE) & (drawn < 1))
                    yield pa.record_batch([pa.array(np.full(len(take), 1 - k, np.int32)), pa.array(label[take]),
                                           pa.array(drawn[take]), _packed(views[1 - k][take])],
                                          names=["learner", "label", "rank", "view"])

    found = map_arrow(docs, lessons, "learner int, label double, rank double, view binary") \
        .orderBy("rank").limit(2 * MAX_LESSONS).toArrow()
    result = []
    for k in range(2):
        rows = found.filter(pc.equal(found["learner"], k)).sort_by([("rank", "ascending"), ("label", "ascending")])
        views = _unpacked(rows["view"].to_pylist()) if len(rows) else np.zeros((0, len(models[k]) - 1), np.float32)
        result.append(Lessons(views, rows["label"].to_numpy()))
    del found, rows
    release_memory()
    return result


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score``: the probability that the document is good.

    Null and empty texts are scored by their metadata. A null source or language is a value like any other.
    """
    columns = [c for c in docs.columns if c != "quality_score"]

    def score(batches):
        for batch in batches:
            scores = [model.score(content, metadata) for _, content, metadata in _views(batch)]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                  names=[*columns, "quality_score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return map_arrow(docs.select(columns), score, f"{schema}, quality_score double")


def classified_documents(spark, folder: str) -> DataFrame:
    """Quality score and verdict for every document of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))

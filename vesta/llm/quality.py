"""Text quality from positive and unlabelled examples.

Trusted good texts are the positives; the web crawl as a whole, good and bad, is the
unlabelled set. A linear model over the shape of a text (not its topic) minimises the
non-negative unbiased risk under the estimated share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm import flat_text as ft
from vesta.llm.common import bounded_sample
from vesta.llm.linear import calibrate, fit_positive_unlabelled

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[128:] = True
_STOP = np.isin(np.arange(256), list(b".,;:?'\"()-"))
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | ft.SPACE)
STEPS = 8


class Model(NamedTuple):
    """Bin edges of every measure and the weight of every bin; the bias comes last."""

    edges: np.ndarray
    weights: np.ndarray


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text: its length and the make-up of its characters, words and lines."""
    out = [np.zeros((0, 10))]
    for block in ft.blocks(texts):
        data, bounds = block.data, block.bounds
        words = ft.find_words(block)
        size = np.maximum(1, np.diff(bounds))
        count = np.diff(words.first)

        def share(mask: np.ndarray, limits: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(mask)][limits]) / np.maximum(1, of)

        code = ft.hash_words(block, words) if len(words.starts) else np.zeros(0, np.uint64)
        row = ft.document_of(words)
        again = np.zeros(len(code), bool)
        again[1:] = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((code, row))
        fresh = np.ones(len(code), bool)
        fresh[order[1:]] = (code[order][1:] != code[order][:-1]) | (row[order][1:] != row[order][:-1])
        marked = _SYMBOL[data[words.ends - 1]] if len(code) else again
        shout = _UPPER[data[words.starts]] & _UPPER[data[np.minimum(words.starts + 1, len(data) - 1)]] \
            if len(code) else again
        out.append(np.column_stack([
            np.log1p(count), np.diff(bounds) / np.maximum(1, count),
            *[share(kind[data], bounds, size) for kind in (_UPPER, _DIGIT, _STOP, _SYMBOL)],
            share(again, words.first, count), share(fresh, words.first, count),
            share(marked, words.first, count), share(shout, words.first, count)]))
    return np.concatenate(out)


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Thermometer code: one column per measure and edge, 1 where the measure exceeds it."""
    return (x[:, :, None] > edges[None]).reshape(len(x), -1).astype(float)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for row in measures(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), batch.column("quality"), pa.array(rows, pa.binary())],
            ["good", "quality", "vector"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> Model | None:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    Uses about ``per_class`` trusted positives and as many unlabelled rows; the class prior
    is the share of positives among all labels. Labels among the unlabelled rows serve only
    to calibrate the score. None without any positive.
    """
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = docs.select("doc_id").join(marks, "doc_id")
    prior = known.agg(F.avg("quality")).head()[0]
    if not prior:
        return None
    trusted = known.where("quality = 1").select("doc_id", F.lit(1).alias("good"))
    rows = (docs.select("doc_id", F.lit(0).alias("good"))).union(trusted)
    chosen = bounded_sample(rows, "good", per_class)
    sample = (docs.select("doc_id", "text").join(chosen, "doc_id").join(marks, "doc_id", "left")
              .select("good", "quality", "text")
              .mapInArrow(_measured, "good int, quality int, vector binary").toPandas()
              .sort_values(["good", "vector"]))
    x = np.frombuffer(b"".join(sample["vector"]), np.float64).reshape(len(sample), -1)
    good = sample["good"].to_numpy() == 1
    cuts = np.r_[np.linspace(0.02, 0.98, STEPS), 0.995]
    edges = np.quantile(x, cuts, axis=0).T
    binned = _binned(x, edges)
    weights = fit_positive_unlabelled(binned[good], binned[~good], min(float(prior), 0.99))
    checked = ~good & sample["quality"].notna().to_numpy()
    slope, shift = calibrate(binned[checked] @ weights[:-1] + weights[-1],
                             sample["quality"].to_numpy(float)[checked])
    weights *= slope
    weights[-1] += shift
    return Model(edges, weights)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: good likelier) for every whole text.

    Null and empty texts are scored as texts of no words. Without a model every score is
    0.5. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            if model is None:
                yield pa.array(np.full(len(batch), 0.5))
                continue
            x = _binned(measures(batch), model.edges)
            z = x @ model.weights[:-1] + model.weights[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.select("doc_id", F.arrow_udf(judge, "double")("text").alias("score"))

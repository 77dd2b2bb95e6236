"""Language identification in two steps: the family first, then the language.

Texts are seen as frequencies of three-byte runs, hashed to a fixed number of columns.
One linear separator per family picks the family; inside it, one-versus-one linear
support vector machines vote between languages that share most of their spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm import flat_text as ft
from vesta.llm.common import bounded_sample
from vesta.llm.linear import fit_svm

COLUMNS = 4096
#: ISO 639-1 codes by family. A language outside the table is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "sl", "bs"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "bn", "ur", "pa", "mr", "gu", "ne", "si"),
    "uralic": ("fi", "et", "hu"),
}


class Model(NamedTuple):
    """A weight column per separator; ``one[i]`` beats ``other[i]`` where it is positive."""

    weights: np.ndarray
    bias: np.ndarray
    families: list[list[str]]
    pairs: list[tuple[str, str]]


def family_of(language: str) -> str:
    return next((name for name, own in FAMILIES.items() if language in own), language)


def _columns(block: ft.Block) -> tuple[np.ndarray, np.ndarray]:
    """Column of the three-byte run at every byte, and the runs per document."""
    data = np.concatenate([ft.lower_ascii(block.data), np.zeros(2, np.uint8)]).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    column = (code * np.uint32(2654435761)) >> np.uint32(32 - 12)
    return column, np.diff(block.bounds)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in ft.blocks(batch.column("text")):
            column, sizes = _columns(block)
            for at, size in zip(block.bounds, sizes):
                counts = np.bincount(column[at:at + size], minlength=COLUMNS)
                rows.append((100 * counts / max(1, size)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())],
                                         ["lang", "vector"])


def fit_languages(labelled: DataFrame, per_language: int = 500) -> Model:
    """Fit on about ``per_language`` rows of each language in ``labelled(doc_id, text, lang)``."""
    sample = bounded_sample(labelled.where("text <> ''"), "lang", per_language)
    rows = (sample.select("lang", "text").mapInArrow(_vectors, "lang string, vector binary")
            .toPandas().sort_values(["lang", "vector"]))
    lang = rows["lang"].to_numpy(str)
    x = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(-1, COLUMNS)
    del rows
    names: dict[str, list[str]] = {}
    for language in sorted(set(lang)):
        names.setdefault(family_of(language), []).append(language)
    families = list(names.values())
    fitted = []
    for own in families:
        inside = np.isin(lang, own)
        fitted.append(fit_svm(x, np.where(inside, 1.0, -1.0)) if not inside.all()
                      else np.r_[np.zeros(COLUMNS), 1.0])
    pairs = [pair for own in families for pair in combinations(own, 2)]
    for one, other in pairs:
        both = (lang == one) | (lang == other)
        fitted.append(fit_svm(x[both], np.where(lang[both] == one, 1.0, -1.0)))
    w = np.array(fitted).reshape(-1, COLUMNS + 1)
    return Model((100 * w[:, :-1]).astype(np.float32), w[:, -1], families, pairs)


def _decide(margins: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence for each row of separator margins."""
    certain = 1 / (1 + np.exp(-2 * np.clip(margins, -15, 15)))
    n = len(model.families)
    family = margins[:, :n].argmax(axis=1)
    language = np.empty(len(margins), object)
    score = certain[np.arange(len(margins)), family]
    for i, own in enumerate(model.families):
        rows = np.flatnonzero(family == i)
        votes = np.zeros((len(rows), len(own)))
        for j, (one, other) in enumerate(model.pairs):
            if one in own:
                wins = certain[rows, n + j]
                votes[:, own.index(one)] += wins
                votes[:, own.index(other)] += 1 - wins
        best = votes.argmax(axis=1)
        language[rows] = np.array(own, object)[best]
        if len(own) > 1:
            score[rows] *= votes[np.arange(len(rows)), best] / (len(own) - 1)
    return language, score


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from whole texts.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing could be learned. Columns of those two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            found = [(np.zeros(0, object), np.zeros(0))]
            for block in ft.blocks(batch):
                if not model.families:
                    found.append((np.full(len(block.bounds) - 1, "und", object),
                                  np.zeros(len(block.bounds) - 1)))
                    continue
                column, sizes = _columns(block)
                margins = np.empty((len(sizes), len(model.bias)))
                for j, weight in enumerate(model.weights):
                    sums = np.r_[0.0, np.cumsum(weight[column], dtype=np.float64)]
                    margins[:, j] = np.diff(sums[block.bounds]) / np.maximum(1, sizes) + model.bias[j]
                found.append(_decide(margins, model))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([f[0] for f in found]), pa.string()),
                 pa.array(np.concatenate([f[1] for f in found]))], ["lang_pred", "score"])

    judge = F.arrow_udf(predict, "lang_pred string, score double")
    letters = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    plain = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return (docs.select(*plain, judge("text").alias("_judged"))
            .select(*plain, F.when(letters, F.col("_judged.lang_pred")).otherwise("und").alias("lang_pred"),
                    F.when(letters, F.col("_judged.score")).otherwise(0.0).alias("score")))

"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  Text that resembles the bad examples compresses better with
their dictionary.  The difference of the two compressed sizes, over their sum,
becomes a probability through a logistic curve fitted on labelled texts that
neither dictionary has seen.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table, slices, text_of

#: Texts are compressed in blocks of this many bytes, so that a long text is
#: measured against the dictionary and not against its own beginning.
BLOCK = 500
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the curve from size difference to the chance of a good text."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0


def _blocks(text: str) -> list[bytes]:
    content = text.encode("utf-8")
    return [content[i:i + BLOCK] for i in range(0, len(content), BLOCK)]


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few blocks for training, the blocks themselves."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-size:]


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL, **plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def size_difference(text: str, good: bytes, bad: bytes) -> float:
    """Compressed size with the bad dictionary less that with the good one, over
    their sum: positive for text like the good examples, 0 for an empty one."""
    with_good, with_bad, blocks = _compressor(good).compress, _compressor(bad).compress, _blocks(text)
    a = sum(len(with_good(b)) for b in blocks)
    b = sum(len(with_bad(b)) for b in blocks)
    return (b - a) / max(1, a + b)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through weighted points, with a slight pull
    of the slope towards 0 that keeps it finite when the classes separate fully."""
    if not len(x):
        return 0.0, 0.0
    scale = float(x.std()) or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    pull, w = np.diag([1e-2, 1e-3]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + pull,
                               design.T @ (weight * (y - p)) - pull @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", per_class: int = 2000, blocks_per_doc: int = 40,
                dictionary_bytes: int = 256_000) -> QualityModel:
    """Fit the classifier to ``labels``, which names documents and marks them 0 or 1.

    At most ``per_class`` documents of each class build its dictionary, with at
    most ``blocks_per_doc`` blocks from anywhere in the text; as many others fit the
    curve.  Both are chosen by a hash of the id.  The fit uses only the texts.
    In the curve each class weighs as much as all its labels, however few are drawn.
    Labels that are missing, or whose document is missing, are passed over.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).distinct()
    drawn = [known.where(F.col("_label") == c).orderBy(F.xxhash64("_id", F.lit(7)), "_id").limit(2 * per_class)
             for c in (0, 1)]
    # At most 4 * per_class rows, so the texts stay where they are.
    chosen = F.broadcast(drawn[0].union(drawn[1]).withColumn("_curve", F.pmod(F.xxhash64("_id"), F.lit(2)) == 1))
    sample = docs.select(F.col(doc_id).alias("_id"), text_of(text).alias("_text")).join(chosen, "_id")

    def blocks(batches):
        for batch in batches:
            for text, label in zip(batch["_text"], batch["_label"]):
                own = _blocks(text)
                picks = np.random.default_rng(len(own)).permutation(len(own))[:blocks_per_doc]
                yield pd.DataFrame({"label": label, "block": [own[i] for i in picks]})

    rows = sample.where(~F.col("_curve")).mapInPandas(blocks, "label int, block binary").collect()
    content = [sorted(bytes(r["block"]) for r in rows if r["label"] == c) for c in (0, 1)]
    model = QualityModel(good=_dictionary(content[1], dictionary_bytes), bad=_dictionary(content[0], dictionary_bytes))
    measured = _measured(sample.where("_curve"), model, ["_label"], "_text").toPandas()
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    weight = measured["_label"].map({c: max(1.0, n / (2 * per_class)) for c, n in counts.items()})
    slope, intercept = fit_curve(*(c.to_numpy(float) for c in (measured["difference"], measured["_label"], weight)))
    return QualityModel(model.good, model.bad, slope, intercept)


def _measured(docs: DataFrame, model: QualityModel, keep: list[str], text: str) -> DataFrame:
    """``keep`` and the size difference of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.good, model.bad))
    result = docs.select(*keep).schema.add("difference", "double")

    def run(batches):
        good, bad = shared.value
        for batch in batches:
            types = [batch.schema.field(c).type for c in keep]
            for rows in slices([batch], [*keep, "_text"], "_text"):
                *kept, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(kept, types)]
                    + [pa.array([size_difference(t, good, bad) for t in texts], pa.float64())], names=result.names)

    return docs.select(*keep, text_of(text).alias("_text")).mapInArrow(run, result)


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every whole text of ``docs``: the columns ``keep`` (default: all) and
    ``score``, the chance from 0 to 1 that the text would be labelled good.

    Missing and empty texts get the score of a text that neither dictionary
    compresses better.  Repeated rows get equal scores.  Columns named ``score``,
    ``difference`` or ``_text`` in ``keep`` are an error.
    """
    keep = docs.columns if keep is None else keep
    if clash := {"score", "difference", "_text"} & set(keep):
        raise ValueError(f"column names taken by the result: {sorted(clash)}")
    odds = F.lit(model.slope) * F.col("difference") + F.lit(model.intercept)
    return _measured(docs, model, keep, text).withColumn("score", 1 / (1 + F.exp(-odds))).drop("difference")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are kept for testing."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def fit_corpus_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier for a corpus, fitted without the labels kept for testing."""
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def score_corpus_quality(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score and class of every document, and whether its label was kept for testing."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_corpus_quality(docs, read_table(spark, source_dir, "labels")), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

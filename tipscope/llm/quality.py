"""Quality scores for documents: boosted trees over statistics of the text."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.hashing import chunks, text_bytes, word_hashes
from tipscope.llm.trees import FlatTrees, train

#: Statistics of a text, in the order in which the trees see them.
FEATURES = (
    "log characters",
    "log words",
    "bytes per word",
    "share of upper-case letters",
    "share of digits",
    "share of white space",
    "share of line breaks",
    "share of sentence ends",
    "share of commas",
    "share of exclamation and question marks",
    "share of bars and slashes",
    "share of other ASCII symbols",
    "share of bytes outside ASCII",
    "share of distinct words",
    "share of words that repeat the word before",
    "share of words that repeat the word three before",
    "share of distinct word pairs",
    "entropy of bytes",
)

_KINDS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "space": [0x20, *range(0x09, 0x0E)],
    "line": [0x0A],
    "end": b".",
    "comma": b",;:",
    "mark": b"!?",
    "bar": b"|/\\",
    "symbol": b"#$%&*+<=>@[]^_`{}~",
    "wide": range(128, 256),
    "letter start": range(192, 256),
}


def _distinct(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[fresh], minlength=rows)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; a null or empty text has zeros."""
    data, offsets = text_bytes(texts)
    parts = [_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in chunks(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    size = np.maximum(np.diff(offsets), 1)
    share = {name: counts[:, list(kind)].sum(axis=1) / size for name, kind in _KINDS.items()}
    words, first, _ = word_hashes(data, offsets)
    n_words = np.diff(first)
    many = np.maximum(n_words, 1)
    row = np.repeat(np.arange(rows), n_words)

    def repeats(gap: int) -> np.ndarray:
        same = (words[gap:] == words[:-gap]) & (row[gap:] == row[:-gap])
        return np.bincount(row[gap:][same], minlength=rows) / many

    pairs = (row[1:] == row[:-1]) if len(row) else np.zeros(0, bool)
    two = (words[1:] * np.uint64(3) + words[:-1])[pairs] if len(row) else words
    p = counts / size[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        entropy = -np.where(p > 0, p * np.log2(p), 0).sum(axis=1)
    inside = size * (1 - share["space"])
    columns = [
        np.log1p(np.diff(offsets)),
        np.log1p(n_words),
        np.where(n_words > 0, inside / many, 0),
        *(share[k] for k in ("upper", "digit", "space", "line", "end", "comma", "mark", "bar", "symbol", "wide")),
        _distinct(words, row, rows) / many,
        repeats(1),
        repeats(3),
        _distinct(two, row[1:][pairs], rows) / many if len(row) else np.zeros(rows),
        entropy,
    ]
    return np.stack(columns, axis=1)


def _held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``, the :data:`FEATURES` of its whole text, for every document.

    Written to the shared folder, so that fitting and scoring read the texts once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column("text"))
            flat = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel())
            yield pa.record_batch([batch.column("doc_id"), flat], names=["doc_id", "features"])

    return stored(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>"))


def fit_quality(described: DataFrame, labels: DataFrame) -> FlatTrees:
    """Learn ``quality`` from every labelled document outside the held-out fifth.

    ``described`` comes from :func:`describe`. The held-out fifth are the ids
    whose CRC-32 (of the id as text) is divisible by 5. An id that occurs
    several times in ``labels`` counts once for each row; rows without an id
    or a label are left out.
    """
    known = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    return train(described.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def score_quality(described: DataFrame, trees: FlatTrees, threshold: float = 0.3) -> DataFrame:
    """Score every document of ``described`` with fitted trees.

    Returns ``doc_id``, ``held_out`` (whether its label could not have been
    learnt from), ``score`` (0 to 1; higher means that a good document is
    likelier) and ``predicted`` (1 when the score reaches ``threshold``).
    Only the text counts. Null, empty and repeated rows are scored like any
    other; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            score = trees.score(rows.reshape(-1, len(FEATURES)))
            ids = batch.column("doc_id")
            held = pa.array([_held_out(i) for i in ids.to_pylist()], pa.bool_())
            yield pa.record_batch(
                [ids, held, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return described.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table, learnt from ``labels``."""
    described = describe(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return score_quality(described, fit_quality(described, spark.read.parquet(f"{data_dir}/labels.parquet")))

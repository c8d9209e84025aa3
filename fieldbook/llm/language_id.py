"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes; each filter's largest
response in a window feeds a softmax over the languages. The network is trained in numpy on labelled texts.
A text's score for a language is the mean over all its windows, so every part of a long text counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import hashed_sample, in_small_batches
from fieldbook.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
# Training texts (at most), and characters taken from each, from a place that its hash picks.
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 1000
EPOCHS = 6
BATCH = 64
# Windows taken through the network at once: their responses stay in the processor's cache.
CHUNK = 32


@dataclass
class ByteConvNet:
    """``tables[j]`` holds what a byte adds to each filter when it stands j places into it."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of zero-padded windows."""
        places = windows.shape[1] - len(self.tables) + 1
        out = self.tables[0][windows[:, :places]]
        for j, table in enumerate(self.tables[1:], 1):
            # Filters stand in order of width, the widest last: place j concerns the last ones only.
            out[:, :, -table.shape[1]:] += table[windows[:, j:j + places]]
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = [np.maximum(self.responses(windows[i:i + CHUNK]).max(1), 0) for i in range(0, len(windows), CHUNK)]
        return softmax(np.concatenate(pooled) @ self.dense + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def windows_of(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows that are zero-padded by the widest filter, and each text's number of windows."""
    counts = np.array([max(1, -(-len(t) // length)) for t in texts])
    padded = b"".join(t.ljust(n * length, b"\0") for t, n in zip(texts, counts.tolist()))
    cut = np.frombuffer(padded, np.uint8).reshape(-1, length)
    return np.pad(cut, ((0, 0), (0, max(WIDTHS) - 1))), counts


def train(texts: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 0) -> ByteConvNet:
    """Fit the network with Adam; only the bytes that gave a filter's largest response are moved.

    Without texts, the network knows no language and calls all texts undetermined.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels)) or [UNDETERMINED]
    net = ByteConvNet(
        languages,
        [rng.normal(0, 0.3, (256, FILTERS * sum(w > j for w in WIDTHS))).astype(np.float32) for j in range(max(WIDTHS))],
        rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if not texts:
        return net
    windows, counts = windows_of(texts)
    target = np.repeat([languages.index(x) for x in labels], counts)
    parameters = [*net.tables, net.dense, net.bias]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            x, y = windows[order[i:i + BATCH]], target[order[i:i + BATCH]]
            responses = net.responses(x)
            at = responses.argmax(1)
            peak = np.take_along_axis(responses, at[:, None], 1)[:, 0]
            pooled = np.maximum(peak, 0)
            error = softmax(pooled @ net.dense + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (peak > 0)
            slopes = []
            for j, table in enumerate(net.tables):
                slope, own = np.zeros_like(table), np.arange(table.shape[1])
                byte = np.take_along_axis(x, at[:, -table.shape[1]:] + j, 1)
                np.add.at(slope, (byte, own), back[:, -table.shape[1]:])
                slopes.append(slope)
            step += 1
            for p, g, m, s in zip(parameters, [*slopes, pooled.T @ error, error.sum(0)], mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "lang",
                    texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> tuple[list[bytes], list[str]]:
    """A bounded, repeatable sample of labelled texts: those with the smallest hashes of their ids."""
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    start = F.pmod(F.xxhash64(F.lit("place"), F.col(id_col)), F.greatest(F.lit(1), F.length(text) - chars)).cast("int") + 1
    part = F.substr(F.col(text), start, F.lit(chars)).alias("text")
    rows = hashed_sample(labelled, id_col, texts).select(part, F.col(label).alias("label")).collect()
    rows = sorted((r.text.encode(), r.label) for r in rows if any(map(str.isalpha, r.text)))
    return [text for text, _ in rows], [label for _, label in rows]


def predict(docs: DataFrame, net: ByteConvNet, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    A text that is null or has no letter is ``und`` with score 0. Columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def scores(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        best, score, i = [], [], 0
        while i < len(raw):
            size, first = 0, i
            while i < len(raw) and (i == first or size < 1 << 20):
                size += len(raw[i] or b"")
                i += 1
            windows, counts = windows_of([t or b"" for t in raw[first:i]])
            means = np.add.reduceat(net.probabilities(windows), np.cumsum(counts) - counts) / counts[:, None]
            best += [net.languages[k] for k in means.argmax(1)]
            score += means.max(1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    known: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # Called non-deterministic, as Spark would otherwise run the network once more for a filter on its result.
    found = in_small_batches(docs).withColumn("_found", scores.asNondeterministic()(text)).withColumn("_known", known)
    return (
        found.withColumn("lang_pred", F.when(F.col("_known"), F.col("_found.lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0))
        .drop("_found", "_known")
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame) -> ByteConvNet:
    """Train on documents that aren't held out, with the columns doc_id, text and lang."""
    return train(*labelled_sample(docs.where(~is_held_out())))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    found = predict(docs.select("doc_id", "text", is_held_out().alias("held_out")), fit(docs))
    return found.select("doc_id", "held_out", "lang_pred", "score")

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads fixed windows of UTF-8 bytes in both directions and labels every
position; a document's language is the one with the highest mean probability over all
its positions. It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.shingles import text_bytes, text_slices

SPAN = 64
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: an activation like tanh that costs less."""
    x /= 1 + np.abs(x)
    return x


@dataclass
class Direction:
    """One recurrent layer: input weights by byte (3h x 256), recurrent weights (3h x h) and output weights."""

    by_byte: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def states(self, spans: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
        """The hidden state after each row of ``spans`` (time x window), as (h x window)."""
        h = self.recurrent.shape[1]
        state = np.zeros((h, spans.shape[1]), np.float32)
        for now in spans:
            fed, back = self.by_byte.take(now, axis=1), self.recurrent @ state
            gates = _squash(fed[: 2 * h] + back[: 2 * h])
            keep, reset = 0.5 + 0.5 * gates[:h], 0.5 + 0.5 * gates[h:]
            fresh = _squash(fed[2 * h :] + reset * back[2 * h :])
            if trace is not None:
                trace.append((state, gates, keep, reset, fresh, back[2 * h :]))
            state = fresh + keep * (state - fresh)
            yield state

    def gradients(self, spans: np.ndarray, trace: list, errors: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of by_byte and recurrent, given the error at each state: backpropagation through time."""
        h = self.recurrent.shape[1]
        inputs, recurrent, later = [], np.zeros_like(self.recurrent), 0.0
        for (before, gates, keep, reset, fresh, back), error in zip(reversed(trace), reversed(errors)):
            error = error + later
            d_fresh = error * (1 - keep) * (1 - np.abs(fresh)) ** 2
            d_gates = np.concatenate([error * (before - fresh), d_fresh * back]) * 0.5 * (1 - np.abs(gates)) ** 2
            inputs.append(np.concatenate([d_gates, d_fresh]))
            through = np.concatenate([d_gates, d_fresh * reset])
            recurrent += through @ before.T
            later = error * keep + self.recurrent.T @ through
        flat, bytes_read = np.concatenate(inputs[::-1], axis=1), spans.ravel()
        return [np.stack([np.bincount(bytes_read, row, 256) for row in flat]).astype(np.float32), recurrent]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def _probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)

    def label(self, spans: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(position, language probabilities of each window there), last position first."""
        first = [self.forward.output @ s + self.bias for s in self.forward.states(spans)]
        for back, state in enumerate(self.backward.states(spans[::-1])):
            at = len(spans) - 1 - back
            yield at, self._probabilities(first[at] + self.backward.output @ state)

    def pooled(self, data: np.ndarray, offsets: np.ndarray, block: int = 2048) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; zeros for an empty text."""
        starts, owner, lengths = _windows(offsets)
        sums = np.zeros((len(starts), len(self.languages)))
        for i in range(0, len(starts), block):
            part = slice(i, i + block)
            for at, p in self.label(_spans(data, starts[part], lengths[part])):
                sums[part] += (p * (at < lengths[part])).T
        totals = np.stack([np.bincount(owner, column, len(offsets) - 1) for column in sums.T], axis=1)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def train_step(self, spans: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, in the order of ``parameters``."""
        traces: tuple[list, list] = ([], [])
        ahead = list(self.forward.states(spans, traces[0]))
        behind = list(self.backward.states(spans[::-1], traces[1]))[::-1]
        target = np.eye(len(self.languages), dtype=np.float32)[truth].T
        errors = [
            (self._probabilities(self.forward.output @ a + self.backward.output @ b + self.bias) - target) / spans.size for a, b in zip(ahead, behind)
        ]
        result = []
        for layer, states, seen, trace, ordered in (
            (self.forward, ahead, spans, traces[0], errors), (self.backward, behind, spans[::-1], traces[1], errors[::-1]),
        ):
            result += layer.gradients(seen, trace, [layer.output.T @ e for e in ordered])
            result.append(sum(e @ s.T for e, s in zip(errors, states)))
        return [*result, sum(e.sum(axis=1, keepdims=True) for e in errors)]

    def parameters(self) -> list[np.ndarray]:
        return [*(w for d in (self.forward, self.backward) for w in (d.by_byte, d.recurrent, d.output)), self.bias]


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and length of the windows that cover all texts."""
    sizes = np.diff(offsets)
    counts = -(-sizes // SPAN)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * SPAN
    return offsets[:-1][owner] + place, owner, np.minimum(sizes[owner] - place, SPAN)


def _spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The windows' bytes as (time x window); zeros after the end of a text."""
    time = np.arange(SPAN)[:, None]
    return np.where(time < lengths, data[np.minimum(starts + time, len(data) - 1)], 0)


def train(texts: list[str], languages: list[str], hidden: int = 8, steps: int = 400, batch: int = 512, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit a network on texts of known language by Adam steps on random windows."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    layers = [Direction(draw(3 * hidden, 256), draw(3 * hidden, hidden), draw(len(names), hidden)) for _ in range(2)]
    model = LanguageModel(names, *layers, np.zeros((len(names), 1), np.float32))
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, owner, lengths = _windows(offsets)
    if len(names) < 2 or not len(starts):
        return model
    truth = np.array([names.index(x) for x in languages])[owner]
    # Every language is drawn equally often.
    chance = 1 / np.bincount(truth, minlength=len(names))[truth]
    chance /= chance.sum()
    parameters = model.parameters()
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        pick = rng.choice(len(starts), batch, p=chance)
        for p, g, m, v in zip(parameters, model.train_step(_spans(data, starts[pick], lengths[pick]), truth[pick]), mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language, chosen by a hash of the id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang")).withColumn("place", place).where(F.col("place") <= per_language)
    sample = (
        known.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "text", chosen["lang"])
        .toPandas()
        .sort_values(["doc_id", "lang", "text"])
    )
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every row's whole text.

    Returns doc_id, language and probability (mean over the text's positions). A text that is
    null or has no letter is ``und`` with probability 0. Rows are judged one by one, so repeated
    rows give repeated results.
    """
    if not model.languages:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages, pa.string())
        for whole in batches:
            for batch in text_slices(whole, "text"):
                p = shared.value.pooled(*text_bytes(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("letters"), names.take(pa.array(p.argmax(axis=1))), pa.array(p.max(axis=1))],
                    ["doc_id", "letters", "language", "probability"],
                )

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"), F.col(text_col).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identified, f"doc_id {id_type}, letters boolean, language string, probability double").select(
        "doc_id",
        F.when(F.col("letters"), F.col("language")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("letters"), F.least("probability", F.lit(1.0))).otherwise(0.0).alias("probability"),
    )

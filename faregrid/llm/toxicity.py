"""Score texts for toxicity with two Kneser-Ney language models.

One model learns from toxic documents, one from ordinary ones. Both know how likely a word is after the
word before it, fall back on how many different words it follows in their class, and from there on counts shared
by all documents, so an expression too rare to judge says nothing. A text's evidence is its log-likelihood
ratio over the square root of its number of words, because that is how far chance alone takes the ratio. A logistic
curve fitted on labelled documents that the models have not seen turns evidence into a score from 0 to 1.

Words are counted once in all documents. Only those that one class has more often than chance allows are then
followed up with the words before them, which keeps the counts of word pairs small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.shingles import text_slices
from faregrid.operators.broadcast import broadcast_if_small
from faregrid.sources.tables import ensure_checkpoint_dir

#: A run of letters, and letters of scripts that put no spaces between words.
WORD = re.compile(r"[^\W\d_]+")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
DISCOUNT = 0.75
#: Entries that a task counts before it passes them on.
HELD = 200_000
#: Logit of every text when there is nothing to learn from.
UNKNOWN = -1.0


def words_of(text: str | None) -> list[str]:
    """Words in lower case; a run in a script without spaces gives all its overlapping pairs of characters."""
    text = (text or "").lower()
    words = WORD.findall(text)
    if text.isascii() or not UNSPACED.search(text):
        return words
    return [
        part for word in words
        for part in ([word[i : i + 2] for i in range(max(len(word) - 1, 1))] if UNSPACED.search(word) else [word])
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) of words, what pairs add to them, and the score's curve."""

    words: dict[str, float]
    pairs: dict[tuple[str, str], float]
    slope: float = 1.0
    offset: float = UNKNOWN

    def evidence(self, text: str | None) -> float:
        """The text's log-likelihood ratio over the square root of its length; 0 for a text without words."""
        words = words_of(text)
        if self.words.keys().isdisjoint(words):
            return 0.0
        total = sum(map(self.words.get, words, repeat(0.0)))
        if self.pairs:
            total += sum(map(self.pairs.get, zip(["", *words[:-1]], words), repeat(0.0)))
        return total / len(words) ** 0.5


def _tuning_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """(_id, toxic): equally many documents of each class in hash order, from those kept for tuning if both classes are there."""
    for rows in (labelled.where("tune"), labelled):
        counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
        size = min(per_class, counts.get(0, 0), counts.get(1, 0))
        if size:
            break
    chosen = [rows.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(size) for label in (0, 1)]
    return chosen[0].unionByName(chosen[1]).select("_id", "toxic")


def _counted(batches: Iterator[pa.RecordBatch], items, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """For each item of the texts: the number of toxic, ordinary and other texts with it. A few texts are held at a time."""
    seen: dict[object, list[int]] = {}

    def passed_on() -> pa.RecordBatch:
        keys = [pa.array(part, pa.string()) for part in (zip(*seen) if len(columns) > 1 else [seen])] if seen else [pa.array([], pa.string())] * len(columns)
        counts = np.array(list(seen.values()), np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([*keys, *map(pa.array, counts)], [*columns, "ordinary", "toxic", "other"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            counters = (Counter(), Counter(), Counter())
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                counters[label].update(items(words_of(text)))
            for label, counter in enumerate(counters):
                for key, n in counter.items():
                    if key not in seen:
                        seen[key] = [0, 0, 0]
                    seen[key][label] += n
            if len(seen) > HELD:
                yield passed_on()
                seen.clear()
    yield passed_on()


def _beyond_chance(share: Column, doubt: float) -> Column:
    """Whether the toxic part of the labelled texts is off ``share`` by more than ``doubt`` standard deviations.

    Chance reaches further above the mean the rarer one class is, so the bound allows for the skewness.
    """
    n = F.col("toxic") + F.col("ordinary")
    lean = (doubt**2 - 1) / 6 * (1 - 2 * share)
    return F.abs(F.col("toxic") - n * share - lean) > doubt * F.sqrt(n * share * (1 - share))


def _discounted(count: str, part: Column | float, total: Column | float, fallback: Column) -> Column:
    """A Kneser-Ney estimate: the discounted count over its class's part of the total, plus what is fallen back on."""
    return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / (part * total) + fallback


def _kneser_ney(texts: DataFrame, min_texts: int, doubt: float, min_ratio: float) -> ToxicityModel:
    """Log ratios of the two models from texts with toxic (1), ordinary (0) or other (2) in column toxic.

    Words and pairs in fewer than ``min_texts`` contexts, differences between the classes within ``doubt`` standard deviations
    and log ratios below ``min_ratio`` come from topics, names and copies that one class happens to have more of;
    the shared counts stand for them, so they count as 0. All that is left makes up the model.
    """
    counts = [F.sum(c).cast("long").alias(c) for c in ("toxic", "ordinary", "other")]
    schema = "ordinary long, toxic long, other long"
    words = (
        texts.mapInArrow(lambda batches: _counted(batches, set, ["word"]), f"word string, {schema}").groupBy("word").agg(*counts).checkpoint()
    )
    labelled = F.col("toxic") + F.col("ordinary")
    total = words.agg(*counts, F.count_if(labelled > 0).alias("kinds")).first()
    if not total["toxic"] or not total["ordinary"]:
        return ToxicityModel({}, {})
    seen = total["toxic"] + total["ordinary"]
    share = total["toxic"] / seen

    telling = words.where((labelled >= min_texts) & _beyond_chance(F.lit(share), doubt))
    followed = texts.sparkSession.sparkContext.broadcast(frozenset(row["word"] for row in telling.select("word").collect()))

    def pairs_of(words: list[str]) -> set[tuple[str, str]]:
        known = followed.value
        return set() if known.isdisjoint(words) else {(h, w) for h, w in zip(["", *words[:-1]], words) if w in known}

    pairs = (
        texts.mapInArrow(lambda batches: _counted(batches, pairs_of, ["before", "word"]), f"before string, word string, {schema}")
        .groupBy("before", "word").agg(*counts).checkpoint()
    )
    # A word counts once for each different word before it, so copied passages do not make it frequent.
    kinds = pairs.groupBy("word").agg(*[F.count_if(F.col(c) > 0).alias(c) for c in ("toxic", "ordinary")], F.count("*").alias("everywhere"))
    shared = DISCOUNT * total["kinds"] / seen * F.col("everywhere") / (seen + total["other"])
    ratios = (
        kinds.where((labelled >= min_texts) & _beyond_chance(F.lit(share), doubt))
        .withColumns({"p_toxic": _discounted("toxic", share, seen, shared), "p_ordinary": _discounted("ordinary", 1 - share, seen, shared)})
        .select("word", "p_toxic", "p_ordinary", F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("ratio"))
        .where(F.abs("ratio") >= min_ratio)
        .checkpoint()
    )
    before = words.select(F.col("word").alias("before"), labelled.alias("n"))
    p_toxic = _discounted("toxic", share, F.col("n"), DISCOUNT * F.col("p_toxic"))
    p_ordinary = _discounted("ordinary", 1 - share, F.col("n"), DISCOUNT * F.col("p_ordinary"))
    extra = (
        pairs.where((labelled >= min_texts) & _beyond_chance(F.lit(share), doubt)).join(ratios, "word").join(before, "before")
        .select("before", "word", (F.log(p_toxic / p_ordinary) - F.col("ratio")).alias("extra"))
        .where(F.abs("extra") >= min_ratio)
    )
    return ToxicityModel(
        {row["word"]: row["ratio"] for row in ratios.select("word", "ratio").collect()},
        {(row["before"], row["word"]): row["extra"] for row in extra.collect()},
    )


def _fit_curve(x: np.ndarray, toxic: np.ndarray, ordinary_weight: float) -> tuple[float, float]:
    """Slope and offset of a lightly regularized logistic curve, by Newton steps on scaled evidence."""
    if len(set(toxic.tolist())) < 2:
        return 1.0, UNKNOWN
    scale = float(x.std()) or 1.0
    design = np.c_[x / scale, np.ones(len(x))]
    weight = np.where(toxic == 1, 1.0, ordinary_weight)
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (weight * (toxic - p)) - ridge @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    per_class: int = 5000, min_texts: int = 5, doubt: float = 3.0, min_ratio: float = 1.0, ordinary_weight: float = 4.0,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (id, toxic 0 or 1) marks.

    Rows with another label count as unlabelled, and an id with both labels as toxic. Every fifth labelled document is
    kept for the score's curve, which is fitted on at most ``per_class`` of each class. ``ordinary_weight`` says how much
    worse it is to reject an ordinary document than to pass a toxic one. The model holds every word and pair that tells the classes apart.
    Without labelled texts of both classes nothing can be learned, and every text scores below 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = (
        labels.where("toxic IN (0, 1)").groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("tune", F.pmod(F.xxhash64("_id"), F.lit(5)) == 0)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.join(broadcast_if_small(labelled.where("NOT tune")), F.col("doc_id") == F.col("_id"), "left")
    model = _kneser_ney(known.select("text", F.coalesce("toxic", F.lit(2)).alias("toxic")), min_texts, doubt, min_ratio)
    if not model.words:
        return model
    sample = texts.join(F.broadcast(_tuning_sample(labelled, per_class)), F.col("doc_id") == F.col("_id"))
    tuning = with_evidence(sample, model, "text").select("toxic", "evidence").toPandas()
    slope, offset = _fit_curve(tuning["evidence"].to_numpy(float), tuning["toxic"].to_numpy(int), ordinary_weight)
    return replace(model, slope=slope, offset=offset)


def with_evidence(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.evidence(text) for text in texts], dtype=float)

    return docs.withColumn("evidence", evidence(F.col(text_col)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) for every row; null and wordless texts have no evidence."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    logit = F.lit(model.slope) * F.col("evidence") + F.lit(model.offset)
    return with_evidence(rows, model, "text").select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        value = shared.value
        logits = np.array([value.evidence(text) for text in texts], float) * value.slope + value.offset
        return pd.Series(1 / (1 + np.exp(-logits)) < threshold)

    return docs.where(passes(F.col(text_col)))

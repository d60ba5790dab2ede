"""Toxic passages in texts: stretches of words that are far likelier in toxic documents than in clean ones.

Every word has log-odds, learnt from labelled documents with Dirichlet priors: a word is
expected to behave like the other words that begin alike until its own counts say
otherwise, so inflected forms and new compounds are judged by their stem.  One linear scan
finds all stretches whose summed log-odds cannot be raised by moving an end.  How high a
stretch has to score follows from the stretches in clean documents: their scores fall off
exponentially, which tells how many of a given score to expect by chance in a text of
some length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.llm.neighbour_quality import ASCII_WORD, WORD
from fuelgauge.session import ship_package, spread_rows

SLOTS = 1 << 20
WORDS_KEPT = 400_000
#: Beginnings of a word, in characters, that hand down what is known of them.
STEMS = (4, 6)
#: A word's prior weighs as much as so many documents.
PRIOR = 10.0
#: Standard deviations by which log-odds are brought nearer to 0.
DOUBT = 0.5
#: What each word of a stretch costs, so that it ends where toxic words get rare.
COST = 0.3
#: A repeated word is no new evidence within so many words.
MEMORY = 100

Passage = tuple[int, int, float]


def words_of(text: str | None) -> list[str]:
    text = text or ""
    return (ASCII_WORD if text.isascii() else WORD).findall(text.lower())


class _KeySlots(dict):
    """The table slots of a word's beginnings and of the word itself, from the shortest to the whole; keeps those seen."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        keys = [word[:n] for n in STEMS if n < len(word)] + [word + " "]
        slots = self[word] = tuple(zlib.crc32(k.encode("utf-8", "surrogatepass")) % SLOTS for k in keys)
        return slots


_KEY_SLOTS = _KeySlots()


class WordOdds(dict):
    """Log-odds of each word, less ``COST``.  ``counts[label]`` holds the documents of a label by slot.

    With ``left_out`` set to a label the odds are those without one document of that label
    that holds the word: what the others say of it.
    """

    def __init__(self, counts: np.ndarray, left_out: int | None = None):
        self.counts, self.left_out = counts, left_out
        total = counts.sum(axis=1, dtype=np.float64) + 1
        self.base = float(total[1] / total.sum())

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_KEPT:
            self.clear()
        share = self.base
        for slot in _KEY_SLOTS[word]:
            seen = [int(self.counts[0, slot]), int(self.counts[1, slot])]
            if self.left_out is not None:
                seen[self.left_out] = max(0, seen[self.left_out] - 1)
            toxic, clean = seen[1] + PRIOR * share, seen[0] + PRIOR * (1 - share)
            share = toxic / (toxic + clean)
        apart = math.log(toxic / clean) - math.log(self.base / (1 - self.base))
        # What the counts do not make sure is taken off.
        sure = max(0.0, abs(apart) - DOUBT * math.sqrt(1 / toxic + 1 / clean))
        odds = self[word] = math.copysign(sure, apart) - COST
        return odds


def passages(words: Sequence[str], odds: WordOdds) -> list[Passage]:
    """``(first word, past the last word, score)`` of every maximal scoring stretch, in one pass from left to right."""
    scores = np.fromiter(map(odds.__getitem__, words), np.float64, len(words))
    high, last = [], {}
    for i in np.flatnonzero(scores > 0).tolist():
        if i - last.get(words[i], -MEMORY - 1) <= MEMORY:
            scores[i] = -COST
        else:
            high.append(i)
        last[words[i]] = i
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # (start, end, sum before, sum after, nearest earlier stretch that starts lower): a stretch joins that one if it ends higher.
    found: list[tuple[int, int, float, float, int]] = []
    for i in high:
        start, end, before, after = i, i + 1, float(sums[i]), float(sums[i + 1])
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= after:
                found.append((start, end, before, after, at))
                break
            start, before, lower = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = lower
    return [(start, end, after - before) for start, end, before, after, _ in found]


class ToxicityModel:
    """Word counts of clean and toxic documents, and how passages score by chance."""

    def __init__(self, counts: np.ndarray, documents: Sequence[int]):
        self.odds = WordOdds(counts)
        self.threshold, self.decay, self.rate = 0.0, 1.0, 1.0
        self.slope, self.shift = 0.0, math.log((documents[1] + 1e-9) / (documents[0] + 1))

    def calibrate(self, labels: np.ndarray, sizes: np.ndarray, scores: Sequence[np.ndarray]) -> None:
        """Learn from labelled documents' lengths and passage scores, which must not rest on their own words."""
        clean = np.concatenate([np.zeros(0), *[s for s, label in zip(scores, labels) if not label]])
        if labels.any() and not labels.all():
            self.threshold = float(np.quantile(clean, 0.9)) if len(clean) else 0.0
            above = clean[clean > self.threshold]
            self.decay = 1 / max(float((above - self.threshold).mean()) if len(above) else 0.0, 0.05)
            self.rate = max(len(above), 1) / max(int(sizes[labels == 0].sum()), 1)
            x = np.array([self.surprise(s, n) for s, n in zip(scores, sizes)])
            self.slope, self.shift = _logistic(x, labels)

    def expected(self, score: float, size: int) -> float:
        """Log of how many passages of at least this score a clean text of ``size`` words has."""
        return math.log(self.rate * max(size, 1)) - self.decay * (score - self.threshold)

    def surprise(self, scores: Sequence[float], size: int) -> float:
        """How unlikely the best passages are together in a clean text, on a doubly logarithmic scale; 0 if they are not unusual."""
        best = total = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            above = -self.expected(score, size)
            if above <= 0:
                break
            total += above
            # The chance of r independent passages with this sum, and r choices of how many to count.
            chance = total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2)
            best = max(best, chance)
        return math.log1p(best)

    def score(self, text: str | None) -> float:
        """How likely the whole text is toxic, from 0 to 1."""
        words = words_of(text)
        x = self.surprise([s for _, _, s in passages(words, self.odds)], len(words)) if words and self.slope else 0.0
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * x + self.shift))))

    def significant(self, text: str | None, chance: float = 0.01) -> list[Passage]:
        """All passages of which a clean text of this length has fewer than ``chance``, by their words' places."""
        words = words_of(text)
        return [p for p in passages(words, self.odds) if self.slope and self.expected(p[2], len(words)) < math.log(chance)]


def _logistic(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the likelihood of label 1 given ``x``, with one made-up document of each label as a prior."""
    ones, zeros = labels.sum(), (labels == 0).sum()
    wanted = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    size = max(float(np.abs(x).max()), 1e-9)
    rows = np.stack([x / size, np.ones(len(x))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (wanted - p) - 1e-3 * at
        at = at + np.clip(np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope), -5, 5)
    return max(float(at[0]) / size, 1e-9), float(at[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample_rows: int = 40_000, calibration_rows: int = 10_000) -> ToxicityModel:
    """Learn word odds from at most ``sample_rows`` labelled documents, and chance scores from ``calibration_rows`` of them.

    Both are chosen by a hash of the id, so the same labels give the same model.  A document
    labelled twice counts as toxic if one label says so.  Null labels, and labels of missing
    documents, are left out.  Without toxic examples every text scores near 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__id")).agg((F.max(label_col) > 0).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
              .withColumn("__fine", F.xxhash64(F.lit(1), "__id")))
    # At most sample_rows ids are broadcast, so no text is shuffled; the chosen texts are kept for the second look.
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(
        "__label", "__fine", F.col(text_col).alias("__text")).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS + 1), np.int64)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = {slot for word in set(words_of(text.as_py())) for slot in _KEY_SLOTS[word]}
                counts[label, np.fromiter(held, np.int64, len(held))] += 1
                counts[label, SLOTS] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["slot", "clean", "toxic"])

    summed = (spread_rows(texts.select("__label", "__text")).mapInArrow(count, "slot bigint, clean bigint, toxic bigint")
              .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, SLOTS + 1), np.int32)
    counts[:, summed["slot"].to_numpy()] = summed["clean"].to_numpy(), summed["toxic"].to_numpy()
    model = ToxicityModel(counts[:, :SLOTS], counts[:, SLOTS].tolist())
    if not counts[:, SLOTS].all():
        return model
    shared = spark.sparkContext.broadcast(counts[:, :SLOTS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = [WordOdds(shared.value, left_out=label) for label in (0, 1)]
        for batch in batches:
            sizes, scores = [], []
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                sizes.append(len(words))
                scores.append([s for _, _, s in passages(words, odds[label])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(scores, pa.list_(pa.float64()))], ["label", "size", "scores"])

    share = min(1.0, calibration_rows / int(counts[:, SLOTS].sum()))
    tried = texts.where(F.pmod("__fine", F.lit(1 << 20)) < share * (1 << 20))
    measured = spread_rows(tried.select("__label", "__text")).mapInArrow(
        measure, "label int, size bigint, scores array<double>").toArrow()
    model.calibrate(measured["label"].to_numpy(), measured["size"].to_numpy(),
                    [np.array(s, float) for s in measured["scores"].to_pylist()])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   with_passages: bool = False) -> DataFrame:
    """``(id_col, score)`` for every row: how likely its whole text is toxic, from 0 to 1.

    With ``with_passages`` each row also has ``passages``, the texts of its significant
    passages as lower-cased words.  Null and empty texts, and texts without unusual
    passages, get the lowest score.  Repeated rows each get a row.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = spread_rows(docs.select(id_col, text_col))
    empty = rows.select(id_col).withColumn("score", F.lit(0.0))
    if with_passages:
        empty = empty.withColumn("passages", F.array().cast("array<string>"))
    names = empty.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            columns = [batch.column(0), pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())]
            if with_passages:
                columns.append(pa.array([[" ".join(words_of(t.as_py())[a:b]) for a, b, _ in shared.value.significant(t.as_py())]
                                         for t in texts], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(judge, empty.schema)

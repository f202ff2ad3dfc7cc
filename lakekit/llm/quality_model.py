"""Text quality and toxicity by co-training.

Two classifiers see different sides of a document: one its text, the other what is
known about the page (source, language, length).  Each labels all unlabelled
documents that it is sure about, and the other learns from these labels in the next
round.  What it learns from are the counts of each feature among them, added up by
Spark, so every document takes part and none has to reach the driver.  The scores are calibrated on labelled documents held out from training
and added up; a side that knows nothing about the answer then adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.llm.stages import whole_row
from lakekit.llm.words import ALPHANUMERIC, LOWER, NOT_SPACE, U64, mix, slices, text_bytes, word_hashes, word_spans
from lakekit.sources.tables import read_table

WORDS, BINS = 1 << 16, 16
FEATURES = WORDS + 4 * BINS
#: Labelled documents used for fitting at most, unless the caller says otherwise.
MAX_LABELLED = 12_000
ROUNDS, SURE, CHOSEN = 3, 0.98, 400
TARGETS = ("low_quality", "toxic")
COLUMNS = ("text", "source", "lang", "n_chars")


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature numbers: hashed words, and levels of symbols, capitals, variety and word length."""
    data, offsets = text_bytes(column)
    texts, features = [], []
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(column)), np.diff(firsts))
    numbers = (word_hashes(LOWER[data], starts, ends) >> U64(48)).astype(np.int64)
    texts.append(owner)
    features.append(numbers)
    size = np.maximum(np.diff(offsets), 1)
    upto = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
    distinct = np.sort(owner * WORDS + numbers)
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])[: len(distinct)]] // WORDS
    words = np.maximum(np.diff(firsts), 1)
    shares = (
        upto(~ALPHANUMERIC[data] & NOT_SPACE[data]) / size,
        upto((data >= 0x41) & (data <= 0x5A)) / size,
        np.bincount(distinct, minlength=len(column)) / np.minimum(words, 200 + np.sqrt(words)),
        np.log2(size / words) / 8,
    )
    for k, share in enumerate(shares):
        texts.append(np.arange(len(column)))
        features.append(WORDS + k * BINS + np.clip(np.sqrt(share) * BINS, 0, BINS - 1).astype(np.int64))
    return np.concatenate(texts), np.concatenate(features)


def page_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature numbers of a page's source, language and length; NULL is a value of its own."""
    features = []
    for k, column in enumerate((source, lang)):
        data, offsets = text_bytes(pc.fill_null(column.cast(pa.string()), "\0"))
        features.append((mix(word_hashes(data, offsets[:-1], offsets[1:]) + U64(k)) >> U64(48)).astype(np.int64))
    length = pc.fill_null(n_chars.cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
    features.append(WORDS + np.clip(np.log2(np.maximum(length, 1)), 0, BINS - 1).astype(np.int64))
    return np.tile(np.arange(len(source)), 3), np.concatenate(features)


def _sides(columns: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [text_features(columns[0]), page_features(*columns[1:])]


class Side:
    """A logistic model over the features that differ most between the classes."""

    def __init__(self, owners: np.ndarray, features: np.ndarray, rows: int):
        self.owners, self.features, self.rows = owners, features, rows
        self.weights, self.bias = np.zeros(FEATURES), 0.0

    def fit(self, known: np.ndarray, answers: np.ndarray, taught: np.ndarray) -> None:
        """Learn from the rows in ``known`` and from what the other side ``taught``.

        ``taught`` counts documents with and without the fault, per feature and in its last
        row altogether.  Its log odds are one more input, so the known answers decide how far
        they are trusted.  With a single class among the answers the model stays neutral.
        """
        self.weights, self.bias = np.zeros(FEATURES), 0.0
        classes = np.array([answers.sum(), (~answers).sum()])
        if classes.min() < 2:
            return
        label = np.full(self.rows, -1)
        label[known] = answers
        seen = np.stack([np.bincount(self.features[label[self.owners] == k], minlength=FEATURES) for k in (1, 0)], axis=1)
        counts, sizes = seen + taught[:-1], classes + taught[-1]
        share = (counts.sum(axis=1) + 1) / (sizes.sum() + 2)
        score = np.abs(counts[:, 0] / sizes[0] - counts[:, 1] / sizes[1]) / np.sqrt(share * (1 - share) * (1 / sizes).sum())
        chosen = np.argsort(-score, kind="stable")[:CHOSEN]
        chosen = chosen[score[chosen] > 4]
        odds = np.zeros(FEATURES)
        if taught[-1].min() >= 2:
            odds[chosen] = np.log((taught[chosen, 0] + 1) / (taught[-1, 0] + 2)) - np.log((taught[chosen, 1] + 1) / (taught[-1, 1] + 2))
            odds /= max(np.abs(odds).max(), 1e-9)
        place = np.full(FEATURES, -1)
        place[chosen] = np.arange(len(chosen))
        matrix = np.zeros((self.rows, len(chosen) + 2), dtype=np.float32)
        matrix[:, -2] = np.bincount(self.owners, odds[self.features], minlength=self.rows)
        matrix[:, -1] = 1
        inside = place[self.features] >= 0
        matrix[self.owners[inside], place[self.features[inside]]] = 1
        weights = _logistic(matrix[known], answers, 1.0)
        self.weights, self.bias = odds * weights[-2], weights[-1]
        self.weights[chosen] += weights[:-2]

    def scores(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights[self.features], minlength=self.rows) + self.bias


def _logistic(matrix: np.ndarray, answers: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last column is the constant."""
    weights = np.zeros(matrix.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        spread = np.maximum(chance * (1 - chance), 1e-6).astype(np.float32)
        step = np.linalg.solve((matrix.T * spread) @ matrix + np.diag(ridge), matrix.T @ (answers - chance) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chances(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def teach(docs: DataFrame, models: dict[str, list[tuple[np.ndarray, float]]]) -> dict[str, list[np.ndarray]]:
    """What each side learns from the other's labels for ``docs``, per target.

    Gives the counts that ``Side.fit`` takes.  Each task adds up its documents; what
    reaches the driver has one row per feature, whatever the number of documents.
    """
    known = docs.sparkSession.sparkContext.broadcast(models)
    names = [f"n{k}" for k in range(4 * len(TARGETS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), FEATURES + 1), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = [np.unique(owners * FEATURES + numbers) for owners, numbers in _sides(part.columns)]
                views = [(p // FEATURES, p % FEATURES) for p in pairs]
                for t, target in enumerate(TARGETS):
                    for side, (weights, bias) in enumerate(known.value[target]):
                        owners, numbers = views[side]
                        chance = _chances(np.bincount(owners, weights[numbers], minlength=len(part)) + bias)
                        owners, numbers = views[1 - side]
                        for fault, chosen in enumerate((chance > SURE, chance < 1 - SURE)):
                            place = 4 * t + 2 * (1 - side) + fault
                            totals[place, :-1] += np.bincount(numbers[chosen[owners]], minlength=FEATURES)
                            totals[place, -1] += chosen.sum()
        found = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *(pa.array(t[found]) for t in totals)], ["feature", *names])

    counted = docs.select(*COLUMNS).mapInArrow(run, ", ".join(["feature int", *(f"{n} long" for n in names)]))
    table = counted.groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    counts = np.zeros((FEATURES + 1, len(names)), dtype=np.int64)
    for place, name in enumerate(names):
        counts[table["feature"].to_numpy(), place] = table[name].to_numpy()
    return {target: [counts[:, 4 * t + 2 * side :][:, :2] for side in (0, 1)] for t, target in enumerate(TARGETS)}


def calibrated(sides: list[Side], check: np.ndarray, checked: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Weights and constant of both sides for scores that can be added up, by rows kept out of fitting."""
    prior = np.log((checked.sum() + 0.05) / ((~checked).sum() + 1))  # without evidence, a fault is unlikely
    out = []
    for number, side in enumerate(sides):
        scale, shift = 0.0, prior
        if 2 <= checked.sum() <= len(checked) - 2 and side.weights.any():
            scale, shift = _logistic(np.stack([side.scores()[check], np.ones(len(check))], axis=1), checked, 0.1)
            scale = max(scale, 0.0)
        out.append((side.weights * scale, side.bias * scale + shift - (prior if number else 0.0)))
    return out


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, list[tuple[np.ndarray, float]]]:
    """Fit both sides for low quality and for toxicity.

    At most ``max_labelled`` labelled documents are used with their labels; the driver's
    memory grows with their number.  The sides label all other documents for each other.
    """
    usable = labels.filter("quality is not null and toxic is not null").select("doc_id").dropna().distinct()
    marked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = labels.join(F.broadcast(marked), "doc_id").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lists = []
                for owners, numbers in _sides(part.columns[3:]):
                    pairs = np.unique(owners * FEATURES + numbers)
                    lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs // FEATURES, np.arange(len(part) + 1)), pa.int32()), pa.array(pairs % FEATURES, pa.int32())))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *lists], ["doc_id", "quality", "toxic", "words", "page"])

    rows = docs.select("doc_id", *COLUMNS).join(F.broadcast(sample), "doc_id").select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"), *COLUMNS)
    table = rows.mapInArrow(features, "doc_id long, quality int, toxic int, words array<int>, page array<int>").toArrow().sort_by("doc_id").combine_chunks()
    sides = []
    for name in ("words", "page"):
        lists = pa.concat_arrays(table[name].chunks) if table.num_rows else pa.array([], pa.list_(pa.int32()))
        sides.append((np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()))
    held_out = np.arange(table.num_rows) % 5 == 0
    learn, check = np.flatnonzero(~held_out), np.flatnonzero(held_out)
    answers = dict(zip(TARGETS, (table["quality"].to_numpy() == 0, table["toxic"].to_numpy() == 1)))
    models = {target: [Side(*side, table.num_rows) for side in sides] for target in TARGETS}
    others = docs.join(F.broadcast(marked), "doc_id", "left_anti")
    taught = {target: [np.zeros((FEATURES + 1, 2), dtype=np.int64)] * 2 for target in TARGETS}
    for number in range(ROUNDS):
        for target in TARGETS:
            for side, counts in zip(models[target], taught[target]):
                side.fit(learn, answers[target][learn], counts)
        if number + 1 < ROUNDS and any(side.weights.any() for pair in models.values() for side in pair):
            taught = teach(others, {target: [(side.weights, side.bias) for side in pair] for target, pair in models.items()})
    return {target: calibrated(pair, check, answers[target][check]) for target, pair in models.items()}


def score(docs: DataFrame, models: dict[str, list[tuple[np.ndarray, float]]], threshold: float = 0.5) -> DataFrame:
    """``row`` (the whole input row as a struct) with the chance of each fault, and ``kept`` if none reaches ``threshold``."""
    known = docs.sparkSession.sparkContext.broadcast(models)
    schema = StructType([*docs.select(whole_row(docs)).schema, *StructType.fromDDL(", ".join(f"{t} double" for t in TARGETS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [pc.struct_field(batch.column(0), c) for c in COLUMNS]
            start = 0
            for part in slices(pa.RecordBatch.from_arrays(fields, list(COLUMNS)), "text"):
                views = [owners * FEATURES + numbers for owners, numbers in _sides(part.columns)]
                chances = []
                for target in TARGETS:
                    total = np.zeros(len(part))
                    for pairs, (weights, bias) in zip(views, known.value[target]):
                        used = np.unique(pairs[weights[pairs % FEATURES] != 0])
                        total += np.bincount(used // FEATURES, weights[used % FEATURES], minlength=len(part)) + bias
                    chances.append(pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), *chances], ["row", *TARGETS])
                start += len(part)

    scored = docs.select(whole_row(docs)).mapInArrow(run, schema)
    return scored.withColumn("kept", F.greatest(*TARGETS) < threshold)


def keep_good(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` without documents of low quality and toxic ones.

    Needs ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``; NULLs are
    allowed in all of them.  Without usable labels every document is kept.
    ``max_labelled`` bounds the labelled sample as in ``train``.
    """
    return score(docs, train(docs, labels, max_labelled)).filter("kept").select("row.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of low quality and of toxicity for every row of ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", *COLUMNS)
    scored = score(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("row.doc_id", *TARGETS, "kept")

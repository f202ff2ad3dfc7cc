"""Whitening of embeddings: directions of equal spread, found without forming a covariance.

The rows are centred exactly, in whole numbers, and reduced to one small triangular
factor: every task keeps the QR factor of its own rows, and a few tasks merge those.
The factor has as many columns as the vectors have entries, so the driver can finish:
Householder reflections make it bidiagonal, quotient-difference steps with shifts find
its singular values to full relative accuracy, and twisted factorisations give their
directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.llm.vectors import finite, matrix
from lakekit.sources.tables import read_table

#: Entries are counted in steps of 1 / SCALE, from OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this many steps count as this many, so that their sums fit.
LARGEST = 1 << 40
COMPONENTS = 32
#: Tasks that merge triangular factors, and values that one output batch holds.
MERGERS, BATCH = 32, 500_000


def bidiagonal(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation of ``factor`` after Householder reflections from both sides."""
    a, width = factor.copy(), factor.shape[1]
    right = np.eye(width)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[:1] += np.copysign(np.linalg.norm(x), x[:1])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(width):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = mirror(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One quotient-difference step with a shift, or None if the shift is above the smallest value."""
    q_next, e_next, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if not d >= 0:
            return None
        q_next[i] = d + e[i]
        ratio = q[i + 1] / q_next[i]
        e_next[i] = e[i] * ratio
        d = d * ratio - shift
    q_next[-1] = d
    return (q_next, e_next) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, each to full relative accuracy."""
    q, e, shifted, found = diagonal**2, above**2, 0.0, []
    while len(q) > 1:
        if e[-1] <= 1e-32 * (shifted + q[-1]) or e[-1] <= 1e-18 * q[-1]:
            found.append(shifted + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        # The lower eigenvalue of the last two rows is never below the smallest one of all.
        first, last, off = q[-2] + (e[-2] if len(e) > 1 else 0), q[-1] + e[-1], q[-2] * e[-1]
        half = (first - last) / 2
        guess = last - off / (half + np.copysign(np.hypot(half, np.sqrt(off)), half)) if off else last
        guess = min(guess, first, last)
        for shift in (guess * (1 - 1e-9) - e[-1], guess - 2 * e[-1], guess * 0.75, guess * 0.25, 0.0):
            after = _step(q, e, shift) if shift > 0 or shift == 0.0 else None
            if after:
                break
        (q, e), shifted = after, shifted + shift
    return np.sort(np.append(found, shifted + q))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors (columns) for squared singular values: factorise from both ends, and solve from where they meet best."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    nonzero = lambda x: np.where(np.abs(x) < tiny, tiny, x)
    q, ratio = diagonal**2, above / diagonal[:-1]
    down, up = np.empty((n, len(values))), np.empty((n, len(values)))
    lower, upper = np.empty((n - 1, len(values))), np.empty((n - 1, len(values)))
    down[0] = -values
    for i in range(n - 1):
        lower[i] = q[i] * ratio[i] / nonzero(down[i] + q[i])
        down[i + 1] = lower[i] * ratio[i] * down[i] - values
    up[-1] = q[-1] - values
    for i in range(n - 2, -1, -1):
        share = q[i] / nonzero(q[i] * ratio[i] ** 2 + up[i + 1])
        upper[i] = ratio[i] * share
        up[i] = up[i + 1] * share - values
    meet = np.argmin(np.abs(down + up + values), axis=0)
    out = np.zeros((n, len(values)))
    out[meet, np.arange(len(values))] = 1
    for i in range(n - 2, -1, -1):
        out[i] = np.where(i < meet, -lower[i] * out[i + 1], out[i])
    for i in range(n - 1):
        out[i + 1] = np.where(i >= meet, -upper[i] * out[i], out[i + 1])
    return out / np.linalg.norm(out, axis=0)


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest squared singular values of ``factor`` and their right-hand vectors (columns).

    Values that rounding cannot tell from zero are returned as zero.
    """
    size = np.abs(factor).max(initial=0)
    if not size:
        return np.zeros(count), np.eye(factor.shape[1])[:, :count]
    diagonal, above, right = bidiagonal(factor / size)
    least = np.finfo(float).eps ** 2
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    values = squared_singular_values(diagonal, above)[:count]
    vectors = _twisted(diagonal, above, values) if len(diagonal) > 1 else np.ones((1, count))
    # Vectors of values that all but agree are any base of their common space.
    groups = np.split(np.arange(count), np.flatnonzero(values[:-1] - values[1:] > 1e-8 * values[:-1]) + 1)
    square = np.diag(diagonal**2 + np.append(0, above**2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    for group in groups:
        if len(group) > 1:
            base = np.random.default_rng(0).normal(size=(len(diagonal), len(group)))
            near = square - np.eye(len(diagonal)) * values[group].mean() * (1 + 1e-10)
            for _ in range(3):
                base = np.linalg.qr(np.linalg.solve(near, base))[0]
            vectors[:, group] = base
    values = np.where(values > (len(diagonal) * np.finfo(float).eps) ** 2 * values[0], values, 0)
    return values * size**2, right @ vectors


def _summed(parts: DataFrame) -> np.ndarray:
    """Element-wise sum of the arrays ``part``, one from each task."""
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r.total for r in sorted(rows)])


def whitened_rows(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each vector and component.

    Entries become whole steps of 1/64.  ``whitened`` is the vector's part along a
    component, in standard deviations; ``explained`` is the component's share of the
    variance, ``deviation`` the exact squared distance of ``n`` times the vector from the sum of all (NULL
    if it does not fit a long), and ``identity_error`` how far the covariance of the
    whitened values is from the identity.

    Vectors that are NULL or have NULL or non-finite entries are left out, as are those
    whose length is not the most common one (the greater of equally common ones).  Rows
    that repeat an id count and return each time.  Along a component without variance
    ``whitened`` is NULL.  A table without usable vectors gives no rows.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v")).filter(finite(F.col("v")) & (F.size("v") > 0))
    steps = F.transform("v", lambda c: F.greatest(F.least(F.floor(F.least(F.greatest(c, F.lit(-1e15)), F.lit(1e15)) * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)) + OFFSET)
    source = written(source.select("vec_id", steps.alias("x")), "whitening-steps")
    common = source.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width, n = (common.width, common.n) if common else (1, 0)
    rows, components = source.filter(F.size("x") == width), min(components, width)

    def reduce(add, kind: str, frame: DataFrame = rows) -> DataFrame:
        """One array per task: what ``add(total so far or None, batch)`` comes to."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    total = add(total, batch)
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

        return frame.mapInArrow(run, f"part array<{kind}>")

    sums = _summed(reduce(lambda total, batch: matrix(batch.column(1), width).sum(axis=0) + (0 if total is None else total), "long")) if n else np.zeros(width)
    sums = sums.astype(np.int64)

    def distance(batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times each row less the sum of all rows: exact, as only products that cancel may overflow."""
        return matrix(batch.column(1), width) * np.int64(n) - sums

    def triangle(total: np.ndarray | None, more: np.ndarray) -> np.ndarray:
        factor = np.linalg.qr(more if total is None else np.vstack([total, more]), mode="r")
        return np.vstack([factor, np.zeros((width - len(factor), width))])

    values, whitener, explained, error = np.zeros(components), np.zeros((width, components)), [None] * components, None
    if n:
        factors = reduce(lambda total, batch: triangle(total, distance(batch) / n), "double")
        merge = lambda total, batch: triangle(total, batch.column(0).flatten().to_numpy().reshape(-1, width))
        merged = reduce(merge, "double", factors.repartition(MERGERS)).collect()
        factor = triangle(None, np.array([r.part for r in merged]).reshape(-1, width))
        values, directions = principal_directions(factor, components)
        values, spread = values / n, (factor**2).sum() / n
        kept = values > 0
        whitener = np.where(kept, directions / np.sqrt(np.where(kept, values, 1)), 0)
        explained = values / spread if spread else explained

        def gram(total: np.ndarray | None, batch: pa.RecordBatch) -> np.ndarray:
            white = distance(batch) / n @ whitener
            return white.T @ white + (0 if total is None else total)

        if kept.any():
            covariance = _summed(reduce(gram, "double")).reshape(components, components) / n
            error = float(np.abs(covariance - np.eye(components))[np.ix_(kept, kept)].max())

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BATCH // (width + components))
        for batch in (b.slice(start, size) for b in batches for start in range(0, len(b), size)):
            away = distance(batch)
            squares = (away**2).sum(axis=1)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            white = away / n @ whitener
            each = lambda v: np.repeat(v, components)
            every = lambda v, kind: pa.array(v, kind).take(pa.array(np.tile(np.arange(components), len(batch))))
            columns = [
                batch.column(0).take(pa.array(each(np.arange(len(batch))))),
                every(np.arange(1, components + 1), pa.int32()),
                pa.array(np.full(len(batch) * components, n), pa.int64()),
                pa.array(each(squares), pa.int64(), mask=~each(fits)),
                pa.array(white.ravel(), pa.float64(), mask=np.tile(values <= 0, len(batch))),
                every(explained, pa.float64()),
                pa.array([error] * (len(batch) * components), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(output, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``embeddings`` along its 32 strongest components, in standard deviations."""
    return whitened_rows(read_table(spark, data_dir, "embeddings"))

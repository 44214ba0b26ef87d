"""Whiten embeddings along their leading principal components.

The covariance is summed over Spark's tasks. Its leading eigenvalues are then found
by slicing the spectrum: the signs of an LDL' factorisation of the matrix minus a
shift count the eigenvalues above the shift, and bisection by these counts leaves
one eigenvalue in an interval. Rayleigh quotient iteration converges to it, and two
more counts just beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the largest are rounding errors of directions without spread.
LEAST_SHARE = 1e-10
#: Eigenvalues closer than this share of the largest count as equal.
EQUAL_SHARE = 1e-13
#: Scaled entries up to this size stay exact in sums of doubles and in long integers.
LARGEST_ENTRY = 1 << 50

Matrix = np.ndarray


def eigenvalues_above(matrix: Matrix, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factorisation.

    Pivots are the largest entries left: one diagonal entry, or two rows at once,
    which always count as one positive and one negative.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        k = int(diagonal.argmax())
        i, j = divmod(int(np.abs(a).argmax()), len(a))
        if not a[i, j]:
            return above
        pivots = [k] if diagonal[k] >= 0.64 * abs(a[i, j]) else [i, j]
        above += 1 if len(pivots) == 2 else int(a[k, k] > 0)
        rest = np.delete(np.arange(len(a)), pivots)
        rows = a[np.ix_(pivots, rest)]
        a = a[np.ix_(rest, rest)] - rows.T @ np.linalg.solve(a[np.ix_(pivots, pivots)], rows)
    return above


def _rayleigh(matrix: Matrix, start: Matrix, shift: float, found: Matrix, low: float, high: float, scale: float) -> tuple[float, Matrix] | None:
    """The eigenpair near ``shift`` and orthogonal to ``found``; None if the iteration leaves (low, high)."""
    vector, eye = start, np.eye(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 1e-15 * scale) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4e-15 * len(matrix) * scale:
            return (value, vector) if low <= value <= high else None
        # The first steps stay at the middle of the interval, so that the eigenvalue inside it wins.
        shift = value if step > 1 else shift
    return None


def leading_eigenpairs(matrix: Matrix, most: int) -> tuple[Matrix, Matrix]:
    """Up to ``most`` of the largest eigenvalues, falling, and their unit eigenvectors as rows.

    Directions without spread are left out. The entry of a vector with the largest
    size is positive. Equal eigenvalues get any orthogonal vectors of their space.
    """
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    rng = np.random.default_rng(1)
    slack = EQUAL_SHARE * scale
    counts = {scale * (1 + 1e-9): 0}
    least = LEAST_SHARE * scale
    counts[least] = eigenvalues_above(matrix, least) if scale else 0
    while len(values) < min(most, counts.get(least, 0)):
        number = len(values)
        high = min(x for x, n in counts.items() if n <= number)
        low = max(x for x, n in counts.items() if n > number)
        middle = (low + high) / 2
        pair = None
        if counts[low] == number + 1 and counts[high] == number or high - low <= slack:
            pair = _rayleigh(matrix, rng.standard_normal(len(matrix)), middle, vectors, low - slack, high + slack, scale)
        if pair is None:
            if high - low <= slack / 16:
                raise ArithmeticError("an eigenvector did not converge")
            counts[middle] = eigenvalues_above(matrix, middle)
            continue
        value, vector = pair
        beside = max(slack, 1e-12 * value)
        if eigenvalues_above(matrix, value + beside) > number or eigenvalues_above(matrix, value - beside) <= number:
            raise ArithmeticError("an eigenvalue was numbered wrongly")
        values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


def _entries(batch: pa.RecordBatch) -> Matrix:
    """floor(64 * x) of every vector in the batch, as whole doubles."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values.reshape(len(batch), -1))


def _total(vectors: DataFrame, rows_of: Callable[[pa.RecordBatch], Matrix]) -> Matrix:
    """The sum of the matrices that ``rows_of`` gives for each batch; Spark adds up each row of the matrix by itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = rows_of(batch) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table.column("sums"))
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    found = vectors.mapInArrow(partial, "row int, sums binary").groupBy("row").applyInArrow(add, "row int, sums binary").collect()
    return np.array([np.frombuffer(row.sums) for row in sorted(found, key=lambda row: row.row)])


def _covariance(vectors: DataFrame, centred: Callable[[Matrix], Matrix], n: int) -> Matrix:
    """Covariance of what ``centred`` makes of the vectors; what is left of their mean is taken off too."""

    def products(batch: pa.RecordBatch) -> Matrix:
        rows = centred(_entries(batch))
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    total = _total(vectors, products)
    mean = total[-1] / n
    return total[:-1] / n - np.outer(mean, mean)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) without those that are null or hold entries that are null, not finite or beyond 2**44."""
    value = F.col("embedding").cast("array<double>")
    usable = f"embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST_ENTRY // SCALE}D)"
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), value.alias("embedding")).where(usable)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their principal components, each scaled to variance 1.

    An entry c counts as x = floor(64 * c) + 1,000,000. Returns for each vector and
    component, numbered from 1 by falling variance: n (vectors fitted), deviation
    (the exact sum over dimensions of (n * x - S)**2, where S is the dimension's
    sum; null where no long integer holds it), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity, at most). Vectors that are null or hold
    null, non-finite or immense entries take no part, nor do those of another than
    the most common length (the longer of equally common ones). Repeated rows
    count each and rows without an id stay. Directions without spread give no
    component, so equal vectors or an empty table give no rows.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = usable_vectors(vectors)
    length = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None or not length["size"]:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors, n = vectors.where(F.size("embedding") == length["size"]), length["count"]

    # Whole numbers of this size are exact in doubles, so the sums do not depend on the order of tasks.
    sums = _total(vectors, lambda batch: _entries(batch).sum(axis=0, keepdims=True))[0]
    nearest = np.round(sums / n)
    covariance = _covariance(vectors, lambda x: x - nearest, n)
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions.T / np.sqrt(values)
    explained = values / np.trace(covariance)
    rest = sums - nearest * n

    def whitened(x: Matrix) -> Matrix:
        return (x - nearest - rest / n) @ scaled

    error = float(np.abs(_covariance(vectors, whitened, n) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2048):
                rows = batch.slice(first, 2048)
                x = _entries(rows)
                away = (x - nearest).astype(np.int64) * n - rest.astype(np.int64)
                fits = (away.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
                deviation = (away**2).sum(axis=1)
                k = len(values)
                columns = [
                    rows.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, n, np.int64)),
                    pa.array(np.repeat(deviation, k), mask=~np.repeat(fits, k)),
                    pa.array(whitened(x).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(rows) * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 leading components, scaled to variance 1."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

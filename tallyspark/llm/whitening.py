"""Whitened leading components of vectors, found by slicing the spectrum of their covariance.

How many eigenvalues of a symmetric matrix lie above a number follows from
the signs of the pivots when the matrix, shifted by that number, is factored
as LDL'.  Such counts first isolate each leading eigenvalue in an interval of
its own.  Rayleigh quotient iteration then converges to it within a few
steps, and further counts on both sides of the result certify that it is the
eigenvalue of the wanted number and that none was skipped.

Sums and products over the vectors are exact whole numbers.  They are added
up in Spark; only matrices of the size of one vector squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Components beyond this count as this, so that products of rows stay exact in double precision.
LARGEST = 1 << 20
# Rows multiplied at a time: 2^42 for each product leaves 2^11 of them below 2^53.
BLOCK = 1 << 11


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of the shifted matrix.

    Pivots are single numbers or, where the diagonal is too small to divide
    by, blocks of two rows with one eigenvalue on either side of zero.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        r, c = divmod(int(np.abs(a - np.diag(np.diag(a))).argmax()), len(a))
        if diagonal[i] == 0 and a[r, c] == 0:
            break
        rows = [i] if diagonal[i] >= 0.64 * abs(a[r, c]) else [r, c]
        rest = np.delete(np.arange(len(a)), rows)
        above += 1 if len(rows) == 2 or a[i, i] > 0 else 0
        side = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(rows, rows)], side.T)
    return above


def _refined(matrix: np.ndarray, start: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue that Rayleigh quotient iteration reaches from ``start``, orthogonal to the ``found`` vectors."""
    size = len(matrix)
    x, value = np.random.default_rng(len(found)).standard_normal(size), start
    tiny = np.finfo(float).eps * max(1e-300, float(np.abs(matrix).sum(axis=1).max()))
    best = (np.inf, value, x)
    for _ in range(30):
        try:
            x = np.linalg.solve(matrix - value * np.eye(size), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (value + tiny) * np.eye(size), x)
        for _ in range(2):
            x /= np.linalg.norm(x)
            x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        value = float(x @ matrix @ x)
        off = float(np.linalg.norm(matrix @ x - value * x))
        if off >= best[0] / 2:
            break
        best = (off, value, x)
    return best[1], best[2]


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit vectors as rows.

    Equal eigenvalues get any vectors at right angles to each other.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    noise = 64 * size * np.finfo(float).eps * top
    count = min(count, eigenvalues_above(matrix, noise)) if top else 0
    values, vectors = np.zeros(0), np.zeros((0, size))
    # How many eigenvalues lie above the shifts tried so far.
    known = {noise: eigenvalues_above(matrix, noise) if top else 0, top + noise: 0}

    def above(shift: float) -> int:
        if shift not in known:
            known[shift] = eigenvalues_above(matrix, shift)
        return known[shift]

    while len(values) < count:
        number = len(values) + 1
        low = max(s for s, n in known.items() if n >= number)
        high = min(s for s, n in known.items() if n < number)
        while True:
            middle = (low + high) / 2
            if above(low) - above(high) == 1 or high - low <= noise:
                value, vector = _refined(matrix, middle, vectors)
                if above(value - noise) >= number > above(value + noise):
                    break
            if high - low <= noise:
                raise ArithmeticError(f"eigenvalue {number} cannot be certified")
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added(rows: DataFrame, size: int, work) -> list[int]:
    """The sum over all rows of ``size`` whole numbers that ``work`` derives from a block of rows."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                total += np.array([int(n) for n in work(batch.slice(start, BLOCK))], object)
        text = [str(n) for n in total]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(text)], ["place", "n"])

    sums = rows.mapInArrow(part, "place int, n string").groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"))
    found = {r["place"]: int(r["n"]) for r in sums.collect()}
    return [found.get(i, 0) for i in range(size)]


def whiten_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row for every usable vector and each of its first ``count`` whitened components.

    Vectors are taken as whole numbers x, ``floor(1024 * c) + 100000`` for
    each entry c.  ``component`` counts the eigenvectors of their covariance
    from 1 by falling eigenvalue; ``whitened`` is the centred vector along
    one, over the root of the eigenvalue, and ``explained`` the eigenvalue's
    share of the total variance.  ``n`` is the number of usable vectors,
    ``deviation`` the exact squared distance of n * x from the sum of all x,
    and ``identity_error`` how far the covariance of ``whitened``, measured
    over all rows, is from the identity at most.

    Left out are vectors that are null, empty or hold null or non-finite
    entries, and those of another length than the one with the smallest key.
    Repeated rows count as often as they occur.  Directions without variance
    are no components, so equal vectors, a single one and an empty table give
    no rows.  Entries beyond about 1,000 count as that.
    """
    number = F.transform(vector, lambda c: c.cast("double"))
    usable = rows.select(F.col(key).alias("k"), number.alias("v"))
    usable = usable.filter((F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    order = F.struct(F.col("k").isNull().alias("last"), "k")
    width = usable.agg(F.min(F.struct(order, F.size("v").alias("n")))["n"]).first()[0] or 1

    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * SCALE))).cast("int")

    # The offset is left out of the products and so cannot cost them precision.
    table = usable.filter(F.size("v") == width).select("k", F.transform("v", whole).alias("x"))
    counted = _added(table, width + 1, lambda b: np.append(_matrix(b, width).astype(np.int64).sum(axis=0), b.num_rows))
    sums, n = counted[:width], counted[width]
    # Rows are centred at the whole number nearest to the mean; what is left of the mean is exact as well.
    centre = np.array([round(s / n) if n else 0 for s in sums], np.int64)
    left = [s - n * int(m) for s, m in zip(sums, centre)]

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = (_matrix(batch, width) - centre).astype(float)
        return (y.T @ y).ravel()

    moments = _added(table, width * width, products) if n else [0] * width**2
    exact = [n * moments[i * width + j] - left[i] * left[j] for i in range(width) for j in range(width)]
    covariance = np.array([e / n**2 if n else 0.0 for e in exact]).reshape(width, width)
    values, vectors = leading_components(covariance, count)
    found = len(values)
    along = vectors.T / np.sqrt(values)
    rest = np.array([r / n if n else 0.0 for r in left])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return ((_matrix(batch, width) - centre) - rest) @ along

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        w = whitened(batch)
        return np.rint((w.T @ w).ravel() * 2.0**40)

    measured = np.array(_added(table, found * found, spread), float).reshape(found, found) / 2.0**40 / max(n, 1) if found else np.zeros((0, 0))
    error = float(np.abs(measured - np.eye(found)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = (_matrix(batch, width) - centre).astype(object) * n - np.array(left, object)
            w = whitened(batch)
            ends = pa.array(np.arange(len(w) + 1, dtype=np.int32) * found)
            lists = pa.ListArray.from_arrays(ends, pa.array(w.ravel()))
            far = pa.array([str(d) for d in (apart * apart).sum(axis=1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("k"), far, lists], ["k", "deviation", "w"])

    kind = rows.schema[key].dataType.simpleString()
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]) if found else F.array(F.lit(0.0))
    projected = table.mapInArrow(project, f"k {kind}, deviation string, w array<double>")
    return projected.select("k", "deviation", F.posexplode("w").alias("place", "whitened")).select(
        F.col("k").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

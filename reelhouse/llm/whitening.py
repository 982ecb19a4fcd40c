"""Whitening of vectors with exact statistics.

Components are rounded down to whole steps, so the sums behind the covariance are exact whatever the
order in which tasks add them. Its eigenvalues are the roots of an integer polynomial: the scatter
matrix is brought to Hessenberg form modulo many primes, which gives the polynomial's remainders, and
the Chinese remainder theorem joins these to the coefficients. All its roots are real, so sign changes
count them exactly, equal ones included. Inverse iteration then gives the vector that belongs to a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_BITS = 64  # binary places of a root
LARGEST_PRIME = 2 ** 31  # products of two remainders fit 64 bits


def _steps(vector: Column, scale: int, width: int) -> Column:
    """floor(scale * component) of the first `width` components; zeros fill up shorter vectors."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def _is_whole(vector: Column, scale: int) -> Column:
    """Whether no component is null, NaN, infinite or too large for 52 bits in steps."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < 2.0 ** 52 / scale, F.lit(False)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    return np.stack(list(rows)) if len(rows) else np.zeros((0, width), "int64")


def scatter(steps: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sum and n * sum(x x') - S S' as exact Python integers."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                x = _matrix(batch["steps"].iloc[at:at + 4096], width)
                x = np.column_stack([np.ones(len(x), "int64"), x])
                largest = int(np.abs(x).max(initial=0)) ** 2 * len(x)
                # products of doubles are fast, and exact as long as their sums stay below 2^53
                kind = float if largest < 2 ** 53 else "int64" if largest < 2 ** 63 else object
                part = x.astype(kind)
                part = part.T @ part
                total += (part.astype("int64") if kind is float else part).astype(object)
        i, j = np.triu_indices(width + 1)
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})

    moments = np.zeros((width + 1, width + 1), object)
    # one row for each pair of dimensions
    for i, j, total in (steps.mapInPandas(sums, "i int, j int, total decimal(38,0)")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        moments[i, j] = moments[j, i] = int(total)
    count, total = moments[0, 0], moments[0, 1:]
    return int(count), list(total), count * moments[1:, 1:] - np.outer(total, total)


def primes_below(top: int, count: int) -> list[int]:
    """The `count` largest primes below the even number `top`."""
    divisors = np.arange(3, int(top ** 0.5) + 1, 2)
    return list(islice((n for n in range(top - 1, 2, -2) if (n % divisors).all()), count))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo the prime `p`, the highest power first."""
    h, size = matrix.copy(), len(matrix)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        # clear the column under the pivot; the opposite step on columns keeps the polynomial
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(1)) % p
    minors = np.zeros((size + 1, size + 1), "int64")  # polynomials of the leading parts, lowest power first
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        path = 1
        for i in range(k, -1, -1):
            minors[k + 1] = (minors[k + 1] - int(h[i, k]) * path % p * minors[i]) % p
            path = path * int(h[i, i - 1]) % p if i else 0
    return minors[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x I - matrix), the highest power first, for a matrix without negative roots.

    Each coefficient is a sum of products of roots, which the same sum over the diagonal bounds. Primes
    are dealt to tasks, so wide vectors use the whole cluster."""
    bound = 2 * prod(int(v) + 1 for v in matrix.diagonal())
    primes = primes_below(LARGEST_PRIME, bound.bit_length() // 30 + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "coefficients": [
                polynomial_modulo((shared.value % p).astype("int64"), p) for p in batch["p"].tolist()]})

    # one row for each prime
    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition("p")
            .mapInPandas(remainders, "p long, coefficients array<long>").collect())
    found, product = np.zeros(len(matrix) + 1, object), 1
    for p, remainder in rows:
        step = (np.array(remainder, object) - found) * pow(product, -1, p) % p
        found, product = found + step * product, product * p
    return [int(c) if 2 * c < product else int(c - product) for c in found]


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The `count` largest positive roots times 2^ROOT_BITS, falling, of a polynomial with real roots only.

    Equal roots are repeated. A root's last place may be off by one."""
    scaled = [c << ROOT_BITS * power for power, c in enumerate(coefficients)]

    def above(at: int) -> int:
        """Roots greater than `at`: with real roots only, the sign changes in the powers of x - at."""
        shifted = list(scaled)
        for end in range(len(shifted), 1, -1):
            for i in range(1, end):
                shifted[i] += at * shifted[i - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(at: int) -> int:
        total = 0
        for c in scaled:
            total = total * at + c
        return total

    roots: list[int] = []
    top = 1 + max(-scaled[1], 0) if len(scaled) > 1 else 1  # the sum of all roots
    spans = [(0, top, above(0), 0)]  # from, to, roots above each
    while spans and len(roots) < count:
        low, high, many, few = spans.pop()
        if many - few > 1 and high - low > 1:
            middle = (low + high) // 2
            between = above(middle)
            spans += [(low, middle, many, between), (middle, high, between, few)]
            continue
        while many - few == 1 and high - low > 1:  # one root, where the polynomial changes its sign
            middle = (low + high) // 2
            sign = value(middle)
            low, high = (middle, high) if sign and (sign > 0) != (few % 2 == 0) else (low, middle)
        roots += [high] * (many - few)
    return roots[:count]


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root, at right angles to all others, by inverse iteration."""
    size, unit = len(matrix), int(max(matrix.diagonal(), default=1)) or 1
    whole = matrix.astype(np.longdouble) / np.longdouble(unit)
    found = np.zeros((0, size), np.longdouble)
    for number, root in enumerate(roots):
        shifted = whole - np.eye(size, dtype=np.longdouble) * (np.longdouble(root) / np.longdouble(unit << ROOT_BITS))
        vector = np.random.default_rng(number).normal(size=size).astype(np.longdouble)
        for _ in range(4):
            vector = _solve(shifted, vector)
            for _ in range(2):  # twice, as rounding leaves a rest the first time
                vector = vector / np.sqrt((vector * vector).sum())
                vector = vector - (found @ vector) @ found
            vector = vector / np.sqrt((vector * vector).sum())
        found = np.vstack([found, vector])
    return found.astype(float)


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination in extended precision; a pivot of zero counts as a very small one."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    least = np.finfo(a.dtype).eps
    for i in range(size):
        pivot = i + int(np.argmax(np.abs(a[i:, i])))
        a[[i, pivot]] = a[[pivot, i]]
        if abs(a[i, i]) < least:
            a[i, i] = least
        a[i + 1:, i:] -= (a[i + 1:, i] / a[i, i])[:, None] * a[i, i:]
    for i in range(size - 1, -1, -1):
        a[i, size] = (a[i, size] - a[i, i + 1:size] @ a[i + 1:, size]) / a[i, i]
    return a[:, size]


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` learned: vectors of `width` components in steps of 1 / `scale`."""

    scale: int
    width: int
    count: int  # vectors it was fitted on
    total: tuple[int, ...]  # their sum, in steps
    components: np.ndarray  # unit vectors as rows, by falling variance
    variances: np.ndarray  # along the components, in squared steps
    explained: np.ndarray  # shares of the whole variance


def fit_whitening(vectors: DataFrame, vector: str = "embedding", scale: int = 64,
                  components: int = 32) -> Whitening:
    """Learn mean and covariance from all whole vectors, and the `components` directions that vary most.

    Components of vectors are rounded down to steps of 1 / `scale`. Vectors that are null or hold null,
    non-finite or huge components (2^52 steps) take no part; shorter ones are filled up with zeros. There
    are as many components as directions in which the vectors differ, at most. The work besides the sums
    grows with the fourth power of the width: it is meant for up to some hundred dimensions."""
    value = F.col("vector")
    rows = vectors.select(F.col(vector).alias("vector")).where(_is_whole(value, scale))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    count, total, matrix = scatter(rows.select(_steps(value, scale, width).alias("steps")), width)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if width else []
    trace = sum(map(int, matrix.diagonal()))
    return Whitening(
        scale, width, count, tuple(total), null_vectors(matrix, roots),
        np.array([root / (count * count << ROOT_BITS) for root in roots]),
        np.array([root / (trace << ROOT_BITS) for root in roots]))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add `whitened` and `deviation` to the rows whose vectors `fit_whitening` would use.

    `whitened`: the difference from the mean along each component, over the standard deviation there, so
    over the fitted vectors each has variance 1 and no two correlate. `deviation`: the sum over all
    dimensions of (n * x - S)^2, with x in steps; null where it exceeds 63 bits. Other rows are left out.
    Vectors wider than the fitted ones lose what is beyond. Columns of these names are replaced."""
    to_white = (model.components / np.sqrt(model.variances)[:, None]).T if len(model.variances) else \
        np.zeros((model.width, 0))
    total = np.array(model.total, object)

    @F.pandas_udf("whitened array<double>, deviation long")
    def projected(batch: pd.Series) -> pd.DataFrame:
        x = _matrix(batch, model.width)
        largest = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.total), default=0)
        if largest ** 2 * max(model.width, 1) >= 2 ** 63:
            x = x.astype(object)
        apart = x * model.count - total.astype(x.dtype)
        squares = (apart * apart).sum(1)
        return pd.DataFrame({
            "whitened": list((apart / max(model.count, 1)).astype(float) @ to_white),
            "deviation": pd.Series([int(v) if v < 2 ** 63 else None for v in squares], dtype="Int64")})

    new = ("whitened", "deviation")
    found = projected(F.slice(_steps(F.col(vector), model.scale, model.width), 1, model.width))
    return (vectors.where(_is_whole(F.col(vector), model.scale)).withColumn("_white", found)
            .select(*[F.col(f"`{c}`") for c in vectors.columns if c not in new], "_white.*"))


def identity_error(whitened: DataFrame, width: int) -> float:
    """The largest difference between the covariance of the column `whitened` and the identity."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), np.stack(list(batch["whitened"]))]) if len(batch) else \
                np.zeros((0, width + 1))
            total += x.T @ x
        i, j = np.triu_indices(width + 1)
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    found = np.zeros((width + 1, width + 1))
    for i, j, total in (whitened.select("whitened").mapInPandas(sums, "i int, j int, total double")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        found[i, j] = found[j, i] = total
    if not width or not found[0, 0]:
        return 0.0
    mean = found[0, 1:] / found[0, 0]
    return float(np.abs(found[1:, 1:] / found[0, 0] - np.outer(mean, mean) - np.eye(width)).max())

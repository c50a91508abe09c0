"""Whiten embeddings along their main directions of variance, found by the Jacobi-Davidson method.

The covariance matrix is never formed. Spark only multiplies it by a few vectors at a time: each task
centres its rows, projects them, and sends back one small matrix. On the driver lie nothing but these
products and the search space, both a few columns as long as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashscope.llm.shared import holds_numbers, stored

#: Rows that one stored block of the fit list holds.
BLOCK_ROWS = 4096
#: A pair is final once its residual is below this share of the largest eigenvalue: some 50 units in the last place.
PRECISION = 1e-14
#: Steps of the inner solver between two looks at the residuals.
INNER_STEPS = 6
#: The search space starts afresh from its best directions when it holds this many columns for each wanted one.
WIDEST = 12

Product = Callable[[np.ndarray], np.ndarray]


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Every usable row's coordinates along the leading eigenvectors of the covariance, scaled to variance 1.

    A component c of a vector counts as the whole number x = floor(scale * c), at most what a long holds.
    The covariance is that of all distinct x-vectors, so copies don't pull it their way. One row for each
    vector and direction: vec_id, component (from 1, by falling eigenvalue), n (distinct x-vectors),
    deviation (sum over dimensions of (n * x - sum)^2, exact; null beyond a long), whitened, explained (the
    eigenvalue's share of all variance) and identity_error (largest error in the whitened covariance).

    Rows whose vector is null, empty, or holds null or non-finite components are dropped, and so are vectors
    of another length than most have. Repeated rows each get their result, whatever their vec_id.
    Directions without variance are left out: fewer than `components` remain if the vectors span less, and
    an empty table or a single distinct vector gives no rows.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * F.lit(scale)).cast("long"))
    usable = vectors.where(holds_numbers("embedding")).select("vec_id", whole.alias("x"))
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("x") == lengths.width)
    fit = FitList(stored(usable.select("x").distinct().mapInPandas(_pack, "rows long, data binary"), "fit-list"), lengths.width)
    values, directions = leading_eigenpairs(fit.covariance_times, lengths.width, components)
    kept = values > PRECISION * fit.variance
    values, directions = values[kept], directions[:, kept] / np.sqrt(values[kept])
    explained, error = values / (fit.variance or 1), fit.identity_error(directions)
    n, sums = fit.n, fit.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            deviation, centred = exact_deviation(x, n, sums)
            row, component = np.divmod(np.arange(len(x) * len(values)), len(values))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(row)), "component": pa.array(component + 1, pa.int32()),
                "n": pa.array(np.full(len(row), n)), "deviation": pa.array(deviation, pa.int64()).take(pa.array(row)),
                "whitened": pa.array((centred @ directions).ravel()), "explained": pa.array(explained[component]),
                "identity_error": pa.array(np.full(len(row), error)),
            })

    return usable.mapInArrow(project, schema)


class FitList:
    """Stored blocks of distinct x-vectors, with the sums over them that whitening needs."""

    def __init__(self, blocks: DataFrame, width: int) -> None:
        self.blocks, self.width = blocks, width
        halves = self._total(lambda x: np.stack([x >> 32, x & 0xFFFFFFFF, np.ones_like(x)]).sum(axis=1))
        high, low, rows = halves.tolist()
        self.n: int = rows[0]
        self.sums: list[int] = [a * 2**32 + b for a, b in zip(high, low)]  # exact, however large
        self.means = np.array([total / self.n for total in self.sums])
        means = self.means
        self.variance = float(self._total(lambda x: np.square(x - means).sum(keepdims=True)).item()) / self.n

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        means = self.means

        def product(x: np.ndarray) -> np.ndarray:
            centred = x - means
            return centred.T @ (centred @ columns)

        return self._total(product) / self.n

    def identity_error(self, directions: np.ndarray) -> float:
        """Largest entry of the covariance of the projected rows, less the identity."""
        if not directions.shape[1]:
            return 0.0
        means = self.means

        def squares(x: np.ndarray) -> np.ndarray:
            found = (x - means) @ directions
            return np.vstack([found.T @ found, found.sum(axis=0)])

        total = self._total(squares) / self.n
        return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(total) - 1)).max())

    def _total(self, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of `of_block` over all blocks; each task sends one small matrix."""
        width = self.width

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                for data in batch["data"]:
                    found = of_block(np.frombuffer(data, "<i8").reshape(-1, width))
                    total = found if total is None else total + found
            if total is not None:
                yield pd.DataFrame({"whole": [total.dtype.kind == "i"], "shape": [list(total.shape)], "data": [total.tobytes()]})

        parts = self.blocks.select("data").mapInPandas(add, "whole boolean, shape array<long>, data binary").collect()
        return sum(np.frombuffer(part.data, "<i8" if part.whole else "<f8").reshape(part.shape) for part in parts)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = np.stack(batch["x"].iloc[start : start + BLOCK_ROWS].to_numpy())
            yield pd.DataFrame({"rows": [len(part)], "data": [part.astype("<i8").tobytes()]})


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> tuple[list[int | None], np.ndarray]:
    """Per row the sum of (n * x - sum)^2, null beyond a long, and the centred row x - sum / n."""
    most = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    small = most**2 * x.shape[1] < 2**63
    apart = x * n - np.array(sums) if small else x.astype(object) * n - np.array(sums, dtype=object)
    total = np.square(apart).sum(axis=1) if small else (apart * apart).sum(axis=1)
    return [value if value < 2**63 else None for value in total.tolist()], (apart / n).astype(np.float64)


def leading_eigenpairs(times: Product, width: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix given by its products.

    Rayleigh-Ritz picks the best directions of the search space. Pairs whose residual has reached double
    precision are locked. For each of the others the correction equation, projected away from all current
    directions, gives a new column of the space. The sign of a vector makes its largest entry positive.
    """
    wanted = min(wanted, width)
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(2 * wanted, width))))[0]
    image, smallest, waited = times(space), np.inf, 0
    while True:
        values, inside = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, inside = values[::-1], inside[:, ::-1]
        vectors, found = space @ inside[:, :wanted], values[:wanted]
        residuals = image @ inside[:, :wanted] - vectors * found
        sizes = np.linalg.norm(residuals, axis=0)
        open_pairs = sizes > PRECISION * max(found[0], 0.0)
        waited = 0 if sizes.max() < smallest / 2 else waited + 1
        smallest = min(smallest, sizes.max())
        settled = waited > 4 and smallest < 1e-11 * found[0]  # sums over very many rows get no more precise
        if not open_pairs.any() or settled or space.shape[1] == width:
            return found, vectors * np.where(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0) < 0, -1, 1)
        if space.shape[1] + open_pairs.sum() > max(WIDEST * wanted, 2 * wanted + 1):
            keep = inside[:, : 2 * wanted]
            space, image = space @ keep, image @ keep
        steps = corrections(times, found[open_pairs], vectors, residuals[:, open_pairs])
        steps = _outside(space, steps)
        space, image = np.hstack([space, steps]), np.hstack([image, times(steps)])


def corrections(times: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Columns t with P (A - value) P t near -residual, where P projects away from `vectors`.

    MINRES for all columns at once, so that one pass over the data serves them all: each builds its own
    Lanczos basis and takes the combination with the smallest remaining residual.
    """
    away = lambda columns: columns - vectors @ (vectors.T @ columns)
    residuals = away(residuals)
    sizes = np.linalg.norm(residuals, axis=0)
    bases = [-residuals / sizes]
    images: list[np.ndarray] = []
    for _ in range(min(INNER_STEPS, len(vectors) - vectors.shape[1])):
        image = away(times(bases[-1]) - bases[-1] * values)
        images.append(image)
        rest = image
        for _ in range(2):
            for basis in bases:
                rest = rest - basis * (basis * rest).sum(axis=0)
        lengths = np.linalg.norm(rest, axis=0)
        if (lengths < PRECISION * np.abs(values).max()).any():
            break
        bases.append(rest / lengths)
    found = np.empty_like(residuals)
    for column in range(residuals.shape[1]):
        basis = np.column_stack([b[:, column] for b in bases[: len(images)]])
        image = np.column_stack([i[:, column] for i in images])
        found[:, column] = basis @ np.linalg.lstsq(image, -residuals[:, column] / sizes[column], rcond=None)[0]
    return found


def _outside(space: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add to `space` what `columns` hold beyond it, as far as there is room."""
    columns = columns[:, : space.shape[0] - space.shape[1]]
    columns = columns / np.linalg.norm(columns, axis=0)
    for _ in range(2):
        columns = np.linalg.qr(columns - space @ (space.T @ columns))[0]
    return columns

"""Whitened coordinates against a plain eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def plain(vectors):
    """n, deviations, eigenvalue shares and coordinates of the fitted rows, by numpy."""
    grid = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors])
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:16]
    coordinates = (n * grid - sums) / n @ directions[:, order] / np.sqrt(values[order])
    return n, ((n * grid - sums) ** 2).sum(axis=1), values[order] / values.sum(), coordinates


@pytest.mark.parametrize("width", [3, 20])
def test_equal_to_a_plain_decomposition(spark, width):
    draw = np.random.default_rng(width)
    vectors = np.float32(draw.normal(size=(2500, width)) * np.linspace(0.2, 1, width))
    vectors[1500:] = vectors[0]  # one vector that many rows repeat
    big = 2**60
    rows = [(big + i, v.tolist(), "") for i, v in enumerate(vectors)]
    odd = [(1, None, ""), (2, [None] * width, ""), (3, [float("nan")] * width, ""), (4, [float("inf")] * width, ""), (5, [], "")]
    found = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()
    n, deviation, shares, coordinates = plain(vectors)
    found = found.sort_values(["vec_id", "component"])
    components = min(width, 16)
    assert len(found) == len(vectors) * components and set(found["n"]) == {n}
    assert (found["vec_id"].to_numpy()[::components] == big + np.arange(len(vectors))).all()
    assert (found["deviation"].to_numpy()[::components] == deviation).all()
    assert np.allclose(found["explained"].to_numpy()[:components], shares, rtol=1e-9)
    own = found["whitened"].to_numpy().reshape(-1, components)
    signs = np.sign((own * coordinates).sum(axis=0))
    assert np.allclose(own * signs, coordinates, atol=1e-7)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_tables_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(1, [0.5, 1.0], "a"), (2, [0.5, 1.0], "b"), (None, None, None)], SCHEMA)
    for table in (flat, flat.limit(0)):
        assert whitening.whitened_vectors(table).count() == 0
    line = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [1.0, 1.0], "b"), (None, [1.0], None)], SCHEMA)
    found = whitening.whitened_vectors(line)
    assert sorted({r["component"] for r in found.collect()}) == [1, 2] and found.count() == 6

"""Tests for the block matrix, which is not reshuffled during model fitting."""

from itertools import permutations

import numpy as np
import pytest

from kickcast.models.blocks import block_matrix
from kickcast.models.solvers import ConvergenceError
from kickcast.models.strengths import FitSettings, fit_strengths
from tests.builders import match
from tests.comparing import assert_same_rows
from tests.plans import written_plans


def test_multi_block_product_matches_dense_product(spark):
    rng = np.random.default_rng(2)
    dense = rng.random((40, 40)) * (rng.random((40, 40)) < 0.1)
    vector = rng.random(40)
    dense[0], dense[1::3] = 1, 0
    nodes = [(node, node % 3, value) for node, value in enumerate(vector.tolist())]
    entries = [(int(i), int(j), float(dense[i, j])) for i, j in zip(*dense.nonzero())]
    with block_matrix(
        spark.createDataFrame(nodes, "node int, group int, given double"),
        spark.createDataFrame(entries, "node int, other int, weight double"),
        block_entries=15,
    ) as matrix:
        assert matrix.blocks.count() > 5
        product_df = matrix.times(matrix.blocks, "given", "weight").select(
            "block", "product"
        )
        node_product_df = matrix.by_node(product_df).select("node", "product")
        assert_same_rows(node_product_df, enumerate((dense @ vector).tolist()))


def test_fit_iterations_do_not_shuffle_pairings(inputs_with):
    fixtures = enumerate(permutations("ABCD", 2))
    results = [
        match("2025-01-01", *pair, (index % 4, index % 3)) for index, pair in fixtures
    ]
    matches_df = inputs_with(raw_results=results)["raw_results"]
    with written_plans() as plans, pytest.raises(ConvergenceError):
        fit_strengths(matches_df, FitSettings(task_pairings=0, max_sweeps=2))
    assert "pull" in plans[-1] and "opponent" not in plans[-1]

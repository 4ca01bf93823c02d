"""Tests for the distributed linear solver."""

import numpy as np

from kickcast.models.solvers import conjugate_gradient
from tests.comparing import assert_same_rows
from tests.plans import written_plans


def test_iterations_do_not_shuffle_by_node_name(spark):
    equations = spark.createDataFrame(
        [("a", 4.0, 1.0), ("b", 3.0, 2.0), ("alone", 2.0, 3.0)],
        ["node", "diagonal", "target"],
    )
    couplings = spark.createDataFrame(
        [("a", "b", -1), ("b", "a", -1)], ["node", "other", "coefficient"]
    )
    with written_plans() as plans:
        solution = conjugate_gradient(equations, couplings, 1e-12)
    expected = np.linalg.solve([[4, -1, 0], [-1, 3, 0], [0, 0, 2]], [1, 2, 3]).tolist()
    assert_same_rows(solution, zip(["a", "b", "alone"], expected))
    assert "residual" in plans[-1] and "hashpartitioning(node" not in plans[-1]

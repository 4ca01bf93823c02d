"""Sparse linear system solver that keeps the matrix and all vectors distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.models.blocks import BlockMatrix, block_matrix, dot, peak, add_scaled
from kickcast.scratch import IterationCheckpointer


class ConvergenceError(ArithmeticError):
    """Raised instead of returning an unconverged result when a fit does not reach its tolerance."""


def conjugate_gradient(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_iterations: int = 2000,
) -> DataFrame:
    """Solve a symmetric positive definite system; return each ``node`` with its ``solution``.

    ``equations`` has a row per ``node`` with its ``diagonal`` entry and its right-hand side
    ``target``. ``off_diagonal`` has the other entries as ``node``, ``other`` and ``coefficient``.
    Both should be materialized. The solver stops when no absolute residual exceeds ``tolerance``.
    Equations may have a ``group``; see ``block_matrix``.

    Uses the Chronopoulos and Gear (1989) variant with Jacobi preconditioning. Both inner products
    are computed together, so each iteration is one job and returns only three scalars to the driver.
    """
    key_cols = [name for name in equations.columns if name in ("node", "group")]
    numeric_cols = [F.col(name).cast("double") for name in ("diagonal", "target")]
    entries = off_diagonal.select("node", "other", "coefficient")
    with block_matrix(equations.select(*key_cols, *numeric_cols), entries) as matrix:
        return matrix.by_node(
            _run_conjugate_gradient(matrix, tolerance, max_iterations)
        ).select("node", "solution")


def _run_conjugate_gradient(
    matrix: BlockMatrix, tolerance: float, max_iterations: int
) -> DataFrame:
    state_cols = ["block", "diagonal", "solution", "residual", "direction", "effect"]
    zeros = "array_repeat(0D, size(target))"
    state = matrix.blocks.selectExpr(
        *state_cols[:2], zeros, "target", zeros, zeros
    ).toDF(*state_cols)
    preconditioned = "zip_with(residual, diagonal, (x, y) -> x / y)"
    block_metrics = [
        f"{peak('residual')} AS worst",
        f"{dot('residual', preconditioned)} AS energy",
        f"{dot('product', preconditioned)} AS curvature",
    ]
    aggregates = {
        "worst": F.max("worst"),
        "energy": F.sum("energy"),
        "curvature": F.sum("curvature"),
    }
    step_size = previous_energy = None
    checkpointer = IterationCheckpointer()
    for _ in range(max_iterations):
        off_diagonal_product = matrix.times(
            state, preconditioned, "coefficient"
        ).select("block", "product")
        with_product = matrix.beside(off_diagonal_product, state).selectExpr(
            *state_cols, f"{add_scaled('product', 1, 'residual')} AS product"
        )
        state, metrics = checkpointer.store(
            with_product.selectExpr("*", *block_metrics), **aggregates
        )
        if (metrics["worst"] or 0) <= tolerance:
            return state.select("block", "solution")
        energy = metrics["energy"]
        curvature = metrics["curvature"]
        beta = 0.0
        if previous_energy is not None:
            beta = energy / previous_energy
            curvature -= beta * energy / step_size
        step_size = energy / curvature
        previous_energy = energy
        direction = add_scaled(preconditioned, beta, "direction")
        direction_product = add_scaled("product", beta, "effect")
        updates = add_scaled("solution", step_size, direction), add_scaled(
            "residual", -step_size, direction_product
        )
        state = state.selectExpr(
            *state_cols[:2], *updates, direction, direction_product
        ).toDF(*state_cols)
    raise ConvergenceError(f"The system was not solved within {max_iterations} steps.")

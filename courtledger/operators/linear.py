"""Distributed solver for sparse symmetric positive-definite systems too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.sources.workspace import materialize

_VECTORS = (
    "diagonal",
    "target",
    "solution",
    "residual",
    "direction",
    "direction_product",
    "product",
)


def conjugate_gradient(
    system: DataFrame,
    key: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    converged: Column,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve ``A x = b`` and return ``x`` as the key columns and ``solution``.

    ``system`` has one row per unknown: its key, its entry of ``b`` as ``target`` and its diagonal entry of ``A``
    as ``diagonal``. ``matvec`` takes a vector (key, ``value``) and returns terms (key, ``product``) that sum by key
    to the matrix-vector product. ``converged`` is a boolean aggregate over key, ``target``, ``solution`` and
    ``residual``.

    Uses the Chronopoulos and Gear (1989) variant with Jacobi preconditioning, which needs one matrix-vector product
    and one reduction per iteration. All vectors stay distributed; only scalars are collected to the driver.
    """
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in _VECTORS]
    reductions = (
        F.expr("sum(residual * residual / diagonal)"),
        F.expr("sum(product * residual / diagonal)"),
        converged,
    )
    zeros = (f"0D AS {name}" for name in ("solution", "direction", "direction_product"))
    state = system.selectExpr(*key, "diagonal", "target", "target AS residual", *zeros)
    previous_norm_sq = step_size = None
    for _ in range(max_iterations):
        terms = matvec(state.selectExpr(*key, "residual / diagonal AS value"))
        state = materialize(
            state.unionByName(terms, allowMissingColumns=True).groupBy(*key).agg(*sums)
        )
        residual_norm_sq, curvature, has_converged = state.agg(*reductions).first()
        if has_converged or not residual_norm_sq:
            return state.select(*key, "solution")
        if not math.isfinite(residual_norm_sq):
            raise ArithmeticError("The system holds numbers that overflow")

        beta = residual_norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        step_size = residual_norm_sq / (
            curvature - (beta * residual_norm_sq / step_size if step_size else 0.0)
        )
        previous_norm_sq = residual_norm_sq
        state = _update_solver_state(state, step_size, beta)
    raise ArithmeticError(f"No convergence within {max_iterations} iterations")


def _update_solver_state(state: DataFrame, step_size: float, beta: float) -> DataFrame:
    direction = F.expr("residual / diagonal") + beta * F.col("direction")
    direction_product = F.col("product") + beta * F.col("direction_product")
    updates = {
        "solution": F.col("solution") + step_size * direction,
        "residual": F.col("residual") - step_size * direction_product,
        "direction": direction,
        "direction_product": direction_product,
    }
    return state.withColumns(updates).drop("product")

"""Least-squares regression on integer columns, using exact sums computed in a single pass.

Write request sizes and timings are strongly correlated, and floating-point solvers cannot
distinguish near from perfect collinearity. Exact sums can, and are independent of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * w for name, w in self.weights.items()), F.lit(self.intercept)
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Regress `label` on `features` with an intercept. Return None if there is no unique fit."""
    terms = ["1", *features]
    sum_exprs = [
        f"sum(CAST({a} AS DECIMAL(19, 0)) * CAST({b} AS DECIMAL(19, 0)))"
        for a in terms
        for b in [*terms, label]
    ]
    totals = df.dropna(subset=[*features, label]).selectExpr(*sum_exprs).first()
    normal_equations = batched(
        (Fraction(total or 0) for total in totals), len(terms) + 1
    )
    solution = _solve_linear_system([list(equation) for equation in normal_equations])
    if solution is None:
        return None
    return LinearModel(
        float(solution[0]), dict(zip(features, map(float, solution[1:])))
    )


def _solve_linear_system(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations by Gauss-Jordan elimination.

    Return None on a zero pivot, which for normal equations means the matrix is singular.
    """
    for i in range(len(equations)):
        if equations[i][i] == 0:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [a - row[i] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[i] = pivot_row
    return [row[-1] for row in equations]

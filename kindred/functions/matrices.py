"""SQL expressions for small matrices, stored as arrays of rows or as one column per cell."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(size: int, cell_sql: Callable[[int, int], str]) -> str:
    """Build the SQL for a square matrix whose entries are `cell_sql(i, j)`."""
    rows = (
        f"array({', '.join(cell_sql(i, j) for j in range(size))})" for i in range(size)
    )
    return f"array({', '.join(rows)})"


def matrix_inverse_sql(column: str) -> str:
    """Build the SQL for a struct with the `inverse` and `log_determinant` of a positive definite matrix.

    Applying the sweep operator to every pivot yields the negated inverse. The determinant is the product
    of the pivots.
    """
    return f"""
        aggregate(
            sequence(0, size({column}) - 1),
            named_struct('cells', {column}, 'log_determinant', 0D),
            (swept, k) -> named_struct(
                'cells', transform(swept.cells, (line, i) -> transform(line, (cell, j) ->
                    CASE WHEN i = k AND j = k THEN -1 / cell
                         WHEN i = k OR j = k THEN cell / swept.cells[k][k]
                         ELSE cell - line[k] * swept.cells[k][j] / swept.cells[k][k] END)),
                'log_determinant', swept.log_determinant + ln(swept.cells[k][k])),
            swept -> named_struct(
                'inverse', transform(swept.cells, line -> transform(line, cell -> -cell)),
                'log_determinant', swept.log_determinant))"""


def solve_linear_systems(equations: DataFrame, size: int) -> DataFrame:
    """Add the `solution` of each row's positive definite system, using Gaussian elimination in generated code.

    The `cell_<i>_<j>` columns hold the upper triangle of the augmented matrix, with the right-hand side
    at `j = size`. They are overwritten during elimination.
    """
    for pivot in range(size - 1):
        equations = equations.withColumns(
            {
                f"cell_{i}_{j}": F.expr(
                    f"cell_{i}_{j} - cell_{pivot}_{i} * cell_{pivot}_{j} / cell_{pivot}_{pivot}"
                )
                for i in range(pivot + 1, size)
                for j in range(i, size + 1)
            }
        )
    for i in reversed(range(size)):
        solved_terms = "".join(
            f" - cell_{i}_{j} * cell_{j}_{size}" for j in range(i + 1, size)
        )
        equations = equations.withColumn(
            f"cell_{i}_{size}",
            F.expr(f"(cell_{i}_{size}{solved_terms}) / cell_{i}_{i}"),
        )
    return equations.withColumn(
        "solution", F.array(*(f"cell_{i}_{size}" for i in range(size)))
    )

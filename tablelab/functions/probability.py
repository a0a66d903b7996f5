"""Tail probabilities computed with the special functions of Commons Math, which ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom the beta form loses precision, while the normal approximation
# with one correction term is accurate to 1e-12.
_NORMAL_APPROX_DF = 1e6


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *args
    ).cast("double")


def student_t_p_value(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or null if either argument is null."""
    abs_t = F.abs(t)
    dof = as_column(degrees_of_freedom)
    half = F.lit(0.5)
    t_squared = abs_t * abs_t
    density = F.exp(t_squared / -2) / math.sqrt(2 * math.pi)
    normal_approx = _call_special_function(
        "Erf", "erfc", abs_t / math.sqrt(2)
    ) + density * abs_t * (t_squared + 1) / (2 * dof)
    # Two complementary forms, each used where its argument stays away from 1, to avoid losing precision.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return (
        F.when(F.isnull(t_squared + dof), None)
        .when(dof > _NORMAL_APPROX_DF, normal_approx)
        .when(t_squared < 1, 1 - central_prob)
        .otherwise(tail_prob)
    )

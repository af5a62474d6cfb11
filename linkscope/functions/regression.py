"""Least-squares fits expressed as aggregates, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two predictors count as collinear when 1 - r^2 between them is within rounding error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_line(y: str, x: str) -> list[Column]:
    """Return the ``slope``, ``intercept`` and ``r2`` aggregates for a linear regression of ``y`` on ``x``.

    All are null unless ``x`` has at least two distinct values. A constant ``y`` is fitted perfectly,
    so its ``r2`` is 1.
    """
    agg_exprs = {
        "slope": f"regr_slope({y}, {x})",
        "intercept": f"regr_intercept({y}, {x})",
        "r2": f"if(min({y}) = max({y}), 1d, regr_r2({y}, {x}))",
    }
    return [
        F.expr(f"if(min({x}) < max({x}), {sql}, NULL) AS {name}")
        for name, sql in agg_exprs.items()
    ]


def fitted_value(x: str) -> Column:
    """Return the predicted value at ``x`` using the ``slope`` and ``intercept`` columns."""
    return F.expr(f"intercept + slope * {x}")


def fit_plane(y: str, a: str, b: str) -> tuple[Column, Column, Column]:
    """Regress ``y`` on ``a`` and ``b``, returning the intercept and both coefficients, or nulls if not unique."""
    var_a = F.var_pop(a)
    var_b = F.var_pop(b)
    cov_ab = F.covar_pop(a, b)
    cov_ay = F.covar_pop(a, y)
    cov_by = F.covar_pop(b, y)
    raw_determinant = var_a * var_b - cov_ab * cov_ab
    determinant = F.when(
        raw_determinant > _COLLINEARITY_TOLERANCE * var_a * var_b, raw_determinant
    )
    coef_a = (cov_ay * var_b - cov_by * cov_ab) / determinant
    coef_b = (cov_by * var_a - cov_ay * cov_ab) / determinant
    return F.avg(y) - coef_a * F.avg(a) - coef_b * F.avg(b), coef_a, coef_b

"""Aggregate expressions for use in ``groupBy(...).agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    from_json,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from forecourt.functions.ratios import rounded_ratio
from forecourt.functions.squares import (
    terms_greater_equal,
    square_terms,
    to_abs_thousandths,
)


def short_series_median(value_col: str) -> Column:
    """Return the lower median of a small, calendar-bounded group, such as the weeks of one year.

    For groups of any size use ``operators.distribution.describe``.
    """
    return try_element_at(
        sort_array(collect_list(value_col)), ceil(count(value_col) / 2).cast("int")
    )


def rounded_stddev(amount_col: str) -> Column:
    """Return the population standard deviation of scale-3 amounts, correctly rounded to three decimal places.

    Computes ``sqrt(n * sum(x * x) - sum(x) ** 2) / n`` bit by bit in units of 0.0005 by comparing integer squares.
    The rounding is therefore exact for amounts of any magnitude, including ties between two thousandths.
    """
    n = count(amount_col)
    sum_of_squares = [
        F.sum(term) for term in square_terms(to_abs_thousandths(col(amount_col)))
    ]
    square_of_sum = square_terms(to_abs_thousandths(F.sum(amount_col)))
    radicand = [
        (lhs * n - rhs) * 4
        for lhs, rhs in zip(sum_of_squares, square_of_sum, strict=True)
    ]

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = (acc["halves"] + bit).cast("decimal(21,0)")
        is_within_bound = terms_greater_equal(
            [acc["radicand"][i] for i in range(len(radicand))],
            square_terms(candidate * acc["n"]),
        )
        return when(is_within_bound, acc.withField("halves", candidate)).otherwise(acc)

    bits = from_json(
        lit(str([2**bit for bit in reversed(range(68))])), "array<decimal(21,0)>"
    )
    zero = when(n > 0, 0).cast("decimal(21,0)")
    initial_state = struct(
        zero.alias("halves"), n.alias("n"), array(radicand).alias("radicand")
    )
    return aggregate(
        bits,
        initial_state,
        try_set_bit,
        lambda acc: rounded_ratio(acc["halves"], lit(2000), 20, 3),
    )


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has multiple distinct values. Avoids variance, which rounding can make non-zero."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over complete pairs, or null instead of raising when either side is constant."""
    is_complete = x.isNotNull() & y.isNotNull()
    coefficient = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(
        has_multiple_values(when(is_complete, x))
        & has_multiple_values(when(is_complete, y)),
        coefficient,
    )


def fit_two_factor_ols(
    y: Column, a: Column, b: Column, max_collinearity: float = 0.999999
) -> Column:
    """Fit an OLS regression of ``y`` on ``a`` and ``b`` with an intercept, using centred moments in one pass.

    Returns a struct of ``intercept``, ``a_coef``, ``b_coef`` and ``r_squared``, or null when the model is not
    identified: fewer than four rows, a constant variable, or predictors whose squared correlation
    exceeds ``max_collinearity``. The three columns must not be null.
    """
    var_a = var_pop(a)
    var_b = var_pop(b)
    var_y = var_pop(y)
    cov_ab = covar_pop(a, b)
    cov_ay = covar_pop(a, y)
    cov_by = covar_pop(b, y)
    determinant = var_a * var_b - cov_ab * cov_ab
    a_coef = try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    b_coef = try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    is_identified = (
        (count(y) >= 4)
        & has_multiple_values(y)
        & has_multiple_values(a)
        & has_multiple_values(b)
        & (cov_ab * cov_ab <= var_a * var_b * max_collinearity)
    )
    fit = struct(
        (avg(y) - a_coef * avg(a) - b_coef * avg(b)).alias("intercept"),
        a_coef.alias("a_coef"),
        b_coef.alias("b_coef"),
        try_divide(a_coef * cov_ay + b_coef * cov_by, var_y).alias("r_squared"),
    )
    return when(is_identified, fit)

"""Numeric expressions that are deterministic regardless of row order and row count."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

INFINITY = float("inf")

# Doubles represent integers exactly up to about 9e15. This is that many cents, in dollars.
_LARGEST_EXACT_AMOUNT = 9e13

# Number and radix of the digit groups produced by long division.
_DIGIT_GROUPS = 5
_DIGIT_GROUP_SIZE = 10**11


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < INFINITY, value)


def finite_or_zero(value: Column) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinite values with 0."""
    return coalesce(finite_or_null(value).cast("double"), lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or 0 if it is undefined."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts in an aggregation, returning 0 if there are none.

    Whole cents are summed exactly and separately from the remainders, so totals of ordinary prices
    do not vary with partitioning and equal totals compare equal. Unlike a decimal sum, this uses
    only primitive types and propagates amounts that a decimal cannot represent.
    """
    cents = when(F.abs(amount) < _LARGEST_EXACT_AMOUNT, rint(amount * 100)).otherwise(
        0.0
    )
    return coalesce(F.sum(cents) / 100 + F.sum(amount - cents / 100), lit(0.0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether a ratio of integers is at least ``threshold``, using exact arithmetic.

    The threshold is interpreted as an exact decimal, so 7/100 meets a threshold of 0.07.
    """
    bound = Fraction(str(threshold))
    dtype = "decimal(38,0)"
    return (
        numerator.cast(dtype) * bound.denominator
        >= denominator.cast(dtype) * bound.numerator
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for a fraction between 0 and 1 from its first 55 decimal places.

    Distinct fractions with denominators below 1e27 differ within those digits, whereas close
    fractions round to the same double once the underlying counts reach the millions.
    """
    remainder = numerator.cast("decimal(38,0)")
    digit_groups = []
    for _ in range(_DIGIT_GROUPS):
        shifted = remainder * _DIGIT_GROUP_SIZE
        digit_groups.append(call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return array(*digit_groups)


def deterministic_uniform(seed: int, *key_cols: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seed`` and ``key_cols``.

    A task retried after an executor failure therefore produces the same values.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)

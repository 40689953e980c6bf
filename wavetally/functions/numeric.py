"""Precision-sensitive numeric expressions. The last digit matters because published metrics are rounded in stages."""

from __future__ import annotations

from wavetally.functions.sql import bind_x


def nan_to_null(x: str) -> str:
    """Convert NaN to null. Spark would otherwise count it and sort it above every number."""
    return f"nanvl({x}, NULL)"


def is_whole(x: str) -> str:
    """Check whether a double is a finite whole number."""
    return f"({x} - rint({x}) = 0)"


def percent(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator * 100`` in that order, or null if ``denominator`` is 0."""
    return f"(try_divide({numerator}, {denominator}) * 100)"


def round_scaled(x: str, digits: int) -> str:
    """Scale, then round half to even, matching NumPy: 2.675 becomes 2.68."""
    scale = f"1e{digits}D"
    return f"(rint(({x}) * {scale}) / {scale} + 0D)"


def round_exact(x: str, digits: int) -> str:
    """Round the exact binary value half to even, matching Python: 2.675 becomes 2.67.

    Spark's ``round`` and ``bround`` use the decimal string representation instead. Here, if the scaled
    value is exactly halfway between integers, the floating-point error of the multiplication breaks
    the tie. The error is recovered by splitting ``x`` into its leading 24 bits and the remainder,
    both of which scale exactly for up to 10 digits (Dekker, 1971).
    """
    scale = f"1e{digits}D"
    scaled = f"x * {scale}"
    error = f"(float(x) * {scale} - {scaled}) + (x - float(x)) * {scale}"
    tie_breaker = f"if(abs({scaled} % 1) = 0.5D, signum({error}) / 2, 0D)"
    rounded = f"if(abs({scaled}) < {2**53}D, rint({scaled} + {tie_breaker}) / {scale}, x) + 0D"
    return bind_x(x, rounded)


def accurate_sum(x: str, weight: str = "1") -> str:
    """Build an aggregate for the sum of ``x * weight`` that is nearly independent of row order.

    A plain sum of doubles varies in its low-order bits between runs, which can flip a mean that lies
    on a rounding boundary. Multiples of 1/1024 sum exactly, so only the small remainders accumulate
    floating-point error, which stays far below the least significant bit of the total.
    """
    quantized = f"if(abs({x}) < 1e15D, rint(({x}) * 1024) / 1024, {x})"
    return f"(sum({quantized} * {weight}) + sum(nanvl(({x}) - {quantized}, 0D) * {weight}))"


def mean_of_hundredths(x: str) -> str:
    """Build an aggregate for the exact mean of two-decimal values, rounded half to even to two decimals."""
    return f"(rint(try_divide(sum(rint({x} * 100)), count({x}))) / 100 + 0D)"

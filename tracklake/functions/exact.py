"""Means computed with decimal arithmetic for deterministic rounding.

Measures have few decimal places, so their means often fall exactly on a rounding tie. With a sum
of doubles, the tie could round either way depending on partitioning; decimals avoid that. Values
too large for a decimal have no fractional part to preserve and fall back to doubles.
"""


def mean(value: str, scale: int) -> str:
    """Build an aggregate for the mean of the non-null values, rounded half away from zero."""
    total = f"try_sum(try_cast({value} AS decimal(38, 18)))"
    exact_mean = f"cast(round(try_divide({total}, count({value})), {scale}) AS double)"
    fits_decimal = f"max(abs({value})) < 1e19"
    return f"coalesce(CASE WHEN {fits_decimal} THEN {exact_mean} END, round(avg({value}), {scale}))"


def midpoint(left: str, right: str, scale: int) -> str:
    """Return the mean of two values, rounded half away from zero, or null if either is null."""
    total = (
        f"try_cast({left} AS decimal(35, 20)) + try_cast({right} AS decimal(35, 20))"
    )
    return f"coalesce(cast(round(({total}) * 0.5, {scale}) AS double), {left} / 2 + {right} / 2)"

"""Lossless, order-preserving encoding of a (count, positive double) pair as a single decimal.

Spark uses hash aggregation for decimals, whereas ``min`` over a struct requires sort aggregation. The double
is decomposed exactly into a binary exponent and an integer significand.
"""

from __future__ import annotations

_LOWEST_EXPONENT, _HIGHEST_EXPONENT = -1074, 1023
_NUM_EXPONENTS = _HIGHEST_EXPONENT - _LOWEST_EXPONENT + 1
# Rounding in log2 can put the exponent off by one near a power of two, so the significand has guard bits.
_SCALE = "pow(2, 54)"
_SIGNIFICANDS = f"{10**17}BD"


def pack_pair(count: str, value: str) -> str:
    """Return SQL that encodes a non-negative integer ``count`` and a finite, positive ``value`` as a sort key."""
    exponent = f"least(greatest(floor(log2({value})), {_LOWEST_EXPONENT}), {_HIGHEST_EXPONENT})"
    prefix = f"bigint({count}) * {_NUM_EXPONENTS} + {exponent} - ({_LOWEST_EXPONENT})"
    return f"CAST({prefix} AS DECIMAL(18)) * {_SIGNIFICANDS} + bigint({value} / pow(2, {exponent}) * {_SCALE})"


def unpack_pair(key: str) -> tuple[str, str]:
    """Return SQL expressions that decode the count and value from ``key``; both are null for a null key."""
    prefix = f"({key} DIV {_SIGNIFICANDS})"
    exponent = f"{prefix} % {_NUM_EXPONENTS} + ({_LOWEST_EXPONENT})"
    return (
        f"int({prefix} DIV {_NUM_EXPONENTS})",
        f"bigint({key} % {_SIGNIFICANDS}) / {_SCALE} * pow(2, {exponent})",
    )

"""Column expressions shared by the operators: rounding, guarded ratios, text-to-number parsing, labels."""
from grainledger.functions.numeric import (
    PLAIN_NUMBER_PATTERN,
    parse_plain_number,
    ratio,
    ratio_zero_when_both_zero,
    round_half_even,
    whole_number,
)

__all__ = [
    "PLAIN_NUMBER_PATTERN",
    "parse_plain_number",
    "ratio",
    "ratio_zero_when_both_zero",
    "round_half_even",
    "whole_number",
]

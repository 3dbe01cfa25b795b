"""Column expressions shared by every job."""

from terrastat.functions.numbers import count_value, decimal_comma, ratio, rnd, safe_div, weight_value, whole_or_null
from terrastat.functions.text import code_key, cut_code, fold, fold_literal, slug, strip_accents, title_case, upper_trim

__all__ = [
    "code_key", "count_value", "cut_code", "decimal_comma", "fold", "fold_literal", "ratio",
    "rnd", "safe_div", "slug", "strip_accents", "title_case", "upper_trim", "weight_value",
    "whole_or_null",
]

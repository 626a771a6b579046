"""Comparison of row lists as multisets."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def same_rows(left, right, places: int = 6) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats rounded to ``places``."""
    a = Counter(tuple(_norm(v, places) for v in r) for r in left)
    b = Counter(tuple(_norm(v, places) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a}; only right {only_b}"

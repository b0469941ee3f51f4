"""Comparison helper of the tests."""

from __future__ import annotations


def rows(df, *cols):
    """Sorted plain tuples of the named columns (all columns when none are named)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

"""Helpers for reading results and physical plans in tests."""

from __future__ import annotations

import contextlib
import io


def rows(df):
    return [tuple(r) for r in df.collect()]


def physical_plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()

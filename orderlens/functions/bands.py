"""Banding of numeric measures into labelled intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def band_labels(edges: Sequence[float]) -> list[str]:
    """Labels for bands closed below and open above, the last unbounded."""
    labels = [f"<{_fmt(edges[0])}"]
    labels += [f"{_fmt(a)}-{_fmt(b)}" for a, b in zip(edges, edges[1:])]
    labels.append(f"{_fmt(edges[-1])}+")
    return labels


def band(value: Column, edges: Sequence[float], labels: Sequence[str] | None = None,
         null_label: str = "none") -> Column:
    """Label each value with its band; a null value gets ``null_label``."""
    labels = list(labels or band_labels(edges))
    expr = F.when(value.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))

"""Stacking trip tables of different services."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_services(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_all_columns(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by name; a column missing from a frame reads NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_common_columns(
    frames: Sequence[DataFrame], renames: Sequence[Mapping[str, str]] | None = None
) -> DataFrame:
    """Rename per frame, keep the columns every frame shares, and stack them.

    Shared columns keep the order of the first frame.
    """
    renames = renames or [{} for _ in frames]
    renamed = [f.withColumnsRenamed(dict(r)) if r else f for f, r in zip(frames, renames)]
    common = [c for c in renamed[0].columns if all(c in f.columns for f in renamed[1:])]
    return union_services(*[f.select(*common) for f in renamed])

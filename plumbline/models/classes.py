"""Class counts and balanced class weights for a training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.categories import BINARY_LABELS, is_valid_label, map_values


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class. ``rows`` holds only the observed classes, in the order of ``classes``."""

    label: str
    classes: Sequence[Any]
    rows: Mapping[Any, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label_col: str = "label",
        classes: Sequence[Any] = BINARY_LABELS,
    ) -> ClassCounts:
        """Count the rows per class, ignoring labels that are not in ``classes``."""
        counts = dict(
            df.filter(is_valid_label(label_col, classes))
            .groupBy(label_col)
            .count()
            .collect()
        )
        return cls(
            label_col,
            classes,
            {name: counts[name] for name in classes if name in counts},
        )

    @property
    def total(self) -> int:
        """The number of labelled rows."""
        return sum(self.rows.values())

    def require_all(self) -> ClassCounts:
        """Return ``self``, or raise ``ValueError`` if any class has no rows."""
        if missing := [name for name in self.classes if name not in self.rows]:
            raise ValueError(f"The training rows lack the classes {missing}.")
        return self

    def weight(self) -> Column:
        """Return a sample weight column with the same total for every class and an overall mean of 1."""
        weights = {
            name: self.total / (len(self.rows) * count)
            for name, count in self.rows.items()
        }
        return (
            map_values(self.label, weights) if weights else F.lit(None).cast("double")
        )

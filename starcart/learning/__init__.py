"""Models trained on the shop's data and evaluated on held-out data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and a short ``report`` with evaluation metrics or a model summary."""

    rows: DataFrame
    report: DataFrame

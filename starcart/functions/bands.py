"""Bucketing of ages and prices into labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous bins: ``labels[i]`` has exclusive upper bound ``edges[i]``; the last is unbounded."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    unknown: str

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or sorted(self.edges) != list(
            self.edges
        ):
            raise ValueError("bands need ascending edges and one label more than edges")

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the band containing the value, or ``unknown`` for null and NaN."""
        value = as_column(value)
        case_expr = F.when(value.isNull() | F.isnan(value), self.unknown)
        for edge, label in zip(self.edges, self.labels):
            case_expr = case_expr.when(value < edge, label)
        return case_expr.otherwise(self.labels[-1])


# Age and catalog price bands used in reports and dashboards.
AGE_BANDS = Bands(
    edges=(25, 35, 45, 55),
    labels=("18-24", "25-34", "35-44", "45-54", "55+"),
    unknown="Desconhecida",
)
PRICE_BANDS = Bands(
    edges=(10, 50, 200, 1000),
    labels=("Ate R$10", "R$10-50", "R$50-200", "R$200-1000", "Acima de R$1000"),
    unknown="Desconhecido",
)

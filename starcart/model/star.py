"""The full star schema, built lazily from raw products, users and carts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcart import schemas
from starcart.model.dimensions import (
    build_calendar_dimension,
    build_customer_dimension,
    build_product_dimension,
)
from starcart.model.sales import build_sales_fact, wide_sales
from starcart.model.staging import get_cart_headers
from starcart.operators.spread import spread
from starcart.quality.rules import build_validation_report
from starcart.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimensions. Field names match the table names."""

    dim_produtos: DataFrame
    dim_clientes: DataFrame
    dim_calendario: DataFrame
    fato_vendas: DataFrame


@dataclass(frozen=True)
class CartStar(Star):
    """A star schema that retains its dated source ``carts``, which have fewer rows than the fact."""

    carts: DataFrame

    @classmethod
    def of(
        cls, products: DataFrame, customers: DataFrame, carts: DataFrame
    ) -> "CartStar":
        """Build a star schema from two dimensions and carts with a ``data_pedido`` column."""
        calendar = build_calendar_dimension(get_cart_headers(carts))
        return cls(products, customers, calendar, build_sales_fact(carts), carts)

    @property
    def vendas_completo(self) -> DataFrame:
        """The denormalized wide table that dashboards import."""
        return wide_sales(self.carts, self.dim_produtos, self.dim_clientes)

    @property
    def validation(self) -> DataFrame:
        """A single-row report of violation counts for the four business rules."""
        return build_validation_report(self.carts, self.dim_clientes, self.dim_produtos)

    def tables(self) -> dict[str, DataFrame]:
        """Return the four star schema tables and the wide table, keyed by name."""
        return {name: getattr(self, name) for name in schemas.EXPORTED_TABLES}

    def with_stored_carts(self, scratch: ScratchSpace) -> "CartStar":
        """Return a copy with the dated carts eagerly materialized, not recomputed per table."""
        projected_carts = self.carts.select("id", "userId", "products", "data_pedido")
        return self.of(
            self.dim_produtos,
            self.dim_clientes,
            spread(scratch.materialize(projected_carts)),
        )


def build_star(
    products: DataFrame, users: DataFrame, dated_carts: DataFrame
) -> CartStar:
    """Build the star schema from raw products, users and carts. Does no I/O and drops no data.

    ``dated_carts`` must already have recorded or synthetic order dates attached.
    """
    return CartStar.of(
        build_product_dimension(products), build_customer_dimension(users), dated_carts
    )

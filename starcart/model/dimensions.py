"""The product, customer and calendar dimensions. Source keys are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart import schemas
from starcart.functions.bands import AGE_BANDS, PRICE_BANDS
from starcart.functions.dates import calendar_attributes
from starcart.functions.numbers import parse_number
from starcart.functions.text import default_brand, full_name
from starcart.model.staging import flatten_customers, flatten_products
from starcart.operators.series import build_date_spine


def build_product_dimension(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build ``dim_produtos`` from raw products, with a default brand, numeric price and price band.

    ``keep`` lists additional staging columns to append.
    """
    staged = flatten_products(products)
    brand = "marca" if "marca" in staged.columns else F.lit(None)
    return (
        staged.withColumns(
            {"marca": default_brand(brand), "preco": parse_number("preco")}
        )
        .withColumn("faixa_preco", PRICE_BANDS.label("preco"))
        .select(*schemas.DIM_PRODUCT.names, *keep)
    )


def build_customer_dimension(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build ``dim_clientes`` from raw users, with a full name, numeric age and age band.

    ``keep`` lists additional staging columns to append.
    """
    cleaned_columns = {
        "nome_completo": full_name("nome", "sobrenome"),
        "idade": parse_number("idade"),
    }
    return (
        flatten_customers(users)
        .withColumns(cleaned_columns)
        .withColumn("faixa_etaria", AGE_BANDS.label("idade"))
        .select(*schemas.DIM_CUSTOMER.names, *keep)
    )


def build_calendar_dimension(sales: DataFrame) -> DataFrame:
    """Build ``dim_calendario`` over the ``data_pedido`` range, including days without sales."""
    return build_date_spine(sales, "data_pedido", "data").withColumns(
        calendar_attributes("data")
    )

"""Flatten raw nested records and apply the model's column names. Values are left unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.flatten import flatten

# Mappings from source fields to model column names.
PRODUCT_COLUMNS = {
    "id": "produto_id",
    "title": "titulo",
    "category": "categoria",
    "brand": "marca",
    "price": "preco",
    "discountPercentage": "desconto_pct",
    "rating": "avaliacao",
    "stock": "estoque",
    "availabilityStatus": "status_estoque",
}
CUSTOMER_COLUMNS = {
    "id": "cliente_id",
    "firstName": "nome",
    "lastName": "sobrenome",
    "age": "idade",
    "gender": "genero",
    "address.city": "cidade",
    "address.state": "estado",
    "address.country": "pais",
    "company.name": "empresa",
    "company.department": "departamento",
    "company.title": "cargo",
}
CART_COLUMNS = {"id": "pedido_id", "userId": "cliente_id"}
LINE_COLUMNS = {
    "id": "produto_id",
    "quantity": "quantidade",
    "price": "preco_unit",
    "discountPercentage": "desconto_pct",
}


def flatten_products(products: DataFrame) -> DataFrame:
    """Flatten product records or updates. Unmapped fields pass through."""
    return flatten(products, PRODUCT_COLUMNS)


def flatten_customers(users: DataFrame) -> DataFrame:
    """Flatten user records or updates. Unmapped fields pass through."""
    return flatten(users, CUSTOMER_COLUMNS)


def line_count() -> Column:
    """Return a cart's line count, or 0 for a null array. Reads a single nested column."""
    return F.coalesce(F.array_size("products.id"), F.lit(0))


def explode_cart_lines(carts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode carts or cart events into one row per line, with a 1-based ``line_no``.

    Duplicate products are not merged, and cart-level columns are repeated on each line. An empty
    cart produces no rows or, with ``keep_empty``, one row with null line columns.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    exploded = carts.withColumnsRenamed(CART_COLUMNS).select(
        "*", explode_fn("products").alias("_index", "_entry")
    )
    line_fields = {name: F.col("_entry")[field] for field, name in LINE_COLUMNS.items()}
    lines = exploded.withColumns({"line_no": F.col("_index") + 1, **line_fields})
    return lines.drop("products", "_index", "_entry")


def explode_cart_products(carts: DataFrame) -> DataFrame:
    """Like :func:`explode_cart_lines`, but read only ``produto_id``, not prices or quantities."""
    renamed = carts.withColumnsRenamed(CART_COLUMNS)
    return renamed.withColumn("produto_id", F.explode("products.id")).drop("products")


def get_cart_headers(carts: DataFrame) -> DataFrame:
    """Return non-empty carts without their ``products`` array. Duplicate carts are kept."""
    return (
        carts.filter(line_count() > 0).withColumnsRenamed(CART_COLUMNS).drop("products")
    )

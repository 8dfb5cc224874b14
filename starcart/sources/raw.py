"""The shop's raw tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from starcart import schemas

RAW_TABLES = {
    "raw_products": schemas.RAW_PRODUCT,
    "raw_users": schemas.RAW_USER,
    "raw_carts": schemas.RAW_CART,
    "order_dates": schemas.ORDER_DATE,
    "cart_feed": schemas.CART_EVENT,
    "product_updates": schemas.PRODUCT_UPDATE,
    "user_updates": schemas.USER_UPDATE,
    "api_responses": schemas.RESPONSE,
    "csv_exports": schemas.ARCHIVED_FILE,
}


def raw_path(folder: str, table_name: str) -> str:
    """Return a raw table's path, which may be a single file or a folder of part files."""
    return f"{folder}/{table_name}.parquet"


def read_raw(
    spark: SparkSession, folder: str, table_name: str, all_fields: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema, or infer the schema if ``all_fields`` is set."""
    reader = spark.read if all_fields else spark.read.schema(RAW_TABLES[table_name])
    return reader.parquet(raw_path(folder, table_name))

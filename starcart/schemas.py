"""Declared schemas for the raw inputs and star schema tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and then ``fields`` by name into a struct of nullable fields."""
    base_fields = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in {**base_fields, **fields}.items()
        ]
    )


ADDRESS = record(city=STRING, state=STRING, country=STRING)
COMPANY = record(name=STRING, department=STRING, title=STRING)
CART_LINES = ArrayType(
    record(id=LONG, quantity=LONG, price=DOUBLE, discountPercentage=DOUBLE)
)

# Catalog prices and ages arrive as numbers or free text, so keep them as strings until modelling.
RAW_PRODUCT = record(
    id=LONG,
    title=STRING,
    description=STRING,
    category=STRING,
    brand=STRING,
    price=STRING,
    discountPercentage=DOUBLE,
    rating=DOUBLE,
    stock=LONG,
    availabilityStatus=STRING,
    dimensions=record(width=DOUBLE, height=DOUBLE, depth=DOUBLE),
)
RAW_USER = record(
    id=LONG,
    firstName=STRING,
    lastName=STRING,
    age=STRING,
    gender=STRING,
    email=STRING,
    phone=STRING,
    address=ADDRESS,
    company=COMPANY,
)
RAW_CART = record(
    id=LONG, userId=LONG, products=CART_LINES, total=DOUBLE, discountedTotal=DOUBLE
)
ORDER_DATE = record(pedido_id=LONG, data_pedido=DATE)

COLLECTIONS = {"products": RAW_PRODUCT, "users": RAW_USER, "carts": RAW_CART}

CART_EVENT = record(
    event_id=LONG,
    id=LONG,
    action=STRING,
    userId=LONG,
    orderedAt=TIMESTAMP,
    receivedAt=TIMESTAMP,
    products=CART_LINES,
)
PRODUCT_UPDATE = record(
    update_id=LONG,
    id=LONG,
    changedAt=TIMESTAMP,
    deleted=BOOLEAN,
    title=STRING,
    category=STRING,
    brand=STRING,
    price=STRING,
    rating=DOUBLE,
    stock=LONG,
    availabilityStatus=STRING,
)
USER_UPDATE = record(
    update_id=LONG,
    id=LONG,
    changedAt=TIMESTAMP,
    firstName=STRING,
    lastName=STRING,
    age=STRING,
    gender=STRING,
    address=ADDRESS,
    company=COMPANY,
)
RESPONSE = record(
    response_id=LONG,
    endpoint=STRING,
    page_id=LONG,
    fetchedAt=TIMESTAMP,
    status=INT,
    body=STRING,
)
ARCHIVED_FILE = record(file_id=LONG, table_name=STRING, content=STRING)

DIM_PRODUCT = record(
    produto_id=LONG,
    titulo=STRING,
    categoria=STRING,
    marca=STRING,
    preco=DOUBLE,
    faixa_preco=STRING,
    avaliacao=DOUBLE,
    estoque=LONG,
    status_estoque=STRING,
)
DIM_CUSTOMER = record(
    cliente_id=LONG,
    nome_completo=STRING,
    idade=DOUBLE,
    faixa_etaria=STRING,
    genero=STRING,
    cidade=STRING,
    estado=STRING,
    pais=STRING,
    empresa=STRING,
    departamento=STRING,
    cargo=STRING,
)
CALENDAR_ATTRIBUTES = record(
    ano=INT,
    mes=INT,
    nome_mes=STRING,
    ano_mes=STRING,
    trimestre=INT,
    dia_semana=INT,
    nome_dia=STRING,
    fim_de_semana=BOOLEAN,
)
DIM_CALENDAR = record(record(data=DATE), CALENDAR_ATTRIBUTES)
FACT_SALES = record(
    pedido_id=LONG,
    data_pedido=DATE,
    cliente_id=LONG,
    produto_id=LONG,
    quantidade=LONG,
    preco_unit=DOUBLE,
    desconto_pct=DOUBLE,
    valor_bruto=DOUBLE,
    valor_desconto=DOUBLE,
    valor_liquido=DOUBLE,
)
WIDE_SALES = record(FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER, CALENDAR_ATTRIBUTES)

STAR_TABLES = {
    "dim_produtos": DIM_PRODUCT,
    "dim_clientes": DIM_CUSTOMER,
    "dim_calendario": DIM_CALENDAR,
    "fato_vendas": FACT_SALES,
}
EXPORTED_TABLES = {**STAR_TABLES, "vendas_completo": WIDE_SALES}

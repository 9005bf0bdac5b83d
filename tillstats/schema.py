"""Column names and types for sales and their derived measures."""

ROW_NO = "row_no"
MESSAGE_ID = "message_id"
SOURCE_TABLE = "source_table"
SOURCE_ID = "source_id"

TIME = "fecha"
CHANNEL = "canal"
SKU = "sku"
UNITS = "unidades"
DISCOUNT = "porcentaje_descuento"
AMOUNT = "monto_aplicado"
RECEIPT = "boleta"
STORE = "local_id"
CUSTOMER = "codigo_cliente"
BIRTH_DATE = "fecha_nacimiento"
GENDER = "genero"

DAY = "sale_day"
UNIT_AMOUNT = "monto_por_unidad"
AGE = "edad"
FREQUENCY = "frecuencia_compra"
IS_OUTLIER = "es_outlier"

# The fifteen sale columns as (column name, raw data type, header name in delimited files).
SALE_FIELDS = (
    (TIME, "string", "FECHA"),
    (CHANNEL, "string", "CANAL"),
    (SKU, "string", "SKU"),
    ("producto", "string", "PRODUCTO"),
    (UNITS, "bigint", "UNIDADES"),
    (DISCOUNT, "double", "PORCENTAJE DESCUENTO"),
    (AMOUNT, "double", "MONTO APLICADO"),
    (RECEIPT, "bigint", "BOLETA"),
    (STORE, "bigint", "LOCAL"),
    (CUSTOMER, "string", "CODIGO CLIENTE"),
    ("run_cliente", "string", "RUN CLIENTE"),
    ("nombres", "string", "NOMBRES"),
    ("apellidos", "string", "APELLIDOS"),
    (BIRTH_DATE, "string", "FECHA NACIMIENTO"),
    (GENDER, "bigint", "GENERO"),
)
SALE_COLUMNS = tuple(name for name, _, _ in SALE_FIELDS)
SALE_DDL = ", ".join(f"{name} {dtype}" for name, dtype, _ in SALE_FIELDS)

_CLEAN_TYPES = {TIME: "timestamp_ntz", BIRTH_DATE: "date"}
CLEAN_SALE_DDL = ", ".join(
    f"{name} {_CLEAN_TYPES.get(name, dtype)}" for name, dtype, _ in SALE_FIELDS
)

# The numeric measures of a prepared sale, in reporting order.
MEASURES = (AMOUNT, UNITS, DISCOUNT, UNIT_AMOUNT, AGE, FREQUENCY)

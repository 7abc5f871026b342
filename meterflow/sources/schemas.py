"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType, NumericType

INPUT_SCHEMAS = {
    "maintenance_log": {
        "row_seq": "bigint",
        "eqmfcd": "string",
        "eqmfsn": "string",
        "usgda8": "timestamp_ntz",
        "cursmu": "double",
        "ltdsmu": "double",
        "usgcde": "string",
        "insccd": "string",
    },
    "oil_samples": {
        "row_seq": "bigint",
        "serialnumber": "string",
        "dbsserialnumber": "string",
        "sampleddate": "timestamp_ntz",
        "meterreading": "string",
        "sample_meter_units": "string",
        "testlist": "string",
        "description": "string",
    },
    "inspections": {
        "row_seq": "bigint",
        "serialnumber": "string",
        "manufacturer": "string",
        "dateopened": "timestamp_ntz",
        "smu": "double",
        "smutype": "string",
    },
    "telematics_daily": {
        "row_seq": "bigint",
        "serial_number": "string",
        "make": "string",
        "smu_reported_time": "timestamp_ntz",
        "smu_value": "double",
        "smu_unit": "string",
    },
    "meter_readings": {
        "ingest_seq": "bigint",
        "asset_id": "string",
        "alt_id": "string",
        "read_ts": "timestamp_ntz",
        "meter": "double",
        "unit": "string",
        "source_code": "string",
        "loaded_at": "timestamp_ntz",
    },
    "text_readings": {
        "line_no": "bigint",
        "asset_id": "string",
        "alt_id": "string",
        "read_text": "string",
        "meter_text": "string",
        "unit": "string",
        "source_code": "string",
    },
}

_NARROWER_TYPES = {
    "bigint": IntegralType,
    "double": NumericType,
    "timestamp_ntz": DateType,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_SCHEMAS[table].items())


def upcast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Upcast narrower numeric and date columns, common in databases, to the declared types."""
    declared_types = {
        field: INPUT_SCHEMAS[table].get(field.name.lower()) for field in df.schema
    }
    return df.withColumns(
        {
            field.name: df[field.name].cast(dtype)
            for field, dtype in declared_types.items()
            if isinstance(field.dataType, _NARROWER_TYPES.get(dtype, ()))
        }
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, failing on missing columns or type mismatches."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in INPUT_SCHEMAS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    return df.select(*INPUT_SCHEMAS[table])

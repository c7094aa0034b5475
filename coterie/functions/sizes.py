"""Estimate the in-memory size of a broadcast row."""

from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Eight bytes for the value or pointer, plus eight bytes of hash table overhead.
FIELD_BYTES = 16


def fixed_bytes(data_type: DataType) -> int:
    """Return the fixed size in bytes of a value of this type, summing over struct fields."""
    if isinstance(data_type, StructType):
        return sum(fixed_bytes(field.dataType) for field in data_type)
    return FIELD_BYTES


def variable_bytes(data_type: DataType, column: str = "") -> str:
    """Build a SQL expression for the extra bytes of strings and arrays in ``column`` (default: the whole row).

    Returns an empty string if the type has no variable-length data.
    """
    if isinstance(data_type, StructType):
        prefix = f"{column}." if column else ""
        parts = (
            variable_bytes(field.dataType, f"{prefix}`{field.name.replace('`', '``')}`")
            for field in data_type
        )
        return " + ".join(filter(None, parts))
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({column}), 0L)"
    if isinstance(data_type, ArrayType):
        fixed = f"{fixed_bytes(data_type.elementType)}L * array_size({column})"
        per_item = variable_bytes(data_type.elementType, "item")
        return f"coalesce({f'aggregate({column}, {fixed}, (n, item) -> n + {per_item})' if per_item else fixed}, 0L)"
    return ""

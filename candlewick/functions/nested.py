"""Schema evolution for nested types: type widening and casting values to the evolved schema."""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, schema_of_variant, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def get_field_types(struct: StructType) -> dict[str, DataType]:
    """Map a struct's field names to their data types, preserving field order."""
    return {field.name: field.dataType for field in struct}


def build_struct_type(field_types: dict[str, DataType]) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def escape_field_name(key: str) -> str:
    """Append a checksum to a JSON key to avoid case-insensitive field name collisions in Spark."""
    return f"{key}~{zlib.crc32(key.encode()):08x}"


def unescape_field_names(data_type: DataType) -> DataType:
    """Recursively restore escaped field names in `data_type` to their original JSON keys."""

    def unescape(name: str) -> str:
        key = name.rpartition("~")[0]
        return key if escape_field_name(key) == name else name

    if isinstance(data_type, StructType):
        return build_struct_type(
            {
                unescape(name): unescape_field_names(t)
                for name, t in get_field_types(data_type).items()
            }
        )
    return (
        ArrayType(unescape_field_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _both_instances_of(type_class: type, left: DataType, right: DataType) -> bool:
    return isinstance(left, type_class) and isinstance(right, type_class)


def widen_type(old_type: DataType, new_type: DataType) -> DataType:
    """Return the narrowest common type that can hold values of both types.

    Struct fields are merged, differing numeric types widen to long or double, and incompatible
    types fall back to string.
    """
    if _both_instances_of(StructType, old_type, new_type):
        merged_fields = get_field_types(old_type)
        for name, field_type in get_field_types(new_type).items():
            merged_fields[name] = widen_type(
                merged_fields.get(name, field_type), field_type
            )
        return build_struct_type(merged_fields)
    if _both_instances_of(ArrayType, old_type, new_type):
        return ArrayType(widen_type(old_type.elementType, new_type.elementType))
    if old_type == new_type or isinstance(new_type, NullType):
        return old_type
    if isinstance(old_type, NullType):
        return new_type
    if _both_instances_of(NumericType, old_type, new_type):
        return (
            LongType()
            if _both_instances_of(IntegralType, old_type, new_type)
            else DoubleType()
        )
    return StringType()


def cast_by_name(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, matching struct fields by name.

    Fields missing from the source and values that cannot be cast become null.
    """
    if source_type.simpleString() == target_type.simpleString():
        return value
    if _both_instances_of(StructType, source_type, target_type):
        return when(
            value.isNotNull(),
            F.struct(*_cast_fields(value.getField, source_type, target_type)),
        )
    if _both_instances_of(ArrayType, source_type, target_type):
        return transform(
            value,
            lambda x: cast_by_name(x, source_type.elementType, target_type.elementType),
        )
    if isinstance(source_type, (StructType, ArrayType)) and isinstance(
        target_type, StringType
    ):
        return to_json(value)
    if isinstance(source_type, VariantType):
        is_numeric = isinstance(target_type, NumericType)
        type_pattern = (
            "^(BIGINT|DECIMAL|DOUBLE)"
            if is_numeric
            else f"^{target_type.simpleString().upper()}"
        )
        value = when(schema_of_variant(value).rlike(type_pattern), value)
    return value.try_cast(target_type.simpleString())


def _cast_fields(
    get_field, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    source_types = get_field_types(source_schema)

    def cast_field(name: str, data_type: DataType) -> Column:
        for source_name in (name, escape_field_name(name)):
            if source_name in source_types:
                return cast_by_name(
                    get_field(source_name), source_types[source_name], data_type
                )
        return lit(None).cast(data_type)

    return [
        cast_field(name, data_type).alias(name)
        for name, data_type in get_field_types(target_schema).items()
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns and nested fields of `df` to match `schema`, including order."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*_cast_fields(quoted, df.schema, schema))

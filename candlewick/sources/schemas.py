"""Infer the nested schema of JSON documents and track schema drift per feed."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from candlewick.functions.nested import (
    escape_field_name,
    get_field_types,
    build_struct_type,
    widen_type,
)
from candlewick.sources.folders import VersionedDocument

# Spark describes JSON with variant type names; each capture group is named after the SQL type that
# replaces its match. Quoted field names are matched only so that they are left unchanged.
_VARIANT_TYPE_PATTERN = re.compile(
    r"`[^`]*`|\b(?:(?P<struct>OBJECT(?=<))|(?P<double>DECIMAL\(.*?\)))"
)


def parse_variant_schema(variant_schema: str | None) -> StructType:
    """Parse the output of `schema_of_variant_agg` into a `StructType`.

    Integers that fit become bigint, other numbers double, and mixed types variant. A field that
    has only ever been null stays void, so that later files can still determine its type.
    """
    if not variant_schema or not variant_schema.startswith("OBJECT"):
        return StructType()
    ddl = _VARIANT_TYPE_PATTERN.sub(
        lambda match: match.lastgroup or match[0], variant_schema
    )
    return StructType.fromDDL(ddl)


def merge_with_declared_type(inferred: DataType, declared: DataType) -> DataType:
    """Return the `declared` type, extended with the fields that appear only in `inferred`."""
    if isinstance(inferred, StructType) and isinstance(declared, StructType):
        extra_fields = get_field_types(inferred)
        declared_fields = {
            name: merge_with_declared_type(extra_fields.pop(name, dtype), dtype)
            for name, dtype in get_field_types(declared).items()
        }
        return build_struct_type(declared_fields | extra_fields)
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(
            merge_with_declared_type(inferred.elementType, declared.elementType)
        )
    return declared


def to_parquet_schema(
    schema: StructType, reserved_names: Iterable[str] = ()
) -> StructType:
    """Convert `schema` to a Parquet-compatible schema.

    Null-only fields are dropped until a value determines their type. A name that collides
    case-insensitively with an earlier field or `reserved_names` is escaped with `escape_field_name`.
    """
    used_names = {name.lower() for name in reserved_names}
    fields = {}
    for name, dtype in get_field_types(schema).items():
        if not isinstance(dtype, NullType):
            fields[escape_field_name(name) if name.lower() in used_names else name] = (
                _to_parquet_type(dtype)
            )
            used_names.add(name.lower())
    return build_struct_type(fields)


def _to_parquet_type(dtype: DataType) -> DataType:
    """Recursively map variants, empty structs and the element type of empty arrays to string."""
    if isinstance(dtype, StructType):
        return to_parquet_schema(dtype) or StringType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_parquet_type(dtype.elementType))
    return StringType() if isinstance(dtype, (NullType, VariantType)) else dtype


def iter_leaf_fields(
    dtype: DataType, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield the path, such as `payload[].id`, and the type name of every leaf field."""
    if isinstance(dtype, StructType):
        for name, field_type in get_field_types(dtype).items():
            yield from iter_leaf_fields(
                field_type, name if path is None else f"{path}.{name}"
            )
    elif isinstance(dtype, ArrayType):
        yield from iter_leaf_fields(dtype.elementType, f"{path}[]")
    else:
        yield path, _to_parquet_type(dtype).simpleString()


class SchemaStore:
    """Stores each feed's evolving schema, with a new version for every change."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def extend(self, feed: str, inferred_schema: StructType) -> StructType:
        """Merge `inferred_schema` into the feed's schema, adding fields and widening types; return it."""
        versions = VersionedDocument(self._spark, f"{self._root}/{feed}")
        version, schema_json = versions.latest()
        current_schema = (
            StructType.fromJson(schema_json) if schema_json else StructType()
        )
        merged_schema = widen_type(current_schema, inferred_schema)
        if merged_schema != current_schema:
            versions.publish(version + 1, merged_schema.jsonValue())
        return merged_schema

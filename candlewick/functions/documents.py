"""Validation and parsing of JSON documents stored as strings or variants."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_extract,
    schema_of_variant,
    sort_array,
    try_parse_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    NumericType,
    StructType,
    VariantType,
)

from candlewick.functions.nested import (
    cast_by_name,
    get_field_types,
    build_struct_type,
    unescape_field_names,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that is not JSON whitespace, or an empty string if none."""
    return regexp_extract(text, r"[^ \t\r\n]", 0)


def is_one_value(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is parsed as the first element of an array that must end in a sentinel the text cannot contain.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    tail = F.slice(from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2)
    return tail.eqNullSafe(array(sentinel))


def missing_keys(keys: Column, required_keys: Column) -> Column:
    """Return the `required_keys` absent from `keys` as a sorted, comma-separated string."""
    return array_join(sort_array(array_except(required_keys, keys)), ",")


def _iter_complex_fields(data_type: DataType) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the name and type of every struct or array field."""
    if isinstance(data_type, ArrayType):
        yield from _iter_complex_fields(data_type.elementType)
    for name, field_type in (
        get_field_types(data_type).items() if isinstance(data_type, StructType) else ()
    ):
        if isinstance(field_type, (StructType, ArrayType)):
            yield name, field_type
            yield from _iter_complex_fields(field_type)


def _type_prefix_pattern(data_type: DataType) -> str:
    """Build a regex for the start of `schema_of_variant` output for this type or for null."""
    if isinstance(data_type, ArrayType):
        return f"(VOID|ARRAY<{_type_prefix_pattern(data_type.elementType)})"
    return "(VOID|OBJECT<)" if isinstance(data_type, StructType) else ""


def matches_schema_nesting(document: Column | str, schema: StructType) -> Column:
    """Check whether a variant's objects and arrays match `schema`, allowing null or absent fields."""
    mismatch_patterns = [
        f"{name}: (?!{_type_prefix_pattern(field_type)})"
        for name, field_type in _iter_complex_fields(schema)
    ]
    return ~schema_of_variant(document).rlike(
        f"[< ]({'|'.join(mismatch_patterns) or '(?!)'})"
    )


def _build_intermediate_schema(
    target_type: DataType,
    declared_type: DataType | None,
    observed_types: list[DataType],
) -> DataType:
    """Return `target_type` with a variant for each declared field that needs per-value type checks."""
    observed_types = [t for t in observed_types if not isinstance(t, NullType)]
    if declared_type is None or not observed_types:
        return target_type
    if isinstance(target_type, ArrayType):
        element_types = [
            t.elementType if isinstance(t, ArrayType) else VariantType()
            for t in observed_types
        ]
        return ArrayType(
            _build_intermediate_schema(
                target_type.elementType, declared_type.elementType, element_types
            )
        )
    if isinstance(target_type, StructType):

        def resolve_field_type(name: str, field_type: DataType) -> DataType:
            observed_field_types = [
                (
                    get_field_types(t).get(name, NullType())
                    if isinstance(t, StructType)
                    else VariantType()
                )
                for t in observed_types
            ]
            return _build_intermediate_schema(
                field_type,
                get_field_types(declared_type).get(name),
                observed_field_types,
            )

        return build_struct_type(
            {
                name: resolve_field_type(name, t)
                for name, t in get_field_types(target_type).items()
            }
        )
    type_class = (
        NumericType if isinstance(target_type, NumericType) else type(target_type)
    )
    return (
        target_type
        if all(isinstance(t, type_class) for t in observed_types)
        else VariantType()
    )


def cast_variant_documents(
    df: DataFrame,
    document: Column,
    schema: StructType,
    keep: Sequence[str] = (),
    declared_schema: StructType | None = None,
    observed_types: Sequence[DataType] = (VariantType(),),
) -> DataFrame:
    """Cast the variant `document` to `schema` and select its fields after the `keep` columns.

    For fields in `declared_schema` (all fields by default), a value of the wrong type becomes null
    without affecting other values. A plain cast would coerce between numbers and strings, so these
    fields are checked per value, unless the `observed_types` of these same documents show that all
    values already match.
    """
    if not schema.fields:
        return df.select(*keep)
    intermediate_schema = _build_intermediate_schema(
        schema, declared_schema or schema, list(observed_types)
    )
    # The first cast matches fields by JSON key; the second renames them by position.
    typed_df = df.withColumn(
        "_shaped",
        document.try_cast(unescape_field_names(intermediate_schema)).cast(
            intermediate_schema
        ),
    )
    return typed_df.select(
        *keep, inline(array(cast_by_name(col("_shaped"), intermediate_schema, schema)))
    )


def parse_json_documents(
    df: DataFrame, text: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON objects in the column `text` and cast them with `cast_variant_documents`."""
    return cast_variant_documents(df, try_parse_json(text), schema, keep)

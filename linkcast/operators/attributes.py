"""Store edge attributes in a single ``VARIANT`` column that preserves each value's type.

This lets edges from different sources share a table even when their attributes differ in name,
type or nesting, and adding an attribute requires no schema change.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    is_variant_null,
    map_filter,
    regexp_extract,
    schema_of_variant,
    struct,
    to_variant_object,
    try_parse_json,
    when,
)

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import column_named, require_columns

_SCALAR_PATTERN = r"\A(?:true|false|-?[0-9]+(?:\.[0-9]+)?)\z"


def infer_variant(text: Column) -> Column:
    """Convert a string to a variant, inferring a number or boolean only if it round-trips exactly.

    For example, ``12`` and ``2.5`` become numbers, while ``007``, ``2.50`` and ``n/a`` remain
    strings. Casting the result to a string always restores the original text.
    """
    parsed = when(text.rlike(_SCALAR_PATTERN), try_parse_json(text))
    return when(parsed.cast("string") == text, parsed).otherwise(text.cast("variant"))


def map_to_variant(fields: Column) -> Column:
    """Convert a map of names to variants into a variant object, dropping null values."""
    non_null_fields = map_filter(
        fields, lambda _, value: value.isNotNull() & ~is_variant_null(value)
    )
    return to_variant_object(non_null_fields)


def variant_to_map(variant: Column) -> Column:
    """Invert :func:`map_to_variant`, returning null if the variant is not an object."""
    return variant.try_cast("map<string, variant>")


def pack_attributes(
    edges: DataFrame, keep: Sequence[str] = ENDPOINT_COLUMNS
) -> DataFrame:
    """Pack every column not listed in ``keep`` into the variant column ``attributes``."""
    require_columns(edges, "edges", *keep)
    attribute_struct = struct(
        *(column_named(name) for name in edges.columns if name not in keep)
    )
    attributes = map_to_variant(variant_to_map(to_variant_object(attribute_struct)))
    return edges.select(*keep, attributes.alias("attributes"))


def unpack_attributes(edges: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed column for each named attribute, null where it is missing or the cast fails."""
    fields = variant_to_map(col("attributes"))
    return edges.withColumns(
        {name: fields[name].try_cast(data_type) for name, data_type in types.items()}
    )


def variant_type_name(value: Column) -> Column:
    """Return a variant's base type name, such as ``BIGINT``, ``DECIMAL`` or ``OBJECT``."""
    return regexp_extract(schema_of_variant(value), r"^\w+", 0)


def count_attribute_types(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count edges per attribute and value type, as ``attribute, type, edges``."""
    fields = explode(variant_to_map(col("attributes"))).alias("attribute", "value")
    grouped = edges.select(*by, fields).groupBy(
        *by, "attribute", variant_type_name(col("value"))
    )
    return grouped.count().toDF(*by, "attribute", "type", "edges")

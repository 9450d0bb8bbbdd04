"""Row hashes for checksums and key hashes for deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from rowferry.functions.columns import named

_SAMPLE_HASH_BITS = 53


def row_fingerprint(schema: StructType) -> Column:
    """Compute a 64-bit hash of all columns that is sensitive to the position of nulls.

    Spark's built-in hashes skip nulls, so ``(null, 'a')`` and ``('a', null)`` would collide.
    """
    return F.xxhash64(
        *(
            expr
            for field in schema
            for expr in _null_safe_hash_inputs(named(field.name), field.dataType)
        )
    )


def _null_safe_hash_inputs(column: Column, data_type: DataType) -> list[Column]:
    """Return a null flag for ``column`` followed by its values, recursing into nested types."""
    if isinstance(data_type, MapType):
        entry_type = StructType(
            [
                StructField("key", data_type.keyType),
                StructField("value", data_type.valueType),
            ]
        )
        value_exprs = [F.sort_array(_item_hashes(F.map_entries(column), entry_type))]
    elif isinstance(data_type, ArrayType):
        value_exprs = [_item_hashes(column, data_type.elementType)]
    elif isinstance(data_type, StructType):
        value_exprs = [
            expr
            for field in data_type
            for expr in _null_safe_hash_inputs(column[field.name], field.dataType)
        ]
    else:
        value_exprs = [column]
    return [column.isNull(), *value_exprs]


def _item_hashes(items: Column, item_type: DataType) -> Column:
    return F.transform(
        items, lambda item: F.xxhash64(*_null_safe_hash_inputs(item, item_type))
    )


def in_sample(key: str, fraction: float, seed: int) -> Column:
    """Build a predicate that samples integer keys with probability ``fraction``, excluding nulls.

    The result depends only on key and seed, so related tables sample the same keys without a join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))
    truncated_hash = F.shiftrightunsigned(key_hash, 64 - _SAMPLE_HASH_BITS)
    return F.col(key).isNotNull() & (
        truncated_hash < int(fraction * 2**_SAMPLE_HASH_BITS)
    )

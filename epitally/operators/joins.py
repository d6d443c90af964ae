"""Join strategy selection based on measured data size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_BYTES = 32 << 20

_SLOT_BYTES = 8


def broadcast_if_small(
    side: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a cheap-to-compute join side if its size is at most `limit_bytes`.

    Spark overestimates the size of filtered or aggregated inputs, and has already shuffled the
    other side by the time runtime statistics are available. A side over the limit falls back to a
    shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    size_bytes = (
        side.agg(F.sum(_estimate_value_bytes(struct("*"), side.schema))).first()[0] or 0
    )
    return broadcast(side) if size_bytes <= limit_bytes else side


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as a fixed-width slot plus any variable-length or nested data."""
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            size = slot_bytes + octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            size = aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=element_type):
            size = _estimate_value_bytes(map_keys(value), ArrayType(key_type))
            size += _estimate_value_bytes(map_values(value), ArrayType(element_type))
        case _:
            return slot_bytes
    return coalesce(size, slot_bytes)

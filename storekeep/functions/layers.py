"""Naming conventions and type mappings for the warehouse layers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

# Layers in order from raw to temporary. A table's name prefix determines its layer.
LAYERS = ("ods", "dwd", "dim", "dws", "dm", "app", "tmp")

# Table name template and partition column for the raw layer, which holds a daily full snapshot of each source table.
RAW_TABLE_NAME = "ods_{table}_dd_f"
PARTITION_COLUMN = "partition_day"

# Audit columns added to every raw table, mapped to their column comments.
AUDIT_COLUMNS = {
    "data_create_time": "When the row was loaded",
    "data_last_upd_time": "When the row was last changed",
}

# Maps source types to raw-layer types. Unlisted types default to string.
RAW_TYPES = {"int": "int"}
DEFAULT_RAW_TYPE = "string"

# Maps substrings of serving database type names to their data dictionary equivalents.
DICTIONARY_TYPE_NAMES = {
    "numeric": "NUMBER",
    "character varying": "VARCHAR",
    "date": "DATE",
}


def layer_rank(table_name: Column) -> Column:
    """Return the 1-based position of a table's layer in :data:`LAYERS`. Names without a layer prefix rank last."""
    ranks = (
        when(table_name.startswith(layer), rank) for rank, layer in enumerate(LAYERS, 1)
    )
    return coalesce(*ranks, lit(len(LAYERS) + 1))


def table_layer(table_name: Column) -> Column:
    """Infer the layer from a table name's lowercase prefix (underscore optional), defaulting to ``tmp``."""
    return coalesce(
        *(when(table_name.startswith(layer), layer) for layer in LAYERS[:-1]),
        lit(LAYERS[-1])
    )


def raw_type(
    source_type: Column, type_mapping: Mapping[str, str] = RAW_TYPES
) -> Column:
    """Map a source type name to its raw-layer type name."""
    return coalesce(
        *(
            when(source_type == source, target)
            for source, target in type_mapping.items()
        ),
        lit(DEFAULT_RAW_TYPE)
    )


def dictionary_type_name(column_type: Column) -> Column:
    """Convert a serving database type to its data dictionary name, e.g. ``numeric(8,2)`` to ``NUMBER(8,2)``."""
    for db_name, display_name in DICTIONARY_TYPE_NAMES.items():
        column_type = replace(column_type, lit(db_name), lit(display_name))
    return column_type

"""Families of compatible column types. Type differences within a family do not count as schema drift."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    regexp_extract,
    trim,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from skytally.functions.columns import ColumnOrName

# Warehouse type names by family. A NUMBER or DECIMAL with scale 0 maps to INTEGER instead.
_TYPE_NAMES = {
    "STRING": ["VARCHAR", "TEXT", "STRING", "CHAR"],
    "INTEGER": ["INT", "INTEGER", "BIGINT", "SMALLINT", "TINYINT"],
    "FLOAT": ["FLOAT", "DOUBLE", "REAL", "NUMBER", "DECIMAL"],
    "VARIANT": ["VARIANT", "OBJECT", "ARRAY"],
    "BOOLEAN": ["BOOL", "BOOLEAN"],
    "DATE": ["DATE"],
    "TIME": ["TIME"],
}

# Spark types by family. The first type in each family is used for new columns.
_SPARK_TYPES = {
    "STRING": (StringType, VarcharType, CharType),
    "INTEGER": (LongType, IntegralType),
    "FLOAT": (DoubleType, FractionalType),
    "TIMESTAMP": (TimestampNTZType, TimestampType),
    "VARIANT": (VariantType, StructType, MapType, ArrayType),
    "BOOLEAN": (BooleanType,),
    "DATE": (DateType,),
}


def type_family(type_text: ColumnOrName) -> Column:
    """The family of a described type such as ``NUMBER(38,0)``. An unknown type is a family of its own."""
    normalised_type = upper(trim(type_text))
    map_entries = ", ".join(
        f"'{name}', '{family}'"
        for family, names in _TYPE_NAMES.items()
        for name in names
    )
    return coalesce(
        when(normalised_type.rlike(r"^(NUMBER|DECIMAL)\(\d+,0\)\z"), "INTEGER"),
        when(normalised_type.startswith("TIMESTAMP"), "TIMESTAMP"),
        try_element_at(
            expr(f"map({map_entries})"),
            regexp_extract(normalised_type, r"^[\p{L}_]*", 0),
        ),
        normalised_type,
    )


def family_of(data_type: DataType) -> str:
    """Return the family of a Spark data type."""
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return "INTEGER"
    matching_families = (
        family
        for family, type_classes in _SPARK_TYPES.items()
        if isinstance(data_type, type_classes)
    )
    return next(matching_families, data_type.simpleString().upper())


def spark_type(family: str) -> DataType:
    """Return the Spark data type used to store columns of the given family."""
    if family not in _SPARK_TYPES:
        raise ValueError(f"Cannot store columns of the type family {family!r}.")
    return _SPARK_TYPES[family][0]()

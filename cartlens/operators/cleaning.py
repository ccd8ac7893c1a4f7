"""Schema checks and row cleaning of the typed purchase log.

The clean log keeps a row when all five fields are present, the price is not
NaN and the unit price is above zero. Only the unit price is tested: returns
(negative quantities) and zero quantities stay. Repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.expressions import present_price
from cartlens.schema import PURCHASE_COLUMNS, PURCHASE_TYPES


def validate_columns(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` unless the column names, their case, count and
    order are exactly the five purchase fields."""
    if list(df.columns) != PURCHASE_COLUMNS:
        raise ValueError(
            f"purchase columns must be {PURCHASE_COLUMNS}, got {list(df.columns)}"
        )
    return df


def validate_types(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` on the first column whose type is not the
    declared one."""
    for field in df.schema.fields:
        wanted = PURCHASE_TYPES.get(field.name)
        if wanted is not None and field.dataType != wanted:
            raise ValueError(
                f"column {field.name} must be {wanted.simpleString()}, "
                f"got {field.dataType.simpleString()}"
            )
    return df


def validate_purchases(df: DataFrame) -> DataFrame:
    """Both checks; they read only the schema, so they cost no Spark job."""
    return validate_types(validate_columns(df))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing field; a NaN price counts as missing."""
    cond = F.lit(True)
    for c in PURCHASE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond & ~F.isnan("price"))


def filter_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows whose unit price is above zero. In Spark NaN compares
    greater than every number, so NaN is excluded explicitly."""
    return df.filter(present_price("price") & (F.col("price") > F.lit(0.0)))


def clean_purchases(df: DataFrame) -> DataFrame:
    """Validate the schema, then keep complete rows with a positive price."""
    return filter_positive_price(drop_incomplete(validate_purchases(df)))

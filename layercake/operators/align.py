"""Aligning a DataFrame to a stored schema by column name, with explicit checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from layercake.functions.casts import to_nullable_int


class SchemaMismatch(ValueError):
    """The rows carry a column the stored table does not have."""


def _fit(c: Column, name: str, source: DataType, target: DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, IntegralType) and isinstance(source, FractionalType):
        return to_nullable_int(c, name).cast(target)
    cast = c.try_cast(target)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.lit(f"{name} does not fit {target.simpleString()}"))).otherwise(cast)


def align_to_schema(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the stored columns in stored order, by name.

    A stored column missing from ``df`` becomes NULL; a column of ``df`` unknown to the schema is
    an error; a value that does not fit its stored type (7.5 into BIGINT, 'x' into DOUBLE) fails
    the job instead of being truncated or nulled silently. Columns in ``keep`` pass through last.
    """
    have = {f.name: f.dataType for f in df.schema.fields if f.name not in keep}
    extra = sorted(set(have) - set(schema.fieldNames()))
    if extra:
        raise SchemaMismatch(f"columns not in the stored table: {extra}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(_fit(F.col(f.name), f.name, have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *keep)

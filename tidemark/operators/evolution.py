"""Schema evolution: conform to a wider schema, alter columns, detect drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lossless widenings allowed by ``alter``: source type -> target types.
_WIDENINGS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.LongType: (),
    T.FloatType: (T.DoubleType,),
}


def conform_column(src: Column, src_type: T.DataType, target: T.DataType) -> Column:
    """Reshape ``src`` to ``target``: missing nested fields become null.

    Works through structs, arrays of structs and map values; unknown nested
    fields are dropped; leaves are cast.
    """
    if isinstance(target, T.StructType):
        if not isinstance(src_type, T.StructType):
            return F.lit(None).cast(target)
        have = {f.name: f.dataType for f in src_type.fields}
        fields = [
            (conform_column(src[f.name], have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in target.fields
        ]
        return F.when(src.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(src_type, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(src, lambda x: conform_column(x, src_type.elementType, target.elementType))
    if isinstance(target, T.MapType):
        if not isinstance(src_type, T.MapType):
            return F.lit(None).cast(target)
        return F.transform_values(src, lambda _k, v: conform_column(v, src_type.valueType, target.valueType))
    if src_type == target:
        return src
    return src.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, conforming nested types.

    Columns ``df`` lacks are null; other columns of ``df`` are kept after them.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        (conform_column(F.col(f"`{f.name}`"), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
            f.name
        )
        for f in schema.fields
    ]
    extra = [F.col(f"`{n}`") for n in df.columns if n not in schema.fieldNames()]
    return df.select(*cols, *extra)


def is_widening(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    return any(isinstance(dst, t) for t in _WIDENINGS.get(type(src), ()))


def alter(
    df: DataFrame,
    keys: Sequence[str],
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    widen: Mapping[str, T.DataType] | None = None,
) -> DataFrame:
    """Drop, rename and widen columns; narrowing or touching a key column is refused."""
    rename = dict(rename or {})
    widen = dict(widen or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in [*drop, *rename, *widen]:
        if c in keys:
            raise ValueError(f"key column {c!r} cannot be dropped, renamed or retyped")
        if c not in types:
            raise ValueError(f"no column {c!r}")
    for c, t in widen.items():
        if not is_widening(types[c], t):
            raise ValueError(f"{types[c].simpleString()} -> {t.simpleString()} is not a lossless widening")
    out = df.drop(*drop)
    out = out.select(*[F.col(c).cast(widen[c]).alias(c) if c in widen else F.col(c) for c in out.columns])
    return out.withColumnsRenamed(rename) if rename else out


def field_types(df: DataFrame) -> DataFrame:
    """The (column_name, type) list of a DataFrame's schema as a DataFrame."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, type string"
    )


def schema_drift(old_fields: DataFrame, new_fields: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between two (column_name, type) lists."""
    o = old_fields.select("column_name", F.col("type").alias("old_type"))
    n = new_fields.select("column_name", F.col("type").alias("new_type"))
    j = o.join(n, "column_name", "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return j.select("column_name", change.alias("change"), "old_type", "new_type").filter(F.col("change").isNotNull())

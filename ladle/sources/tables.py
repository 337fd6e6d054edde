"""Reading source files into their declared schemas.

Typed formats (Parquet, ORC) must already carry the declared type or one that
widens to it without loss. Text formats (CSV, JSON) are read as text and cast;
a value that does not cast fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ladle.sources.schemas import SCHEMAS

TYPED_FORMATS = ("parquet", "orc")

# Physical types that widen to a declared type without changing any value.
_WIDENINGS = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or carries it with the wrong type."""


def _widens(found: T.DataType, declared: T.DataType) -> bool:
    return found == declared or (type(found), type(declared)) in _WIDENINGS


def load_typed(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read ``path`` into exactly the columns and types of ``schema``.

    Raises ``SchemaMismatch`` when a declared column is missing or mistyped, or
    when text values do not cast to their declared type. Extra columns in the
    source are ignored (and pruned from the scan).
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt not in TYPED_FORMATS:
        reader = reader.option("header", "true").option("inferSchema", "false")
    raw = reader.load(path)
    found = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{path}: missing declared column(s) {missing}")

    columns, casts = [], []
    for field in schema.fields:
        have = found[field.name]
        if have == field.dataType:
            columns.append(F.col(field.name))
        elif fmt in TYPED_FORMATS:
            if not _widens(have, field.dataType):
                raise SchemaMismatch(
                    f"{path}: column {field.name} is {have.simpleString()}, "
                    f"declared {field.dataType.simpleString()}")
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
            casts.append(field)
    typed = raw.select(*columns)

    if casts:
        # One pass that counts values present in the text but lost by the cast.
        bad = raw.select(*[
            F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
            .alias(f.name) for f in casts]).first()
        failing = {name: n for name, n in bad.asDict().items() if n}
        if failing:
            raise SchemaMismatch(f"{path}: values that do not cast: {failing}")
    return typed


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``: ``<name>.parquet``, a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the source tables from ``data_dir`` in its declared schema."""
    return load_typed(spark, table_path(data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables from ``data_dir`` in their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]

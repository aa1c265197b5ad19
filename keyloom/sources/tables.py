"""Read tabular data and convert it to triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from keyloom import filesystem

# At this many bytes per core, Spark's own file splitting provides enough parallelism.
SPLIT_BYTES = 8 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def create_single_column_df(
    spark: SparkSession, name: str, values: Sequence[object], data_type: str
) -> DataFrame:
    """Create a DataFrame with one column of ``data_type`` from a short list, such as job arguments."""
    array = F.lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(1, numPartitions=1).select(F.explode(array).alias(name))


def repartition_small_table(table: DataFrame) -> DataFrame:
    """Repartition a table backed by a few small files to parallelize expensive per-row work."""
    spark = table.sparkSession
    files = table.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(filesystem.get_file_size(spark, uri) for uri in files)
        < cores * SPLIT_BYTES
    ):
        return table.repartition(cores)
    return table


def named_column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def validate_columns(table: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``columns`` is empty or includes a column missing from the table."""
    if not columns:
        raise ValueError("at least one column is needed")
    if missing_columns := [name for name in columns if name not in table.columns]:
        raise ValueError(
            f"unknown columns {missing_columns}; the table has {table.columns}"
        )


def resolve_property_columns(
    table: DataFrame, subject: str, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the validated, deduplicated property columns, defaulting to all columns except ``subject``."""
    if columns is None:
        columns = [name for name in table.columns if name != subject]
    validate_columns(table, [subject])
    validate_columns(table, columns)
    return list(dict.fromkeys(columns))


def table_to_triples(
    table: DataFrame,
    subject: str,
    columns: Sequence[str] | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Unpivot a table into one triple per non-null cell or array element, with the column name as predicate.

    Rows with the same ``subject`` produce multi-valued properties. Two objects of a predicate are
    equal if and only if their source values are. There is no shuffle, so duplicates are preserved.
    """
    scalar_facts, array_facts = [], []
    for name in resolve_property_columns(table, subject, columns):
        data_type = table.schema[name].dataType
        if isinstance(data_type, ArrayType):
            array_facts.append(_array_to_facts(name, data_type.elementType))
        else:
            scalar_facts.append(_build_fact_struct(name, named_column(name), data_type))
    facts = (
        F.concat(F.array(*scalar_facts), *array_facts)
        if array_facts
        else F.array(*scalar_facts)
    )
    subject_term = F.concat(
        F.lit(prefix),
        _cast_to_string(named_column(subject), table.schema[subject].dataType),
    )
    return (
        table.select(subject_term.alias("subject"), facts.alias("facts"))
        .select("subject", F.inline("facts"))
        .filter("subject IS NOT NULL AND object IS NOT NULL")
    )


def _build_fact_struct(name: str, value: Column, data_type: DataType) -> Column:
    return F.struct(
        F.lit(name).alias("predicate"),
        _cast_to_string(value, data_type).alias("object"),
    )


def _array_to_facts(name: str, element_type: DataType) -> Column:
    return F.transform(
        F.coalesce(named_column(name), F.array()),
        lambda x: _build_fact_struct(name, x, element_type),
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FloatType | DoubleType):
        # Normalize negative zero, which equals zero but casts to a different string.
        return F.when(value == 0, "0.0").otherwise(value.cast("string"))
    if isinstance(data_type, TimestampType):
        # Include the UTC offset so timestamps in the repeated hour at the end of DST do not collide.
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, StructType | ArrayType):
        return F.to_json(value)
    if isinstance(data_type, MapType):
        return F.to_json(F.sort_array(F.map_entries(value)))
    return value.cast("string")

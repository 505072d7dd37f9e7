"""Readers for headered CSV files on storage, using Spark's CSV source.

``read_typed`` binds columns by position to a fixed schema (no inference pass);
``read_inferred`` names columns from the header and infers types from the data (an extra
pass over the files). For files whose columns come in different orders, see
:func:`statlake.sources.landing.parse_by_header`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt"


def read_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_corrupt: bool = False,
    strict_header: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read headered CSV with a fixed schema bound by position.

    Malformed fields become NULL and extra fields are ignored (permissive mode). With
    ``keep_corrupt`` the raw text of a malformed line is kept in ``_corrupt``. Spark detects a
    malformed line only when every column is parsed, so read ``_corrupt`` together with all
    columns (as a write or a full select does), never on its own. With
    ``strict_header`` a header whose names differ from the schema fails the read. With
    ``recursive`` every CSV file below ``path`` is read, whatever its folder names.
    """
    read_schema = schema
    if keep_corrupt:
        read_schema = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("escape", '"')
        .option("enforceSchema", "false" if strict_header else "true")
        .option("recursiveFileLookup", "true" if recursive else "false")
        .schema(read_schema)
        .csv(path)
    )
    return df


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV naming columns from the header and inferring their types."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .csv(path)
    )

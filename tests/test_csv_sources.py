"""Spark's CSV source as used for landed files on storage: permissive, strict header, inferred types."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from statlake.sources.csv import CORRUPT_COLUMN, read_inferred, read_typed

SCHEMA = StructType([StructField("k", StringType()), StructField("y", IntegerType()), StructField("v", IntegerType())])


def _write(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_permissive_read_keeps_malformed_lines(spark, tmp_path):
    path = _write(tmp_path, "T.csv", ["k,y,v", "a,2000,1", "b,xx,2", "c,2001", "d,2002,4,9"])
    rows = {r.k: r for r in read_typed(spark, path, SCHEMA, keep_corrupt=True).collect()}
    assert rows["a"][CORRUPT_COLUMN] is None
    assert rows["b"].y is None and rows["b"][CORRUPT_COLUMN] == "b,xx,2"
    assert rows["c"].v is None and rows["c"][CORRUPT_COLUMN] == "c,2001"
    assert rows["d"].v == 4


def test_positional_binding_ignores_header_names_unless_strict(spark, tmp_path):
    path = _write(tmp_path, "T.csv", ["y,k,v", "a,2000,1"])
    row = read_typed(spark, path, SCHEMA).first()
    assert (row.k, row.y) == ("a", 2000)
    with pytest.raises(Exception):
        read_typed(spark, path, SCHEMA, strict_header=True).collect()


def test_inferred_reader(spark, tmp_path):
    path = _write(tmp_path, "I.csv", ["a,b", "1,x", "2,y"])
    assert dict(read_inferred(spark, path).dtypes) == {"a": "int", "b": "string"}

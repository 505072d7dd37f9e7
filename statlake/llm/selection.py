"""Pick rows by number where they lie: the chosen numbers travel as bits, the rows stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_numbered(rows: DataFrame, number: Column, chosen: DataFrame) -> DataFrame:
    """The rows whose `number` occurs in `chosen`, a frame of one long column; NULL never does.

    A join would shuffle whole rows. Here each task gets the chosen numbers as bitmaps of 4 KB for
    32,768 consecutive numbers, so numbers should lie close together: row numbers, or hashes cut
    to a range.
    """
    chosen = chosen.toDF("number").where("number IS NOT NULL")
    places = chosen.select(F.bitmap_bucket_number("number").alias("bitmap"), F.bitmap_bit_position("number").alias("place"))
    bitmaps = places.repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("place").alias("bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bitmap", F.bitmap_bucket_number(number))
        .join(F.broadcast(bitmaps), "bitmap")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1)
        .select(*rows.columns)
    )

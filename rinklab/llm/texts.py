"""Column expressions and scratch tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklab.session import scratch_path

# Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


MAX_MAP_BITS = 1 << 27


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(docs: DataFrame) -> Column:
    """A hash that names a row by its id, source and text, whichever of them are null."""
    return F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in ("doc_id", "source", "text")])


def beside(docs: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """``(row, found)``: every row of ``docs`` as a struct, and that of ``found (key, ...)`` with its key, or null.

    Only rows that may have a match are shuffled. The keys of ``found``, which are unique, set the bits of a map of at most
    ``MAX_MAP_BITS``, in parts of 4 kB that are broadcast; rows whose bit isn't set stay where they are. A full map only means
    that more rows travel. ``docs`` is read twice, so it should be a stored table.
    """
    bits = min(MAX_MAP_BITS, max(1 << 15, 1 << (16 * found.count()).bit_length()))

    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(bits)) + 1

    parts = found.groupBy(F.bitmap_bucket_number(slot(F.col("key"))).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot(F.col("key")))).alias("bits")
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"))
    rows = rows.join(F.broadcast(parts), F.bitmap_bucket_number(slot(F.col("key"))) == F.col("part"), "left")
    at = F.bitmap_bit_position(slot(F.col("key")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    rows = rows.select("row", "key", F.coalesce((F.getbit(byte, (at % 8).cast("int")) == 1) & F.col("key").isNotNull(), F.lit(False)).alias("may_meet"))
    found = found.select("key", F.struct(*[c for c in found.columns if c != "key"]).alias("found"))
    met = rows.where("may_meet").join(found, "key", "left").select("row", "found")
    return met.union(rows.where("NOT may_meet").select("row", F.lit(None).cast(found.schema["found"].dataType).alias("found")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared scratch folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark plan joins by the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

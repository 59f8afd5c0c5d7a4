"""Split a table into shards of near-equal bytes by histogram sort.

Rows are ordered by a 63-bit key. Exact bytes are counted between candidate
key boundaries; wherever a range is too heavy to place as a whole, the next
round probes inside it. Once all ranges are light enough, they are dealt to
the shards in key order and the rows move in a single exchange, which brings
each slice of a shard to one task, ready to be written.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.session import scratch_root

KEY_BITS = 63
FIRST_BITS = 14
MORE_BITS = 7
TIE_BITS = 23


def text_key(text: Column, row_id: Column) -> Column:
    """Order rows by text, equal texts by row id, as one non-negative number.

    Equal texts stand together, yet a text with very many copies can still be
    divided between shards.
    """
    ties = (1 << TIE_BITS) - 1
    return F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit((1 << KEY_BITS) - 1 - ties)).bitwiseOR(
        F.xxhash64(row_id).bitwiseAND(F.lit(ties)))


def _prefix(key: Column, bits: int) -> Column:
    """The first key that shares the leading ``bits`` bits."""
    return key.bitwiseAND(F.lit(((1 << bits) - 1) << (KEY_BITS - bits)))


def shard_by_bytes(df: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 8, tolerance: float = 0.005, slice_bytes: int = 64 << 20) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    A row weighs the UTF-8 bytes of its text (null: none) plus ``overhead``.
    Returns the columns of ``df`` (those named like the new ones are replaced)
    with ``size``, ``text_crc32``, ``shard`` and ``slot``,
    the row's place in its shard counted from 0. No range larger than
    ``tolerance`` of a shard is moved as a whole unless a single row or rows
    with one key make it up, so shards differ by about that share. A task gets
    whole slices of about ``slice_bytes`` of a shard.

    Null ids and texts, repeated rows and single texts with any number of
    copies are all placed; an empty table gives no rows.
    """
    scratch_root(df.sparkSession)
    text, kept = F.col(text_col), [c for c in df.columns if c not in ("size", "text_crc32", "shard", "slot")]
    rows = df.select(  # the caller's columns travel in one of ours, so that no names clash
        F.struct(F.lit(0), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept))).alias("row"),
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_key(F.coalesce(text, F.lit("")), F.col(id_col)).alias("key"))
    sizes = rows.select("key", "size").checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    most = max(1, int(total / shards * tolerance))

    place, bits = _prefix(F.col("key"), FIRST_BITS), FIRST_BITS
    while True:
        ranges = sizes.groupBy(place.alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        if bits == KEY_BITS:
            break
        # at most shards / tolerance ranges can be this heavy
        heavy = [r[0] for r in ranges.where((F.col("bytes") > most) & (F.col("rows") > 1)).select("range").collect()]
        if not heavy:
            break
        bits = min(KEY_BITS, bits + MORE_BITS)
        place = F.when(place.isin(heavy), _prefix(F.col("key"), bits)).otherwise(place)

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    in_shard = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranges
              .withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
              .select("range", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("first_slot"),
                      F.floor(F.coalesce(F.sum("bytes").over(in_shard), F.lit(0)) / slice_bytes).alias("slice")))
    # one row per range: 2^14 and the few probed further, whatever the input
    slot = F.row_number().over(Window.partitionBy("shard", "slice", "range").orderBy("key", "id")).cast("long") - 1
    return (rows.withColumn("range", place).join(F.broadcast(placed), "range")
            .repartition("shard", "slice")
            .withColumn("slot", slot + F.col("first_slot"))
            .select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)), "size", "text_crc32", "shard", "slot"))

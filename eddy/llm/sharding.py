"""Deal documents into shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.storage import stored

# A position is counted in two steps: rows before its block, and rows before it inside the block.
BLOCKS = 4096


def _numbered(rows: DataFrame, within: list[str], block: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of ``within`` from 0 in ``name``, and add how many there are in ``name`` + ``_of``.

    ``block`` (0 to ``BLOCKS`` - 1) must rise with ``order``. No task sorts more than one block.
    """
    rows = rows.withColumn("__block", block)
    blocks = Window.partitionBy(*within)
    earlier = blocks.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*within, "__block").agg(F.count("*").alias("__rows")).select(
        *within, "__block", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__rows").over(blocks).alias(f"{name}_of"))
    inside = F.row_number().over(Window.partitionBy(*within, "__block").orderBy(*order)) - 1
    return rows.withColumn("__inside", inside).join(sizes, [*within, "__block"]) \
        .withColumn(name, F.col("__before") + F.col("__inside")).drop("__block", "__before", "__inside")


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 42) -> DataFrame:
    """Give every document a ``shard`` and a ``slot`` in it, numbered from 0 without gaps.

    Each source is shuffled by ``seed`` and spread evenly from 0 to 1, from a start of its own, so that sources
    with few documents do not meet in one place. All documents are then ordered by
    that fraction and cut into ``shards`` runs whose lengths differ by one at most, so every run has the
    sources in proportion. Documents without a source are a source of their own. Returns ``doc_id``, ``size``
    (UTF-8 bytes of the text plus 1; a null text has none), ``text_crc32`` (of the text's UTF-8 bytes, null
    counting as empty), ``shard`` and ``slot``. Repeated rows each get a place.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    source = F.col("source").cast("string")
    rows = stored(docs.select(
        F.col("doc_id").cast("bigint"), (F.length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.coalesce(source, F.lit("")), source.isNull()).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")).alias("draw")))
    width = 2**64 // BLOCKS
    block = F.shiftright("draw", width.bit_length() - 1) + BLOCKS // 2
    rows = _numbered(rows, ["stratum"], block, ["draw", "doc_id", "text_crc32", "size"], "rank")
    start = F.pmod(F.xxhash64("stratum"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("fraction", (F.col("rank") + start) / F.col("rank_of"))
    rows = _numbered(rows, [], F.floor(F.col("fraction") * BLOCKS), ["fraction", "stratum"], "place")
    shard = F.expr(f"place * {shards} div place_of")
    first = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select("doc_id", "size", "text_crc32", F.col("shard").cast("int"),
                                                  (F.col("place") - first).alias("slot"))

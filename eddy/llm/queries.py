"""Queries over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.articles import article_text
from eddy.llm.batches import send_small_batches
from eddy.llm.embeddings import linked_vectors
from eddy.llm.infill import rearranged_pieces, restored_pieces, text_digests
from eddy.llm.language import language_of, learn_profiles
from eddy.llm.neighbours import nearest_neighbours
from eddy.llm.packing import pack
from eddy.llm.pieces import Pieces, encoded_texts
from eddy.llm.resampling import resampled
from eddy.llm.secrets import FORMS, secret_spans
from eddy.llm.sharding import interleaved_shards
from eddy.llm.simhash import simhash_groups
from eddy.llm.storage import stored
from eddy.llm.vocabulary import byte_pairs, token_count
from eddy.llm.warc import register
from eddy.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with each document's fingerprint in hexadecimal."""
    groups = simhash_groups(_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them and held out for the rest."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    profiles = learn_profiles(docs.where(~F.coalesce("held_out", F.lit(False))))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), profiles).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with a count for each form and a digest of what forms found."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), byte_pairs()).alias("found"))
    counts = [F.expr(f"bigint(size(filter(found, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in FORMS]
    formed = F.filter("found", lambda s: s.kind.isin(*FORMS))
    return found.select("doc_id", *counts, F.sha2(_listed(formed), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents laid out in training sequences of 2048 tokens, near-duplicates in different ones."""
    return packed_apart(_table(spark, tables_dir, "documents"))


def packed_apart(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Sequences of ``capacity`` tokens in which no two documents are near-duplicates or of one source."""
    groups = simhash_groups(docs, words=4, max_bits=4).where("doc_id is not null") \
        .groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    # Counted before the join, so that no text is shuffled.
    counted = stored(docs.select(F.col("doc_id").cast("bigint"), "source", F.xxhash64("text").alias("same_text"),
                                 token_count(F.col("text"), byte_pairs()).alias("tokens")))
    placed = stored(counted.join(groups, "doc_id", "left"))
    return pack(placed, F.col("tokens"), F.coalesce("component_id", "same_text"), capacity)


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of the same mixture of sources and nearly equal numbers of rows."""
    placed = interleaved_shards(_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """WARC records of ``page_id, url, html``: of equal payloads the smallest ``page_id`` holds it, others refer to it.

    Payloads of fewer than ``least_bytes`` bytes are always stored. A null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string").alias("target_uri"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                         F.length(payload).cast("bigint").alias("payload_bytes"))
    # Decided on ids and digests alone, so that equal payloads never meet in one task.
    pairs = stored(pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest"))
    firsts = stored(pairs.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("digest", "first"))
    revisits = stored(pairs.join(firsts, "digest").where("page_id != first").distinct())
    revisit = F.col("first").isNotNull()
    name = F.lit("urn:page:")
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        F.concat(name, "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.concat(name, "first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def _page(name: str) -> Column:
    return F.substring_index(name, ":", -1).cast("bigint")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and tell what each record holds."""
    register(spark)
    folder = new_run_dir(spark, "warc")
    archived_records(_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder).select(
        _page("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", _page("refers_to").alias("refers_to"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and the one that stays of each."""
    groups = linked_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    return encoded_texts(_table(spark, tables_dir, "documents"), Pieces())


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page as plain text, with its length in code points."""
    send_small_batches(spark)
    return _table(spark, tables_dir, "pages").select("page_id", "url", article_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle and put back in order, as digests of both texts."""
    send_small_batches(spark)
    return text_digests(restored_pieces(rearranged_pieces(_table(spark, tables_dir, "documents"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs resemble the benchmark's."""
    send_small_batches(spark)
    return resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept, as written Parquet, and all but the
last return the columns of ``documents``. ``run`` writes each stage under the session's
shared folder, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.batches import send_small_batches
from eddy.llm.language import UNDETERMINED, language_of, learn_profiles
from eddy.llm.packing import pack
from eddy.llm.passages import repeated_passages, without_parts
from eddy.llm.secrets import without_secrets
from eddy.llm.simhash import simhash_groups
from eddy.llm.storage import stored
from eddy.llm.vocabulary import byte_pairs, token_count

# Two random vectors of 4096 components have a cosine of about 0.016; five times that is no chance.
COMPONENTS, CHANCE = 4096, 0.08


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` counted again where the column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble some labelled language more than chance would; texts without a letter go.

    Where no document has a ``lang``, nothing tells languages apart and all documents stay.
    """
    send_small_batches(spark)
    profiles = learn_profiles(docs, COMPONENTS)
    if not profiles.languages:
        return docs
    found = language_of(F.col("text"), profiles)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] > CHANCE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    send_small_batches(spark)
    copies = simhash_groups(docs, words=4, max_bits=4).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each shared passage in one document only; a document of which nothing is left goes."""
    send_small_batches(spark)
    cuts = repeated_passages(docs).where("not kept") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("__cuts"))
    kept = _with_text(docs.join(cuts, "doc_id", "left"), without_parts(F.col("text"), F.col("__cuts")), docs.columns)
    return kept.where(F.col("text").rlike(r"\S"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    send_small_batches(spark)
    return _with_text(docs, without_secrets(F.col("text"), byte_pairs()), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 2048 tokens."""
    send_small_batches(spark)
    return pack(docs, token_count(F.col("text"), byte_pairs()), F.xxhash64("text"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the layout of the sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

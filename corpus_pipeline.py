"""Turn raw documents into packed training sequences.

Low quality goes, one of each group of near copies stays, personal data is
replaced, sources are mixed to their target shares of words, and what remains is
tokenised and packed. Each stage is written as Parquet and read back by the next,
so a stage that fails or loses executors never costs an earlier one again.

Rows without an id pass through the copy and mixing stages as one document each
and as one document together, respectively; rows that repeat an id count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.mixing import mix
from weighline.llm.near_copies import link_texts
from weighline.llm.packing import pack_documents
from weighline.llm.private_data import learn_patterns, redact
from weighline.llm.quality import keep_good, trigram_log_ratios
from weighline.llm.tables import keep, read

#: Words of a shingle when documents are compared for near copies.
SHINGLE_WORDS = 5


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by the labels of the folder."""
    return keep_good(docs, trigram_log_ratios(docs, read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = link_texts(docs, words=SHINGLE_WORDS).where("kept and doc_id is not null").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.union(docs.where("doc_id is null"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    redacted = redact(docs, learn_patterns(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix(docs).groupBy(F.col("doc_id").alias("mixed")).agg(F.max("copies").alias("times")).where("times > 0")
    # Packed into one column, the document's own columns can have any names.
    taken = docs.select(F.struct("*").alias("doc")).join(copies, F.expr("doc.doc_id <=> mixed"))
    return taken.select("doc", F.explode(F.expr("sequence(1L, times)")).alias("copy")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed training sequences, with their token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)

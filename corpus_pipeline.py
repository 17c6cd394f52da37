"""From a raw corpus to token ids for training, in five stages.

Each stage takes all documents that the one before it kept and applies its
decisions.  Between stages the documents are stored in the shared work folder,
so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm.compression_quality import fit_corpus_quality, score_quality
from marketflow.llm.jaccard_groups import similar_documents
from marketflow.llm.line_chunks import drop_repeated_chunks
from marketflow.llm.merge_replay import encode_documents
from marketflow.llm.poisson_mix import mix_sources
from marketflow.llm.tables import read_table, vocabulary_bytes
from marketflow.operators.iterative import cut_lineage

#: Documents with a lower chance of being good are rejected.
LEAST_QUALITY = 0.7


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject the documents that the quality classifier takes for bad ones."""
    model = fit_corpus_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).drop("score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing is left."""
    rest = drop_repeated_chunks(docs).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return rest.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast("long")).drop("n_removed")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates.

    Rows are told apart by a stored number, so this also holds for documents without
    an id and for repeated rows.  Documents without words are no duplicates and stay.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    classes = similar_documents(rows.select("number", "row.text"), doc_id="number")
    first = classes.where(F.col("component_id") == F.col("number")).select("number")
    return rows.join(first, "number", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mix_sources(docs).drop("copy_no")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mixture."""
    coded = encode_documents(docs, vocabulary_bytes("byte_bpe_multi_50k.tiktoken"), keep=["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs

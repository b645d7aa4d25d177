"""Make training sequences from a table of documents.

Toxic documents go, one document of each group of near duplicates stays, passages
that repeat are cut, and what is left is packed.  Each stage takes
``(spark, docs, folder)`` and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import curve_packing, repeated_passages, simhash, toxicity
from roadwatch.llm.common import read_table
from roadwatch.llm.word_tokens import tokenizer_file
from roadwatch.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that a model trained on ``labels`` rejects."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without passages that occur more than once."""
    return repeated_passages.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return curve_packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("repeated_passages", cut_repeated_passages), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, line_dedup, packing, similarity, tokens, toxicity
from fleetspark.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; the model is fitted on the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal or similar lines one stays; documents without any line of their own go."""
    left = line_dedup.drop_repeated_lines(docs, keep_emptied=False)
    kind = dict(docs.dtypes).get("n_chars")
    return left.withColumn("n_chars", F.length("text").cast(kind)) if kind else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group linked by 0.8 or more of their five-word shingles."""
    return similarity.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ten words in a row of a benchmark item go."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents left, packed into sequences of up to 2048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_spec(None, "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before has written."""
    path = f"{sf_dir}/documents.parquet"
    work = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, spark.read.parquet(path), sf_dir).write.parquet(f"{work}/{name}")
        path = f"{work}/{name}"
    return spark.read.parquet(path)

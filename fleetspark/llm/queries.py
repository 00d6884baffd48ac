"""Each corpus operator applied to the tables of one folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import collocations, decontamination, fingerprints, html_text, language, line_dedup, packing, repeated_spans, similarity, token_files, tokens, toxicity
from fleetspark.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, with their likeness."""
    return fingerprints.compare_edits(table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def encode_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and sum each document up."""
    path = work_dir(spark, "token-ids")
    spec = tokens.tokenizer_spec(tokenizers, "word_bpe_49k.json")
    token_files.write_token_files(table(spark, folder, "documents"), path, spec, end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model fitted on labelled ones outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.filter(fold_of("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), toxicity.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    spec = tokens.tokenizer_spec(tokenizers, "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, folder, "documents"), spec, end_id=0)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with one line left of each group of equal or similar lines in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more of their three-word shingles."""
    return similarity.link_similar(table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, by a field fitted on labelled ones outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.filter(fold_of("doc_id", 3) != 1))
    found = docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), language.predictor(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(table(spark, folder, "documents"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without runs of 13 words that an earlier document has, as a digest of what is left."""
    left = repeated_spans.drop_repeated_spans(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

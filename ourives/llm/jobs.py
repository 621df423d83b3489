"""Jobs that run the corpus operators with production settings on full tables in `data_dir`.

The directory contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.llm import (
    credentials,
    licenses,
    neighbours,
    packing,
    personal_data,
    toxicity,
)
from ourives.llm.corpus import limit_arrow_batch_size
from ourives.llm.decontamination import find_leaks, leak_report
from ourives.llm.near_duplicates import find_near_duplicates
from ourives.llm.partial_matching import PartialMatchingModel
from ourives.llm.scoring import score_texts
from ourives.llm.spans import span_report
from ourives.llm.token_store import TokenStore, ids_crc32
from ourives.llm.tokens import default_tokenizer_path
from ourives.llm.unigrams import UnigramModel
from ourives.storage.files import escape_glob
from ourives.storage.scratch import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and limit the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and access tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    examples = credentials.generate_format_examples(spark).union(
        credentials.extract_assignment_examples(docs)
    )
    model = credentials.learn_formats(examples, docs)
    return span_report(credentials.find_secrets(docs, model), credentials.RULES)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and return each one's offset, token count and checksum."""
    store = TokenStore(spark, new_folder(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), default_tokenizer_path())
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination status and best match score."""
    docs = read_table(spark, data_dir, "documents")
    return leak_report(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the one to keep per cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses named or quoted in each document."""
    return licenses.license_report(
        licenses.find_licenses(read_table(spark, data_dir, "documents"))
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document: email and IP addresses, card numbers and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    tagger = personal_data.learn_tagger(personal_data.label_by_rules(docs))
    return span_report(
        personal_data.find_personal_data(docs, tagger), personal_data.RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under partial matching (PPM) and unigram models.

    Both models are trained on 90% of the documents; the rest are held out to measure generalization.
    """
    held_out_expr = "crc32(string(doc_id)) % 10 <=> 0 AS held_out"
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", held_out_expr
    )
    train_docs = docs.where("NOT held_out")
    unigram_model = UnigramModel(train_docs)
    return score_texts(
        docs, words=unigram_model, bytes=PartialMatchingModel(train_docs)
    ).selectExpr(
        "doc_id",
        "held_out",
        "words.events AS n_tokens",
        "words.known AS n_known",
        f"{unigram_model.tokens}L AS train_tokens",
        "words.score AS base_score",
        "bytes.score AS score",
        "-bytes.score / log10(2) / bytes.events AS bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk when packed into 2,048-token sequences."""
    return packing.packing_layout(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.with_toxicity(
        docs, train_toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"toxicity.toxic > {toxicity.THRESHOLD} AS toxic",
        "toxicity.toxic AS score",
        *(f"toxicity.{category} AS p_{category}" for category in toxicity.SEED_WORDS),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a classifier chain on labelled documents: toxicity categories, then the overall label."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.label_by_seed_words(
        toxicity.labelled_sample(docs, labels, ["toxic"])
    )
    return toxicity.fit_toxicity(examples, [*toxicity.SEED_WORDS, "toxic"])

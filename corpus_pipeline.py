"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema and update `n_chars` whenever they modify the text.
See each stage's operator for how it handles null, empty, duplicate and very long input.
"""

from pyspark.sql import DataFrame, SparkSession

from stocktide.llm import pii, queries, simhash, substring_dedup, toxicity
from stocktide.llm.support.shuffles import settle


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in `sf_dir`; keep null or empty text."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster; texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, dropping documents this leaves empty."""
    return substring_dedup.deduplicate_substrings(docs, window_words=50)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, using a classifier trained on the same documents."""
    return pii.mask_pii(docs, pii.train_span_classifier(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2,048-token sequences."""
    return queries.build_training_segments(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

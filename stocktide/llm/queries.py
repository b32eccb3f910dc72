"""Queries that run each corpus operator on a data directory's full tables with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic)
and `embeddings` (vec_id, embedding). Large outputs such as token ids and edited texts are returned
as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import (
    host_quality,
    language_id,
    packing,
    pii,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
    vector_search,
)
from stocktide.llm.byte_bpe import ByteBpe
from stocktide.llm.support.columns import split_words
from stocktide.llm.support.encoding import TOKEN_ID, resolve_tokenizer_path
from stocktide.sources.scratch import scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed 2,048-token training sequences."""
    return build_training_segments(read_table(spark, data_dir)).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes document and source filters."""
    return host_quality.evaluate_document_quality(
        read_table(spark, data_dir), "source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    round_trip = ByteBpe(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).round_trip(F.col("text"))
    encoded = read_table(spark, data_dir).select("doc_id", round_trip.alias("trip"))
    return encoded.select(
        "doc_id",
        (F.length("trip.ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding by fixed-point inner product."""
    vector = vector_search.to_fixed_point(F.col("embedding"), scale=1024).alias(
        "vector"
    )
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search(vector_search.build_index(vectors), queries, k=10)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning each document's word counts and remaining-word digest."""
    remaining_digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return substring_dedup.remove_duplicate_spans(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    score = toxicity.toxicity_score(F.col("text"), fit_toxicity_model(spark, data_dir))
    return (
        read_table(spark, data_dir)
        .select(
            "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to a scratch folder and read back each document's offset and checksum."""
    output_dir = scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(
        read_table(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir)
    detected_spans = pii.detect_pii_spans(
        F.col("text"), pii.train_span_classifier(docs)
    )
    certain_spans = F.filter("found", lambda span: span["certain"])
    return docs.select("doc_id", detected_spans.alias("found")).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir)
    is_holdout = _assign_fold(3) == 1
    model = language_id.train_language_model(docs.filter(~is_holdout))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def build_training_segments(docs: DataFrame) -> DataFrame:
    """Pack documents for training and return each segment's position, checksum and binary `ids`."""
    segments = packing.pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 25% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity_model(read_table(spark, data_dir), train_labels)


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds

"""Native expressions over the columns of documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The runs of anything but ASCII white space; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def temp_column_name() -> str:
    """A name for a working column that clashes with none of the caller's."""
    return f"_{uuid.uuid4().hex}"


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with a new text, and with `n_chars` brought up to date if they have it."""
    edited = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return edited
    return edited.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )

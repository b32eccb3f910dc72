"""Dimension tables of the star schema, and the category hierarchy derived from code prefixes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.labels import CATEGORY_NAMES, category_name
from stocktide.functions.periods import calendar_columns
from stocktide.sources.scratch import materialize

# The national region. Its values are estimated separately and are not the sum of the markets.
NATION_CODE = "US"
NATION_NAME = "United States"
NATION_TYPE = "National"


def dim_date(df: DataFrame, strict: bool = True) -> DataFrame:
    """Return one row per `period` in staged or fact data. See `calendar_columns` for `strict`."""
    return (
        df.select("period")
        .distinct()
        .withColumns(calendar_columns(F.col("period"), strict))
    )


def dim_category(df: DataFrame, names: Mapping[str, str] = CATEGORY_NAMES) -> DataFrame:
    """Return one row per `category_code` in staged or fact data, including null, with its name."""
    name = category_name(F.col("category_code"), names)
    return df.select("category_code").distinct().withColumn("category_name", name)


def national_region(spark: SparkSession) -> DataFrame:
    """Return the national-only region dimension, for a warehouse with no list of market areas."""
    return spark.range(1, numPartitions=1).select(
        F.lit(NATION_CODE).alias("region_code"),
        F.lit(NATION_NAME).alias("region_name"),
        F.lit(NATION_TYPE).alias("region_type"),
    )


def dim_region(areas: DataFrame) -> DataFrame:
    """Return the national region and every listed market area, even those without observations."""
    markets = areas.filter(F.col("geo_level") != NATION_CODE).select(
        F.col("geo_level").alias("region_code"),
        F.col("area_name").alias("region_name"),
        F.lit("Market").alias("region_type"),
    )
    return national_region(areas.sparkSession).unionByName(markets)


def category_hierarchy(df: DataFrame) -> DataFrame:
    """Build the hierarchy of non-empty category codes. Codes that prefix a code are its ancestors."""
    code = F.col("category_code")
    codes = materialize(df.select(code).filter(code != "").distinct())
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length(code)), lambda size: F.left(code, size)
    )
    ancestors = codes.withColumn("link", F.explode(prefixes)).join(
        codes.select(code.alias("link")), "link", "left_semi"
    )
    parents = (
        ancestors.filter(F.col("link") != code)
        .select(F.col("link").alias("category_code"), F.lit(False).alias("is_leaf"))
        .distinct()
    )
    # A path ends with the code itself and has at most one element per character.
    path = F.sort_array(F.collect_list("link"))
    return (
        ancestors.groupBy(code)
        .agg(
            F.try_element_at(path, F.lit(-2)).alias("parent_code"),
            path[0].alias("root_code"),
            (F.size(path) - 1).alias("depth"),
            F.array_join(path, ">").alias("path"),
        )
        .join(parents, "category_code", "left")
        .fillna({"is_leaf": True})
    )

"""Extract products from shop pages: Markdown links labelled with a bold name and a dollar price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LINK_PATTERN = r"\[([^\[\]]*+)\]\(([^)\n]*+)\)"
_NAME_PATTERN = r"(?s)\*\*(.*?)\*\*"
_PRICE_PATTERN = r"\$([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?)"


def extract_listings(corpus: DataFrame) -> DataFrame:
    """Return each listing with its page and `link_no`. A URL, name and price are required."""
    label, url = (F.regexp_extract("link", _LINK_PATTERN, group) for group in (1, 2))
    name = F.trim(
        F.regexp_replace(F.regexp_extract(label, _NAME_PATTERN, 1), r"\s+", " ")
    )
    price = F.replace(F.regexp_extract(label, _PRICE_PATTERN, 1), F.lit(",")).try_cast(
        "double"
    )
    links = F.posexplode_outer(F.regexp_extract_all("content", F.lit(_LINK_PATTERN), 0))
    product_cols = {"product_url": F.substring_index(url, " ", 1), "product_name": name}
    return (
        corpus.select(
            "slug", "source_name", "scraped_at", links.alias("link_no", "link")
        )
        .withColumns({**product_cols, "price": price})
        .filter(
            F.isnotnull("price")
            & (F.col("product_url") != "")
            & (F.col("product_name") != "")
        )
        .drop("link")
    )


def product_catalog(corpus: DataFrame) -> DataFrame:
    """Deduplicate products by URL, keeping the latest page's first listing, and count `pages`."""
    detail_cols = ("product_name", "price", "source_name")
    listing = F.struct(
        "scraped_at", "slug", (-F.col("link_no")).alias("earliness"), *detail_cols
    )
    return (
        extract_listings(corpus)
        .groupBy("product_url")
        .agg(F.max(listing).alias("newest"), F.count_distinct("slug").alias("pages"))
        .select("product_url", *(f"newest.{name}" for name in detail_cols), "pages")
    )

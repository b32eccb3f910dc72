"""Embed small lookup tables in expressions as literals."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build one literal from a nested list or dict. Spark parses the JSON once, during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(nested_literal(dict(mapping), "map<string, string>"), key)

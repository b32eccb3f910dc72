"""Definitions of the feed's measures, which share a single table and value column."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A feed measure, identified by its data type code and seasonal adjustment flag."""

    code: str
    seasonally_adj: str = "no"

    def matches(self) -> Column:
        """Match raw, staging or fact rows for this measure (case- and whitespace-sensitive)."""
        matches_adjustment = F.col("seasonally_adj") == self.seasonally_adj
        return (F.col("data_type_code") == self.code) & matches_adjustment


# Feed codes for sales and inventories (in millions) and month-over-month change (in percent).
SALES = Measure("SM")
ADJUSTED_SALES = Measure("SM", seasonally_adj="yes")
INVENTORIES = Measure("IM")
SALES_CHANGE = Measure("PCSM")

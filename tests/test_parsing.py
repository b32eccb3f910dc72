"""Tests that the optimized cell and period parsers match reference regexes on near-valid input.

The malformed strings are synthetic test data.
"""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from stocktide.functions.cells import figure
from stocktide.functions.periods import real_month_index
from stocktide.sources.tables import Table
from tests.building import make_df, collect_by_key, settings

TEXTS = Table("texts", "text string")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(spark, request):
    def parse_texts(texts, parser):
        df = make_df(TEXTS, [{"text": text} for text in texts])
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            return collect_by_key(
                df.withColumn("parsed", parser(F.col("text"))), "text", "parsed"
            )

    return parse_texts


def spellings(*choices_by_position):
    return {"".join(tokens) for tokens in itertools.product(*choices_by_position)}


def test_cell_parser_accepts_only_decimal_numbers_and_zero_code(read):
    tokens = ["", *"07.e-+ \n\0dx,Z", "٣"]
    texts = spellings(tokens, tokens, tokens, tokens) | {
        "0x1p3",
        "1f",
        "1_0",
        "inf",
        "NaN",
        "9E99",
    }
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
    expected = {
        text: float(text) if number_pattern.fullmatch(text) else None for text in texts
    }
    assert read(texts, figure) == expected | {"Z": 0}


def test_period_parser_accepts_only_valid_year_month(read):
    tokens = ["", *"02 +-.\n"]
    texts = spellings(
        tokens, "02", "0 ", tokens, "-/", ["", *"01 "], ["", *"0239"], ["", *"1\n"]
    )
    period_pattern = re.compile(r"\d{4}-(0[1-9]|1[0-2])")
    assert read(texts, real_month_index) == {
        text: (
            int(text[:4]) * 12 + int(text[5:]) - 1
            if period_pattern.fullmatch(text)
            else None
        )
        for text in texts
    }

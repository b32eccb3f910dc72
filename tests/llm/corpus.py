"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktide.llm.support.encoding import resolve_tokenizer_path
from stocktide.scaling.windows import GROUP_ROWS_SETTING
from stocktide.sources.tables import Table
from tests.building import make_df

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = Table("labels", "doc_id long, toxic int")

FORCE_SKEW_CONF = {
    GROUP_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  It's two  spaces,\r\n\r\nand a tab\t. ",
    "no break em 　 wide \x85 next \x1c sep \x00 nul",
    "İstanbul ΟΔΟΣ é 🧵 👩‍👧 日本語。 ▁under �",
    "<|endoftext|> stays  <|endoftext|> text <unk>",
    "a" * 3000,
]

EDGE_CASE_ID_ROWS = [
    (None, "without an id"),
    (-5, "twice"),
    (-5, "twice"),
    (-5, "unlike"),
]

_SYLLABLES = "ba de ki lo mu ra sen tor vil wex".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    separators = rng.choices([" ", ". ", ", ", ".\n"], [20, 2, 1, 1], k=n_words)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_document_rows(rows: Iterable[tuple]) -> list[dict]:
    """Build document records from `(doc_id, text[, lang[, source]])` tuples."""
    records = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    return [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from the tuples accepted by `make_document_rows`."""
    return make_df(DOCUMENTS, make_document_rows(rows)).coalesce(2)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def encode_with_reference_tokenizer(
    file_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and return its token IDs."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_pretokenizer_texts(rng: Random, count: int) -> list[str]:
    """Generate random strings that exercise pre-tokenizer edge cases."""
    fragments = [*"  \n\n\t\r.,'!1aB_é日  　\x85\x1f", "'s", "'ll", " the", " İs", "é"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "One",
    "  leading and trailing  \n",
    "ÄÖÜ İstanbul ΣΟΦΟΣ straße 漢字 \U0001f6a2 e\u0301",
    "no-break\u00a0 space\u2003\u2003 and\u0085 \u3000wide\u2028 ones",
    "control\x00bytes\x1c and\x7f more",
    "it's  they'll   we've\n\n\n12 345,6 <|endoftext|>  <|endoftext|>x",
    "same line\nsame line\n\n \nsame line \nsame line",
    "a b c d e f g h a b c d e f g h a b c",
    "x" * 30_000,
]

_FUNCTION_WORDS = "the of and to in is that it for was".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(random: np.random.Generator, words: int) -> str:
    """Generate sentences of random pseudowords mixed with English function words."""
    pseudowords = [
        "".join(syllables) for syllables in random.choice(_SYLLABLES, (words, 3))
    ]
    tokens = np.where(
        random.random(words) < 0.3, random.choice(_FUNCTION_WORDS, words), pseudowords
    )
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, each set to the literal ``theirs``."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("theirs")))


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[Row]:
    """Collect all rows sorted by ID, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is not None, row[id_col]))


def read_pandas_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, indexed and sorted by its first column."""
    pdf = pd.read_parquet(Path(data_dir, f"{table}.parquet"))
    return pdf.set_index(pdf.columns[0]).sort_index()

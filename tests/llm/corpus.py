"""Small synthetic test corpora and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from cabledger.sources.tables import create_small_df, get_table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE\n",
    "nul\x00inside \x1c\x1d\x1e\x1f separators\x85next\xa0line and　more",
    "Ünïcödé ÉÈ ß İstanbul 漢字かな 😀😀 👩‍👩‍👧 ١٢٣ ½",
    "it's they're I'LL 'd ''s   spaced   out  \n\n  end  ",
    "a" * 3000,
    "line\nline\r\nline\n \n \nline",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with up to three sentences per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve wi an or el".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return docs.withColumns({name: lit("mine") for name in column_names})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def read_sample_texts(
    input_base: str, table_name: str = "documents"
) -> dict[int, str | None]:
    """Read a sample table's texts into a dict keyed by its first column."""
    table = pq.read_table(get_table_path(input_base, table_name))
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))

"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from reelmill.llm.pieces import tokenizer_path
from reelmill.llm.queries import BYTE_LEVEL_TOKENIZER

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    " lead and trail ",
    "two  spaces   and\ttabs\n\n  lines \n",
    "it's they'll 'twas !!'s '' 12345 x2",
    "Übergröße straße \u00a0no\u2003break \u0085 é ▁mark▁ ▁ end",
    "日本語のテキスト 🎬🎬 \x00 nul",
    "<|endoftext|> a <|endoftext|><s></s> <unk>",
]

# Column names that the operators use internally or return. `size` is given an unhashable map type.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "digest",
    "count",
    "found",
    "lines",
    "original",
    "size",
    "_part",
    "a.b",
)


def generate_text(
    seed: int, words: int, syllables: str = "ba ko mi tu re lan shi vo pe dru"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    rows = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns(extra_columns | {"size": create_map(lit(1), lit(2))})


def byte_level_tokenizer_path() -> str:
    return tokenizer_path(BYTE_LEVEL_TOKENIZER)

"""Five-stage pipeline from raw documents to token ids. Each stage writes Parquet that the next reads.

Every stage except the last preserves its input columns, regardless of their names. All stages process
texts of any length without truncation and accept an empty table.

Stages are evaluated lazily, when the caller writes the result. Stages that send texts to Python therefore
lower the session's Arrow batch size limit without restoring it. `run` restores it on exit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reelmill.llm.bpe import encode_texts
from reelmill.llm.columns import (
    small_batches,
    expand_row_struct,
    use_small_batches,
    row_struct,
)
from reelmill.llm.decontamination import decontaminate
from reelmill.llm.jaccard import drop_near_duplicates
from reelmill.llm.language_id import (
    LETTER_PATTERN,
    fit_language_id_model,
    identify_languages,
)
from reelmill.llm.line_templates import drop_template_lines
from reelmill.llm.pieces import tokenizer_path
from reelmill.llm.queries import BYTE_LEVEL_TOKENIZER
from reelmill.sources.scratch import RollingCheckpoint, releasing_shuffles
from reelmill.sources.tables import table

# Minimum odds ratio of the top prediction relative to a uniform guess over the known languages.
MIN_ODDS_OVER_CHANCE = 2.0
# Minimum fraction of a text's spelling recognized from the known languages. Unseen scripts and noise score
# below 0.1. Prose with many codes or out-of-vocabulary words can score as low as 0.25.
MIN_FAMILIARITY = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, empty, contain no letters, or match none of the labelled languages.

    The model is trained on rows with a `lang` and applied to all rows. A text is dropped if the
    prediction has low confidence (including ties) or if almost none of its spelling is recognized, as
    with an unseen script or noise. If no rows are labelled, every text containing a letter is kept.
    Long texts are classified on all their bytes, duplicate rows are kept or dropped together, and other
    columns are unchanged.
    """
    use_small_batches(spark)
    model = fit_language_id_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    min_score = MIN_ODDS_OVER_CHANCE / (MIN_ODDS_OVER_CHANCE + len(model.languages) - 1)
    predictions = identify_languages(
        docs.select(row_struct(docs).alias("original"), "text"), model
    )
    is_known = (col("score") >= min_score) & (col("familiarity") >= MIN_FAMILIARITY)
    return expand_row_struct(predictions.filter(is_known), "original", {})


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result.

    The first document containing a template keeps it, so a large group of near-duplicates retains one
    intact member. Documents are ordered by id, nulls last, with ties broken by digest. `n_chars` is
    recomputed for modified texts, and other columns are unchanged. Null and empty texts have no lines
    to remove and are kept. Every line of a long text is considered. Duplicate rows count as one text
    and are kept or dropped together.
    """
    packed = docs.select(row_struct(docs).alias("original"), "doc_id", "text")
    cleaned = drop_template_lines(packed, spare_first=True)
    is_changed = col("n_dropped") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("original.n_chars")
        )
    return expand_row_struct(
        cleaned.filter(~is_changed | col("text").rlike(r"\S")), "original", updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping each group's row with the smallest id and all its columns.

    Null ids sort last. If rows are identical or tie for the smallest id, only one is kept. Long texts
    are compared in full. Texts that are null, empty or have no words never count as duplicates and are
    all kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item of the benchmark table in `sf_dir`.

    Items shorter than ten words must match in full. Matches count anywhere in a long text. Null and
    empty texts are kept, and null and empty items match nothing. Duplicate rows are kept or dropped
    together, the result is independent of row order, and other columns are unchanged.
    """
    use_small_batches(spark)
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, `n_tokens` and the decoded `text`.

    Null texts are treated as empty and yield no tokens. Long texts are not truncated. Every input row
    produces one output row, including duplicates and rows with a null or non-unique id. Other columns
    are dropped.
    """
    use_small_batches(spark)
    encoded = encode_texts(
        docs, tokenizer_path(BYTE_LEVEL_TOKENIZER), ["token_ids", "decoded"]
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, col("decoded").alias("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting each checkpoint once the next is written."""
    docs = RollingCheckpoint(table(spark, sf_dir, "documents"))
    with releasing_shuffles(spark), small_batches(spark):
        for _, stage in STAGES:
            docs.advance(lambda df, stage=stage: stage(spark, df, sf_dir))
    return docs.state

"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from reelmill.llm import (
    alignment,
    bpe,
    chat_trees,
    impact_search,
    jaccard,
    language_id,
    warc,
    whitening,
)
from reelmill.llm.columns import small_batches
from reelmill.llm.decontamination import find_contamination
from reelmill.llm.language_model import backoff_scores
from reelmill.llm.line_templates import drop_template_lines
from reelmill.llm.lsh_forest import find_minhash_groups
from reelmill.llm.pieces import tokenizer_path
from reelmill.llm.shingles import SimilarityConfig
from reelmill.llm.token_counts import count_tokens
from reelmill.sources.scratch import materialize, materialized, new_scratch_path
from reelmill.sources.tables import table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4096
FOLDS, HELD_OUT_FOLD = 4, 2
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5
WHITENED_COMPONENTS = 4
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=4, threshold=0.8)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` fold (25%)."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = language_id.fit_language_id_model(docs.filter(~col("held_out")))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees, and hash the unpacked turns and loss text."""
    tokenizer = tokenizer_path(BYTE_LEVEL_TOKENIZER)
    unpacked = chat_trees.unpack_conversations(
        chat_trees.pack_conversations(turns, tokenizer), tokenizer
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return unpacked.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff language model built from the whole corpus."""
    return backoff_scores(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items matched."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `output_dir` or a scratch path, and return the records read back."""
    files = warc.write_archives(
        table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archives"),
    )
    return warc.read_archives(files, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "problem",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    cleaned = drop_template_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def _load_fixed_point_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    vector = impact_search.to_fixed_point(col("embedding"), VECTOR_SCALE)
    return table(spark, data_dir, "embeddings").select("vec_id", vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by fixed-point inner product, excluding itself."""
    vectors = _load_fixed_point_embeddings(spark, data_dir)
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return impact_search.search_index(
        impact_search.build_index(vectors), query_vectors, NEIGHBOURS
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.find_similarity_groups(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(BYTE_LEVEL_TOKENIZER)
    return bpe.encode_texts(docs, tokenizer, ["packed_ids", "decoded"]).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@materialized
def alignment_digests(docs: DataFrame) -> DataFrame:
    """Summarize each row's byte-level to SentencePiece token alignment and the frequency of its links."""
    tokenizer_files = map(
        tokenizer_path, (BYTE_LEVEL_TOKENIZER, SENTENCEPIECE_TOKENIZER)
    )
    numbered_docs = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row_no")
    )
    count_cols = ["n_a", "n_b", "n_groups"]
    with small_batches(docs.sparkSession):
        aligned = materialize(
            alignment.align_tokens(numbered_docs, *tokenizer_files, packed=True).drop(
                "text"
            )
        )
        digest = sha2(alignment.format_alignment(col("alignment")), 256).alias("digest")
        digests = materialize(aligned.select("row_no", "doc_id", *count_cols, digest))
    scores = alignment.score_links(
        aligned, alignment.count_links(aligned), id_col="row_no"
    )
    return digests.join(scores, "row_no").select(
        "doc_id",
        *count_cols,
        "n_links",
        "n_best",
        "count_sum",
        when(col("n_groups") > 0, col("digest")).otherwise("").alias("groups_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document, and score the links against corpus-wide counts."""
    return alignment_digests(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the first four whitened components of the distinct fixed-point vectors.

    Above roughly ten million vectors, `deviation` overflows 64 bits and is null; use `wide_deviation`.
    """
    vectors = _load_fixed_point_embeddings(spark, data_dir)
    distinct_vectors = materialize(vectors.select("vector").distinct())
    model = whitening.fit_whitening(distinct_vectors).leading(WHITENED_COMPONENTS)
    deviation = whitening.squared_deviation(col("vector"), model)
    whitened = whitening.whiten(vectors.withColumn("wide_deviation", deviation), model)
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "wide_deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        col("wide_deviation").try_cast("bigint").alias("deviation"),
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(whitening.identity_error(distinct_vectors, model)).alias("identity_error"),
        "wide_deviation",
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with MinHash, by Jaccard similarity >= 0.8 on four-word shingles."""
    return find_minhash_groups(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )

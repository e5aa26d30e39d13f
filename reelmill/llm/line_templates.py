"""Remove boilerplate lines by the templates that they fill, with built-in functions only.

Lines descend a tree of fixed depth, as in the log parser Drain (He et al., ICWS 2017): first by their
number of tokens, then by each of their leading tokens. Within a leaf, Drain merges lines one at a
time, which depends on their order and needs the whole leaf in one place. Here a token is judged by
its support, the number of lines of the leaf that have it at that position. That is a sum, so a leaf of
any size is shared between tasks and the result doesn't depend on partitioning.

In a large corpus every name recurs, so supports are compared with each other. A line's anchor is the
last of the tokens, taken by falling support, that a template needs as constants. Its broad template
makes a variable field of every token much rarer than the anchor, and its narrow one only of the tokens
that hardly recur at all.

In a large corpus prose also fills such templates, since lines happen to share common words. So a
template must beat chance: far more distinct lines must fill it than the frequencies of its constants
in the leaf predict. A line whose two templates both fail that test stands only for itself.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    exp,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reelmill.llm.columns import join_by_text_digest, text_digest, expand_row_struct
from reelmill.operators.joins import lookup_join, selective_join
from reelmill.operators.sums import aggregate_in_two_stages
from reelmill.sources.scratch import materialize, materialized, releasing_shuffles

WILDCARD = "<*>"

# Numbers, dates, ids, mail addresses and links are variable wherever they stand.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"

MIN_ANCHOR_SUPPORT_RATIO = 0.5

# No word of prose fills a place in more than this share of the lines. Where all constants of a
# template exceed it, their frequencies are the template's own doing, and this stands in for them.
MAX_WORD_PROBABILITY = 0.25

TEMPLATE_KINDS = ("broad", "narrow")


@dataclass(frozen=True)
class TemplateRules:
    """A template is boilerplate if `least_documents` different texts have a line that fills it.

    It must also keep `least_constants` tokens, and the share `similarity` of all, as constants: a
    short line, or one of mostly variables, says too little to be called a repeat, unless it recurs word
    for word. Blank lines always stay.

    A template with variables must be filled by `least_lift` times the distinct lines that chance
    predicts, and by so many that a line of independent words passes with a probability under
    `false_alarms`. A broad one also needs its anchor in `least_share` of the leaf's lines, or its
    constants to go together: that share of the lines with its second rarest constant fill it.
    """

    leading_tokens: int = 2
    least_documents: int = 5
    least_constants: int = 3
    similarity: float = 0.5
    least_share: float = 0.1
    least_lift: float = 3.0
    false_alarms: float = 1e-4


def _tokenize_line(line: Column) -> Column:
    spaced = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return array_remove(split(spaced, " "), "")


def _mask(token: Column) -> Column:
    return when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _leaf_key(tokens: Column, rules: TemplateRules) -> Column:
    """Where a line or template of these tokens ends up in the tree. It is null for a blank one."""
    leading = transform(F.slice(tokens, 1, rules.leading_tokens), _mask)
    return when(size(tokens) > 0, xxhash64(size(tokens), leading))


def _assign_lines_to_leaves(
    docs: DataFrame, id_col: str, text_col: str, rules: TemplateRules
) -> DataFrame:
    text = col(text_col).cast("string")
    lines = (
        docs.select(
            col(id_col).alias("id"),
            text_digest(text_col).alias("digest"),
            text.alias("text"),
        )
        .select(
            "id", "digest", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("tokens", _tokenize_line(col("line")))
    )
    return lines.select(
        "id", "digest", "line_no", "line", _leaf_key(col("tokens"), rules).alias("leaf")
    )


def _select_candidate_lines(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """The lines of leaves that enough texts reach, once for all copies of a text."""
    texts = count_distinct("digest")
    leaves = (
        lines.groupBy("leaf")
        .agg(texts.alias("texts"), F.count("*").alias("lines"))
        .dropna()
    )
    is_busy = col("texts") >= rules.least_documents
    # A blank line is in no leaf. Spreading those by text keeps them from forming a hot key.
    placed = lines.withColumn("leaf", coalesce("leaf", xxhash64("digest", "line_no")))
    return (
        selective_join(placed, leaves, "leaf", is_busy, weight="lines")
        .groupBy("digest", "line_no", "leaf", "line")
        .agg(F.min("id").alias("id"))
        .withColumn("tokens", _tokenize_line(col("line")))
        .select(
            "digest",
            "line_no",
            "leaf",
            "id",
            "tokens",
            xxhash64("tokens").alias("wording"),
        )
    )


def _compute_token_support(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each distinct `wording`, its `lines`, its leaf's lines and wordings, and its `fields`.

    A field has a `token`, the `wordings` of the leaf that share it, and its `support`, which is 0 for
    a token that can't be a constant.
    """
    wordings = materialize(
        candidates.groupBy("leaf", "wording", "tokens").agg(F.count("*").alias("lines"))
    )
    fields = wordings.select(
        "leaf", "wording", "lines", posexplode("tokens").alias("place", "token")
    ).withColumn("masked", _mask(col("token")))
    field = ["leaf", "place", "masked"]
    # A common number or date is no constant, but has to be among the keys that the join salts.
    supported = (
        fields.groupBy(field)
        .agg(F.sum("lines").alias("support"), F.count("*").alias("wordings"))
        .filter(col("support") >= rules.least_documents)
    )
    support = coalesce(when(col("masked") != WILDCARD, col("support")), lit(0))
    placed = struct("place", "token", support.alias("support"), "wordings")
    # All lines of a leaf have its leading tokens, so the highest counts are the leaf's own.
    return (
        lookup_join(fields, supported, field, "left", weight="wordings")
        .groupBy("wording", "lines")
        .agg(
            F.max("support").alias("leaf_lines"),
            F.max("wordings").alias("leaf_wordings"),
            sort_array(collect_list(placed)).alias("fields"),
        )
    )


def _build_template(least_support: Column | int, rules: TemplateRules) -> Column:
    """The `text` that keeps the tokens of this support, and the log of the `chance` to fill it."""

    def shown(field: Column) -> Column:
        return when(field.support < least_support, WILDCARD).otherwise(field.token)

    def is_evidence(field: Column) -> Column:
        is_masked = (field.support == 0) & isnotnull(field.wordings)
        return (field.place >= rules.leading_tokens) & (
            is_masked | (field.support >= least_support)
        )

    counts = F.filter("fields", is_evidence).getField("wordings")
    leaf = col("leaf_wordings")
    independent = aggregate(
        counts, lit(0.0), lambda total, count: total + log(count / leaf)
    )
    is_whole_leaf = array_min(counts) > leaf * MAX_WORD_PROBABILITY
    chance = when(
        is_whole_leaf, size(counts) * math.log(MAX_WORD_PROBABILITY)
    ).otherwise(independent)
    text = array_join(transform("fields", shown), " ")
    return struct(text.alias("text"), chance.alias("chance"))


def _build_template_variants(wordings: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each wording's `literal` text, and if it has enough constants its `narrow` and `broad` template.

    The broad one must be filled by the lines `needed`.
    """
    ranked, anchor = col("ranked"), col("anchor")
    enough = greatest(
        lit(max(rules.least_constants, 1)), ceil(size(ranked) * rules.similarity)
    )
    is_telling = anchor > 0
    bar = anchor * MIN_ANCHOR_SUPPORT_RATIO
    constants = size(F.filter(ranked, lambda support: support >= bar))
    second_rarest = coalesce(get(ranked, constants - 2), "leaf_lines")
    is_rare = anchor < col("leaf_lines") * rules.least_share
    needed = when(is_rare, second_rarest * rules.least_share).otherwise(0.0)
    return (
        wordings.withColumn("ranked", sort_array("fields.support", asc=False))
        .withColumn("anchor", coalesce(get(ranked, enough.cast("int") - 1), lit(0)))
        .filter(is_telling | (col("lines") >= rules.least_documents))
        .select(
            "wording",
            "lines",
            "leaf_wordings",
            array_join("fields.token", " ").alias("literal"),
            when(
                is_telling, _build_template(1, rules).withField("needed", lit(0.0))
            ).alias("narrow"),
            when(
                is_telling, _build_template(bar, rules).withField("needed", needed)
            ).alias("broad"),
        )
    )


def _is_significant(rules: TemplateRules) -> Column:
    """Whether so many of the leaf's other wordings can hardly fill a wording's template by `chance`.

    That is Chernoff's bound, with allowance for every way to pick constants among its `free_tokens`.
    """
    trials = col("leaf_wordings") - 1
    hits = col("wordings") - 1
    share = try_divide(hits, trials)
    log_chance = col("chance")
    log_lift = log(share) - log_chance
    misses = coalesce(
        (trials - hits) * (log1p(-share) - log1p(-exp(log_chance))), lit(0.0)
    )
    least_surprise = col("free_tokens") * math.log(2) - math.log(rules.false_alarms)
    is_surprising = hits * log_lift + misses >= least_surprise
    return coalesce(
        is_surprising & (log_lift >= math.log(rules.least_lift)), lit(False)
    )


def _mine_templates(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """The wordings that may recur: their `lines`, and their template's `text` and hash, `template`."""
    shapes = materialize(
        _build_template_variants(_compute_token_support(candidates, rules), rules)
    )
    broad, narrow = (
        col(kind).withField("is_broad", lit(kind == "broad")) for kind in TEMPLATE_KINDS
    )
    differ = col("broad.text") != col("narrow.text")
    offers = (
        shapes.filter(isnotnull("narrow"))
        .select(
            "*", inline(when(differ, array(broad, narrow)).otherwise(array(narrow)))
        )
        .withColumn("template", xxhash64("text"))
    )
    free_tokens = size(split("text", " ")) - rules.leading_tokens
    totals = aggregate_in_two_stages(
        offers.withColumns(
            {"wordings": lit(1), "filled": col("lines"), "free_tokens": free_tokens}
        ),
        ["template"],
        wordings=F.sum,
        filled=F.sum,
        **dict.fromkeys(["leaf_wordings", "free_tokens", "chance"], F.max),
    )
    judged = totals.select(
        "template", "wordings", "filled", _is_significant(rules).alias("holds")
    )
    held = selective_join(offers, judged, "template", col("holds"), weight="wordings")
    choices = held.filter("filled >= needed").select(
        "wording", "lines", "is_broad", "text"
    )
    repeats = shapes.filter(col("lines") >= rules.least_documents)
    broadest = F.max(struct("is_broad", "text")).getField("text").alias("text")
    return materialize(
        choices.union(repeats.select("wording", "lines", lit(None), "literal"))
        .groupBy("wording", "lines")
        .agg(broadest)
        .withColumn("template", xxhash64("text"))
    )


def _find_boilerplate(
    docs: DataFrame, id_col: str, text_col: str, rules: TemplateRules
):
    """The wordings' templates, the distinct texts' lines that fill one, and the templates that recur.

    A recurring `template` has its `n_documents`, its `n_lines` and its `first` text.
    """
    candidates = materialize(
        _select_candidate_lines(
            _assign_lines_to_leaves(docs, id_col, text_col, rules), rules
        )
    )
    templates = _mine_templates(candidates, rules)
    lines = candidates.select("digest", "line_no", "id", "wording")
    filled = materialize(
        lookup_join(lines, templates.drop("text"), "wording", weight="lines")
        .groupBy("template", "digest", "id")
        .agg(collect_list("line_no").alias("line_nos"))
    )
    counted = filled.select(
        "template",
        lit(1).alias("n_documents"),
        size("line_nos").alias("n_lines"),
        struct(isnull("id").alias("is_nameless"), "id", "digest").alias("first"),
    )
    totals = aggregate_in_two_stages(
        counted, ["template"], n_documents=F.sum, n_lines=F.sum, first=F.min
    )
    return templates, filled, totals.filter(col("n_documents") >= rules.least_documents)


@materialized
def _find_lines_to_drop(
    docs: DataFrame, id_col: str, text_col: str, rules: TemplateRules, spare_first: bool
):
    _, filled, recurring = _find_boilerplate(docs, id_col, text_col, rules)
    lines = lookup_join(filled, recurring, "template", weight="n_documents")
    lines = lines.filter(col("digest") != col("first.digest")) if spare_first else lines
    return lines.groupBy("digest").agg(
        flatten(collect_list("line_nos")).alias("dropped")
    )


@materialized
def _find_matching_lines(
    docs: DataFrame, templates: DataFrame, text_col: str, rules: TemplateRules
):
    """A line is rewritten once for each `layout` of wildcards in its leaf, and looked up by hash.

    So its cost doesn't grow with the templates of the leaf that differ only in their constants.
    """
    tokens = col("tokens")
    has_constant = exists(tokens, lambda token: token != WILDCARD)
    wildcards = transform(tokens, lambda token: token == WILDCARD)
    known = templates.select(
        _tokenize_line(col("template").cast("string")).alias("tokens")
    ).select(
        _leaf_key(tokens, rules),
        when(has_constant, wildcards).otherwise(array_repeat(lit(False), size(tokens))),
        xxhash64(tokens),
    )
    known = materialize(known.toDF("leaf", "layout", "template").dropna().distinct())
    numbered = posexplode(split(col(text_col).cast("string"), "\n")).alias(
        "line_no", "line"
    )
    lines = (
        docs.select(text_digest(text_col).alias("digest"), numbered)
        .select("digest", "line_no", _tokenize_line(col("line")).alias("tokens"))
        .withColumn("leaf", _leaf_key(tokens, rules))
    )
    filled = zip_with(
        tokens, "layout", lambda token, hide: when(hide, WILDCARD).otherwise(token)
    )
    offers = lookup_join(
        lines, known.select("leaf", "layout").distinct(), "leaf"
    ).select("digest", "line_no", "leaf", "layout", xxhash64(filled).alias("template"))
    matches = lookup_join(offers, known, ["leaf", "layout", "template"])
    return matches.groupBy("digest").agg(collect_set("line_no").alias("dropped"))


def _remove_lines(docs: DataFrame, to_drop: DataFrame, text_col: str) -> DataFrame:
    """The rows without the lines whose numbers `to_drop` lists as `dropped` under a text's `digest`."""
    text = col("row").getField(text_col).cast("string")
    lines = col("lines")
    joined = join_by_text_digest(docs, text_col, to_drop).withColumn(
        "lines", split(text, "\n")
    )
    kept = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned = array_join(transform(kept, lambda line_no: get(lines, line_no)), "\n")
    return expand_row_struct(
        joined,
        "row",
        {
            text_col: when(isnull("dropped"), text).otherwise(cleaned),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("bigint"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
        },
    )


@materialized
def recurring_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each `template` that `drop_template_lines` removes, with its `n_documents` and `n_lines`."""
    templates, _, recurring = _find_boilerplate(docs, id_col, text_col, rules)
    named = recurring.join(templates.select("template", "text").distinct(), "template")
    return named.select(col("text").alias("template"), "n_documents", "n_lines")


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    spare_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows with their boilerplate lines taken out of the text, and `n_lines` and `n_dropped`.

    Lines end at line feeds, and tokens are parted by spaces, tabs and carriage returns. Exact copies
    of a text count as one document, so they don't make their own lines boilerplate, and they all get
    the same result. With `spare_first` a template's lines stay in the text with the smallest id
    (nulls last, ties by digest), so that no content leaves the corpus altogether.

    The leading tokens choose a line's leaf, so a template with a variable word among them, such as a
    name, goes unnoticed. Rules with fewer `leading_tokens` find it, at the price of larger leaves.

    A null text stays null with 0 lines, an empty text is one empty line, and a text that loses all
    its lines becomes empty. Texts of any length are read whole. Every row is kept, repeated ones
    too, with all its columns, except that any named like the new ones are replaced. No rows give
    no rows.
    """
    with releasing_shuffles(docs.sparkSession):
        to_drop = _find_lines_to_drop(docs, id_col, text_col, rules, spare_first)
    return _remove_lines(docs, to_drop, text_col)


def drop_known_templates(
    docs: DataFrame,
    templates: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """The rows without the lines that fill one of `templates`, and `n_lines` and `n_dropped`.

    This cleans a batch too small for its boilerplate to recur, by what `recurring_templates` found in
    a large corpus under the same `rules`. The table needs only the column `template`, may have any
    size, and may be edited by hand. Null, blank and repeated templates change nothing.

    A line fills a template if it reaches the same leaf and has all its constants in their places. So
    a wildcard stands for any one token, but among the leading ones only for a number, an address or
    a link. A template of wildcards alone matches only itself, and a line that fills several counts
    once. Null, empty and long texts, repeated rows, other columns and empty tables fare as in
    `drop_template_lines`.
    """
    with releasing_shuffles(docs.sparkSession):
        to_drop = _find_matching_lines(docs, templates, text_col, rules)
    return _remove_lines(docs, to_drop, text_col)

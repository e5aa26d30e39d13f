import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmill.llm import queries
from reelmill.llm.line_templates import (
    TemplateRules,
    drop_known_templates,
    drop_template_lines,
    recurring_templates,
)
from reelmill.sources.tables import table
from tests.comparing import assert_rows_equal, max_shuffle_partition_share
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

RULES = TemplateRules(least_documents=3)
NAMES = ["Ada", "Bo", "Cy"]


def make_post(index: int) -> tuple[str, str]:
    """Return a post's body, which includes a blank line, and the same body wrapped in boilerplate."""
    body = f"It was {generate_text(index, 8)}\n\nPage {index}"
    byline = f"Posted by {NAMES[index]} on {2020 + index}-01-02 in the news"
    return body, f"{byline}\n{body}\nThe end\nAll  rights\treserved here\r"


def test_templates_generalise_variable_fields(spark):
    docs = make_docs_df(spark, [(doc_id, make_post(doc_id)[1]) for doc_id in range(3)])
    expected = [
        ("Posted by <*> on <*> in the news", 3, 3),
        ("All rights reserved here", 3, 3),
    ]
    expected += [("The end", 3, 3)]
    assert_rows_equal(recurring_templates(docs, RULES), expected)
    assert recurring_templates(docs, TemplateRules(least_documents=4)).isEmpty()


def test_edge_case_rows_keep_non_boilerplate_lines(spark, without_broadcasts):
    long_body = "\n".join(generate_text(seed, 9) for seed in range(100, 5100))
    duplicate_text = "said twice in this text\nsaid twice in this text"
    rows = [
        (0, make_post(0)[1]),
        (1, make_post(1)[1]),
        (None, make_post(2)[1]),
        (1, make_post(1)[1]),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, "All rights reserved here"),
        (7, long_body + "\nAll rights reserved here" * 5000),
        *[(8, duplicate_text)] * 4,
    ]
    cleaned = drop_template_lines(
        add_conflicting_columns(make_docs_df(spark, rows), "n_lines", "dropped"), RULES
    )
    expected = [
        (0, make_post(0)[0], 6, 3),
        *[(1, make_post(1)[0], 6, 3)] * 2,
        (None, make_post(2)[0], 6, 3),
        (4, None, 0, 0),
    ]
    expected += [
        (5, "", 1, 0),
        (6, "", 1, 1),
        (7, long_body, 10_000, 5000),
        *[(8, duplicate_text, 2, 0)] * 4,
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_duplicates_of_clean_text_do_not_skew_partitions(spark, without_broadcasts):
    posts = [(doc_id, make_post(doc_id)[1]) for doc_id in range(3)]
    duplicates = [(doc_id, "a line that only copies have") for doc_id in range(3, 6000)]
    cleaned = drop_template_lines(make_docs_df(spark, posts + duplicates), RULES)
    assert max_shuffle_partition_share(cleaned) < 0.45
    expected = [(doc_id, make_post(doc_id)[0]) for doc_id in range(3)] + duplicates
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)


def test_spare_first_keeps_boilerplate_in_first_document(spark):
    docs = make_docs_df(
        spark, [(None, make_post(0)[1]), (5, make_post(1)[1]), (6, make_post(2)[1])]
    )
    cleaned = drop_template_lines(docs, RULES, spare_first=True)
    assert_rows_equal(
        cleaned.select("doc_id", "n_dropped"), [(None, 3), (5, 0), (6, 3)]
    )


def test_mostly_variable_lines_require_exact_match(spark):
    docs = make_docs_df(
        spark, [(n, f"{n} {n + 1} {n + 2} kg\n2024 1 2 kg") for n in range(3)]
    )
    assert_rows_equal(recurring_templates(docs, RULES), [("2024 1 2 kg", 3, 3)])


def test_short_lines_require_exact_match(spark):
    bodies = [
        f"Page {n}\n\n \t\r\nBy {name}" + "\nTwice" * (n > 0)
        for n, name in enumerate(NAMES)
    ]
    texts = [f"Advertisement\n{text}\nRead  more\n続きを読む" for text in bodies]
    cleaned = drop_template_lines(make_docs_df(spark, enumerate(texts)), RULES)
    assert_rows_equal(cleaned.select("doc_id", "text"), enumerate(bodies))


def make_byline(seed: int, template: str = "Posted by {} {} in {} today") -> str:
    """Build a byline from synthetic pools of 200 first names, 200 last names and 100 cities."""
    rng = random.Random(seed)
    values = [
        f"{prefix}{rng.randrange(count)}"
        for prefix, count in [("F", 200), ("L", 200), ("C", 100)]
    ]
    return template.format(*values).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.mark.parametrize("count", [100, 10_000])
def test_drops_bylines_with_word_fields_and_keeps_prose_at_any_corpus_size(
    spark, count
):
    bodies = [f"It was {generate_text(n, 8)}" for n in range(count)]
    docs = make_docs_df(
        spark, [(n, f"{make_byline(n)}\n{text}") for n, text in enumerate(bodies)]
    )
    assert_rows_equal(
        drop_template_lines(docs).select("doc_id", "text"), enumerate(bodies)
    )


def test_detects_rare_templates_sharing_leaf_with_common_template(
    spark, without_broadcasts
):
    lines = [make_byline(n) for n in range(5000)]
    lines += [
        make_byline(n, "Posted by {} {} from {} yesterday") for n in range(5000, 5250)
    ]
    lines += ["Posted by our own staff last night"] * 5
    docs = make_docs_df(spark, [(n, f"{line}\n{n}") for n, line in enumerate(lines)])
    expected = [
        ("Posted by <*> <*> in <*> today", 5000, 5000),
        ("Posted by <*> <*> from <*> yesterday", 250, 250),
        ("Posted by our own staff last night", 5, 5),
    ]
    assert_rows_equal(recurring_templates(docs), expected)


def zipf_lines(count: int, prefix: str, words: int, vocab_size: int) -> list[str]:
    """Generate distinct lines of words sampled independently with Zipf weights (1 / rank)."""
    rng, lines = random.Random(count), {}
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    vocabulary = [f"w{rank}".translate(digits_to_letters) for rank in range(vocab_size)]
    weights = list(accumulate(1 / rank for rank in range(1, vocab_size + 1)))
    while len(lines) < count:
        lines[
            prefix + " ".join(rng.choices(vocabulary, cum_weights=weights, k=words))
        ] = None
    return list(lines)


@pytest.mark.parametrize("count", [2000, 50_000])
def test_keeps_lines_sharing_words_by_chance_at_any_corpus_size(spark, count):
    line_specs = [
        ("", 6, 5000),
        ("It was ", 4, 5000),
        ("We saw ", 4, 100),
        ("So it is ", 5, 1000),
    ]
    unique_lines = [line for spec in line_specs for line in zipf_lines(count, *spec)]
    bylines = [make_byline(n, "It was written by {} {}") for n in range(count // 50)]
    docs = make_docs_df(spark, enumerate(unique_lines + bylines))
    dropped_ids = {
        row.doc_id
        for row in drop_template_lines(docs).filter("n_dropped > 0").collect()
    }
    boilerplate_ids = set(range(len(unique_lines), len(unique_lines) + len(bylines)))
    assert (
        boilerplate_ids <= dropped_ids
        and len(dropped_ids - boilerplate_ids) < 0.001 * count
    )


def test_template_starting_with_variable_requires_zero_leading_tokens(spark):
    docs = make_docs_df(
        spark, [(n, make_byline(n, "{} liked this post by {}")) for n in range(500)]
    )
    assert recurring_templates(docs).agg(F.sum("n_lines")).first()[0] < 250
    templates = recurring_templates(docs, TemplateRules(leading_tokens=0))
    assert_rows_equal(
        templates,
        [("<*> liked this post by <*>", *[docs.select("text").distinct().count()] * 2)],
    )


def brute_force_remove_boilerplate(texts: list[str], rules: TemplateRules) -> list[str]:
    def mask_token(token: str) -> str:
        return "<*>" if re.search("[0-9@]|://", token) else token

    def extract_fields(line: str) -> list[tuple]:
        tokens = line.split()
        leaf = (len(tokens), *map(mask_token, tokens[: rules.leading_tokens]))
        return [
            (leaf, position, mask_token(token)) for position, token in enumerate(tokens)
        ]

    lines = [(text, line) for text in set(texts) for line in text.split("\n")]
    support = Counter(field for _, line in lines for field in extract_fields(line))
    line_counts = Counter(" ".join(line.split()) for _, line in lines)
    distinct_support = Counter(
        field
        for normalized_line in line_counts
        for field in extract_fields(normalized_line)
    )

    def get_candidate_templates(line: str) -> dict[str, tuple[float, float]]:
        """Map each candidate template, broad then narrow, to its random match probability and minimum line count."""
        counts = [support[f] * (f[2] != "<*>") for f in extract_fields(line)]
        ranked_counts = sorted(
            (count for count in counts if count >= rules.least_documents), reverse=True
        )
        min_constants = max(
            rules.least_constants, math.ceil(rules.similarity * len(counts))
        )
        if len(ranked_counts) < min_constants:
            return {}
        anchor_count = ranked_counts[min_constants - 1]
        leaf = extract_fields(line)[0]
        candidates = {}
        frequent_counts = [
            count for count in ranked_counts if 2 * count >= anchor_count
        ]
        is_rare = anchor_count < rules.least_share * support[leaf]
        for constant_counts, min_lines in (
            (frequent_counts, is_rare * rules.least_share * frequent_counts[-2]),
            (ranked_counts, 0),
        ):
            frequencies = [
                distinct_support[f] / distinct_support[leaf]
                for f, count in list(zip(extract_fields(line), counts))[
                    rules.leading_tokens :
                ]
                if count in constant_counts
                or (not count and support[f] >= rules.least_documents)
            ]
            probability = (
                0.25 ** len(frequencies)
                if min(frequencies) > 0.25
                else math.prod(frequencies)
            )
            template = " ".join(
                word if n in constant_counts else "<*>"
                for word, n in zip(line.split(), counts)
            )
            candidates[template] = probability, min_lines
        return candidates

    lines_by_template = defaultdict(list)
    for normalized_line in line_counts:
        for text in get_candidate_templates(normalized_line):
            lines_by_template[text].append(normalized_line)

    def is_significant(template: str) -> bool:
        probability = max(
            get_candidate_templates(normalized_line)[template][0]
            for normalized_line in lines_by_template[template]
        )
        trials = distinct_support[extract_fields(lines_by_template[template][0])[0]] - 1
        hits = len(lines_by_template[template]) - 1
        outcomes = (hits, probability), (trials - hits, 1 - probability)
        tail_bound = math.exp(
            -sum(n * math.log(n / trials / p) for n, p in outcomes if n)
        )
        num_hypotheses = 2 ** (len(template.split()) - rules.leading_tokens)
        return (
            hits >= rules.least_lift * trials * probability
            and tail_bound * num_hypotheses <= rules.false_alarms
        )

    def assign_template(line: str) -> str:
        for template, (_, min_lines) in get_candidate_templates(line).items():
            if (
                is_significant(template)
                and sum(map(line_counts.get, lines_by_template[template])) >= min_lines
            ):
                return template
        return " ".join(line.split())

    texts_by_template = defaultdict(set)
    for text, line in lines:
        if line.split():
            texts_by_template[assign_template(line)].add(text)
    frequent_templates = {
        template
        for template, matching_texts in texts_by_template.items()
        if len(matching_texts) >= rules.least_documents
    }
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if assign_template(line) not in frequent_templates
        )
        for text in texts
    ]


def test_random_lines_match_brute_force(spark):
    rng = random.Random(3)

    def random_token() -> str:
        return rng.choice(
            [
                "on",
                "on",
                "by",
                "by",
                "at",
                str(rng.randrange(3)),
                generate_text(rng.random(), 1),
            ]
        )

    def random_line() -> str:
        if rng.random() < 0.1:
            template = rng.choice(
                ["on by {} said the {}", "on by {} at {} noon", "at at one {} of us"]
            )
            return template.format(generate_text(rng.random(), 1), random_token())
        return " ".join(random_token() for _ in range(rng.randint(0, 6)))

    texts = ["\n".join(random_line() for _ in range(8)) for _ in range(200)]
    texts += texts[:20]
    expected = brute_force_remove_boilerplate(texts, RULES)
    assert 0.3 < len("".join(expected)) / len("".join(texts)) < 0.9
    cleaned = drop_template_lines(make_docs_df(spark, enumerate(texts)), RULES)
    assert_rows_equal(cleaned.select("doc_id", "text"), enumerate(expected))


def test_cleaned_sample_has_no_line_shared_by_five_texts(spark, small_dir):
    def find_common_lines(docs) -> list[str]:
        lines = [
            line
            for text in {row.text for row in docs.collect()}
            for line in set(text.split("\n"))
        ]
        return [line for line in set(lines) if line.split() and lines.count(line) >= 5]

    assert find_common_lines(table(spark, small_dir, "documents"))
    assert not find_common_lines(
        queries.documents_without_boilerplate(spark, small_dir)
    )


def test_handles_empty_input(spark):
    assert drop_template_lines(make_docs_df(spark, [])).isEmpty()


def templates_df(spark, *templates):
    return make_df(spark, zip(templates), template=pa.string())


def test_saved_templates_clean_batch_without_recurring_lines(spark, tmp_path):
    corpus = make_docs_df(
        spark,
        [
            (n, f"{make_byline(n)}\nIt was {generate_text(n, 8)}\nRead more")
            for n in range(100)
        ],
    )
    recurring_templates(corpus).write.parquet(str(tmp_path / "templates"))
    body = "Posted by our own staff last night\n\nRead more of it"
    batch = make_docs_df(
        spark, [(1, f"Posted by New Comer in Newtown today\n{body}\nRead\tmore")]
    )
    cleaned = drop_known_templates(
        batch, spark.read.parquet(str(tmp_path / "templates"))
    )
    assert_rows_equal(cleaned, [(1, body, 5, 2)])


def test_drop_known_templates_handles_edge_cases(spark):
    known_templates = templates_df(
        spark, None, " ", "<*>", "<*> likes", "a b <*> d", "a b <*> d", "a b c <*>"
    )
    long_body = "\n".join(generate_text(seed, 4) for seed in range(5000))
    rows = [
        (0, None),
        (1, ""),
        *[(None, "a b c d\n \na b c")] * 2,
        (2, "7\n<*>\n7 likes\nBo likes"),
    ]
    rows += [(3, long_body + "\na b x d" * 5000), (4, "a b c e")]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "n_lines", "template", "line", "leaf"
    )
    expected = [(0, None, 0, 0), (1, "", 1, 0), *[(None, " \na b c", 3, 1)] * 2]
    expected += [(2, "7\nBo likes", 4, 2), (3, long_body, 10_000, 5000), (4, "", 1, 1)]
    cleaned = drop_known_templates(docs, known_templates)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_rows_equal(
        drop_known_templates(docs, templates_df(spark)).select("doc_id", "text"), rows
    )
    assert drop_known_templates(make_docs_df(spark, []), known_templates).isEmpty()


def test_drop_known_templates_matches_brute_force_with_salted_leaves(
    spark, without_broadcasts
):
    rng = random.Random(5)

    def random_line(words: list[str]) -> str:
        return " ".join(
            [rng.choice("aaab"), "on", *rng.choices(words, k=rng.randint(2, 4))]
        )

    def matches_template(line: str, template: str) -> bool:
        tokens = line.split()
        template_tokens = template.split()
        return len(tokens) == len(template_tokens) and all(
            pattern in (token, "<*>") for token, pattern in zip(tokens, template_tokens)
        )

    known_templates = [random_line(["<*>", *"uvwxyz"]) for _ in range(40)]
    texts = [[random_line(list("uvwxyz")) for _ in range(6)] for _ in range(300)]
    texts += texts[:1] * 150
    expected_lines = [
        [
            line
            for line in lines
            if not any(matches_template(line, t) for t in known_templates)
        ]
        for lines in texts
    ]
    assert 0.3 < sum(map(len, expected_lines)) / sum(map(len, texts)) < 0.95
    docs = make_docs_df(spark, enumerate(map("\n".join, texts)))
    cleaned = drop_known_templates(docs, templates_df(spark, *known_templates))
    assert_rows_equal(
        cleaned.select("doc_id", "text"), enumerate(map("\n".join, expected_lines))
    )

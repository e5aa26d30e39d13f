"""Synthetic near-duplicate texts and a brute-force reference for grouping them."""

import random
from itertools import combinations

from reelmill.llm.shingles import SimilarityConfig
from tests.llm.corpora import generate_text


def reference_shingles(text: str | None, width: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return (
        {words[i : i + width] for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def brute_force_links(rows, rule: SimilarityConfig):
    shingles = [reference_shingles(text, rule.shingle_words) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        union_size = len(shingles[i] | shingles[j])
        if overlap and 100 * overlap >= round(100 * rule.threshold) * union_size:
            yield i, j, overlap / union_size


def brute_force_groups(rows, rule: SimilarityConfig):
    groups = [{index} for index in range(len(rows))]
    for i, j, _ in brute_force_links(rows, rule):
        merged = groups[i] | groups[j]
        groups = [
            merged if index in merged else group for index, group in enumerate(groups)
        ]
    for (doc_id, text), group in zip(rows, groups):
        ids = [rows[index][0] for index in group if rows[index][0] is not None]
        yield doc_id, len(reference_shingles(text, rule.shingle_words)), min(
            ids, default=None
        )


def mutated_texts(count: int) -> list[str]:
    """Generate texts by slightly mutating earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(5)
    texts = [
        generate_text(seed, size).split() for seed, size in enumerate((12, 40, 90))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 3)] = generate_text(
            len(texts), rng.randint(0, 3), "a b"
        ).split()
        texts.append(words)
    return list(dict.fromkeys(map(" ".join, texts)))


def templated_texts(count: int, words: int, num_fields: int) -> list[str]:
    """Generate copies of one template, each with `num_fields` words replaced at random positions."""
    template = generate_text(0, words).split()
    texts = []
    for copy_id in range(count):
        positions = set(random.Random(copy_id).sample(range(words), num_fields))
        copy_words = (
            f"own{copy_id}" if i in positions else word
            for i, word in enumerate(template)
        )
        texts.append(" ".join(copy_words))
    return texts

"""More like this: the films whose overviews are nearest by the cosine of their TF-IDF weights.

Each film is compared with a bounded number of others, so the work grows in step with the catalog. Most
candidates come from an inverted index. A film reads the postings of its words, rarest first, as far as
a budget goes, and adds up what each contributes to the cosine with the films listed there. Rare words
carry nearly all the weight, so the films with the best partial sums are nearly always the nearest, and
only their whole vectors are fetched. Besides, films are sorted by their most telling words and compared
within drawers of that order. That gives neighbours also to those whose every word is too common.

Films ask in crews, a task for each. A list of postings or a vector is sent once to a crew, however many
of its films need it, and streams past them. Vectors travel as two bytes a word, without their weights.

How many of the true nearest a budget finds depends on the catalog. It is measured on a few probe films,
which are compared with all others, and the budget can be raised until that share is high enough.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unwrap_udt,
    xxhash64,
)

from reelmill import views
from reelmill.operators.ordering import add_row_number, top_k_per_group
from reelmill.operators.sizing import spread
from reelmill.sources.scratch import materialize, materialized, scratch_scope

NUM_HASH_BUCKETS = 1 << 18
WORDS_AT_ONCE = 8_192
ROWS_PER_BATCH = 8_192

# The keyword of films that have too few of their own, so that none goes unfiled.
MISSING_TERM = -1

SCORE_DECIMALS = 9
# Below every cosine.
MISSING_SCORE = -1.0

FILMS_PER_CREW = 1 << 18
# A crew holds about so many postings at a time, and compares about so many words.
POSTINGS_PER_SLICE = 1 << 22
COMPARED_AT_ONCE = 1 << 20
# In a packed vector this gap stands for no word, and adds to the next.
DELTA_ESCAPE = 0xFFFF

POSTINGS_PER_BLOCK = 1024
# A shorter overview has the budget of one with this many words.
MIN_BUDGET_WORDS = 32

NUM_PROBES = 200
# Probes are broadcast in blocks of about so many words, and meet so many films at a time.
PROBE_BLOCK_WORDS, PROBED_AT_ONCE = 1 << 20, 256
BUDGET_GROWTH_FACTOR = 4

MATCH_SCHEMA = "id string, similar_id string, score double"


@dataclass(frozen=True)
class _VectorizedCatalog:
    """The films' vectors as `texts` and `packed`, and by term its `idf` and its number of `uses`."""

    texts: DataFrame
    packed: DataFrame
    idf: Broadcast
    uses: Broadcast
    crews: int


def _fit_tfidf(films: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The table of `weighted_words`, and by term its IDF and the number of films that use it."""
    hashing = HashingTF(
        inputCol="words", outputCol="used", numFeatures=NUM_HASH_BUCKETS, binary=True
    )
    used = materialize(hashing.transform(views.tokenize_overviews(films)).drop("words"))
    if used.isEmpty():
        weighted = used.withColumn("weighted", col("used"))
        idf = np.zeros(NUM_HASH_BUCKETS)
        uses = np.zeros(NUM_HASH_BUCKETS, np.int64)
    else:
        model = IDF(inputCol="used", outputCol="weighted", minDocFreq=2).fit(used)
        weighted = model.transform(used)
        idf = model.idf.toArray()
        uses = np.array(model.docFreq)
    vector = unwrap_udt("unit")
    unit = Normalizer(inputCol="weighted", outputCol="unit").transform(weighted)
    texts = unit.select(
        "id", vector["indices"].alias("terms"), vector["values"].alias("weights")
    )
    return texts, idf, uses


def compute_tfidf_vectors(films: DataFrame) -> DataFrame:
    """`id`, the hashed `terms` of its overview and their TF-IDF `weights`, scaled to unit length.

    A word that only one film uses can't make two films alike, and weighs nothing.
    """
    return _fit_tfidf(films)[0]


def _pack_vectors(texts: DataFrame) -> DataFrame:
    """`id`, its hash as `film`, and the `gaps` between its rising terms in two bytes each."""

    def gaps_of(terms: np.ndarray) -> bytes:
        long_gaps, rest = np.divmod(np.diff(terms, prepend=0), DELTA_ESCAPE)
        gaps = np.full(len(terms) + long_gaps.sum(), DELTA_ESCAPE, "<u2")
        gaps[np.cumsum(long_gaps + 1) - 1] = rest
        return gaps.tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = pa.array(
                map(gaps_of, batch["terms"].to_numpy(zero_copy_only=False)), pa.binary()
            )
            yield pa.record_batch({"id": batch["id"], "gaps": gaps})

    packed = texts.select("id", "terms").mapInArrow(pack, "id string, gaps binary")
    return packed.withColumn("film", xxhash64("id"))


def _make_unpacker(
    idf: Broadcast,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function for tasks that gives packed vectors' offsets, and their terms and weights in a row."""

    def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = packed.to_pylist()
        gaps = np.frombuffer(b"".join(vectors), "<u2")
        lengths = np.fromiter(map(len, vectors), np.int64, len(vectors)) // 2
        totals = np.r_[0, np.cumsum(gaps, dtype=np.int64)]
        is_word = gaps != DELTA_ESCAPE
        film = np.repeat(np.arange(len(vectors), dtype=np.int32), lengths)[is_word]
        terms = (
            totals[1:][is_word] - totals[np.cumsum(lengths) - lengths][film]
        ).astype(np.int32)
        weights = idf.value[terms]
        norms = np.sqrt(np.bincount(film, weights**2, len(vectors)))
        weights /= np.where(norms > 0, norms, 1)[film]
        return (
            np.r_[0, np.cumsum(np.bincount(film, minlength=len(vectors)))],
            terms,
            weights,
        )

    return unpack


def _vectorize_catalog(films: DataFrame) -> _VectorizedCatalog:
    """There is a crew for each core, and further waves of them if crews would be too large."""
    context = films.sparkSession.sparkContext
    texts, idf, uses = _fit_tfidf(films)
    texts = materialize(texts)
    cores = context.defaultParallelism
    crews = cores * max(1, math.ceil(texts.count() / (cores * FILMS_PER_CREW)))
    packed = materialize(_pack_vectors(texts))
    return _VectorizedCatalog(
        texts, packed, context.broadcast(idf), context.broadcast(uses), crews
    )


def _assign_keyword_blocks(
    texts: DataFrame, keywords: int, drawer_size: int
) -> DataFrame:
    """`id` and `drawer`, once per keyword. Under a keyword, films are sorted by all their keywords."""
    by_weight = sort_array(arrays_zip("weights", "terms"), asc=False)["terms"]
    most_telling = F.slice(array_append(by_weight, MISSING_TERM), 1, keywords)
    telling = texts.select("id", most_telling.alias("keywords"))
    cards = materialize(telling.withColumn("keyword", explode("keywords")))
    card_count = cards.count()
    drawer_count = max(1, card_count // drawer_size)
    filed = add_row_number(cards, [], ["keyword", "keywords", "id"], "position")
    drawer = floor((col("position") - 1) / max(card_count, 1) * drawer_count)
    return filed.select("id", drawer.alias("drawer"))


def _make_knn_matcher(
    k: int,
) -> Callable[[pa.StructArray, pa.StructArray], pa.RecordBatch]:
    """A function for tasks that gives each of some asking films its `k` nearest offered ones."""

    def uses_of(films: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = films.field("terms")
        weights = films.field("weights")
        film = np.repeat(np.arange(len(films)), terms.value_lengths().to_numpy())
        return film, terms.flatten().to_numpy(), weights.flatten().to_numpy()

    def cosines(sides: list[pa.StructArray]) -> np.ndarray:
        """Multiply two film by word matrices, over the words that both have."""
        uses = list(map(uses_of, sides))
        shared = np.intersect1d(uses[0][1], uses[1][1])
        products = np.zeros(list(map(len, sides)))
        for first in range(0, len(shared), WORDS_AT_ONCE):
            columns = shared[first : first + WORDS_AT_ONCE]
            dense = [np.zeros((len(side), len(columns))) for side in sides]
            for matrix, (film, terms, weights) in zip(dense, uses):
                column = np.searchsorted(columns, terms)
                inside = columns.take(column, mode="clip") == terms
                matrix[film[inside], column[inside]] = weights[inside]
            products += dense[0] @ dense[1].T
        return products.round(SCORE_DECIMALS)

    def nearest(asking: pa.StructArray, offered: pa.StructArray) -> pa.RecordBatch:
        offered = offered.sort(by="id")
        ids, other_ids = (
            np.array(side.field("id").to_pylist(), object) for side in (asking, offered)
        )
        scores = np.where(
            ids[:, None] == other_ids, MISSING_SCORE, cosines([asking, offered])
        )
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(scores, best, axis=1)
        film, place = np.nonzero(scores > MISSING_SCORE)
        similar = offered.field("id").take(best[film, place])
        columns = [asking.field("id").take(film), similar, scores[film, place]]
        return pa.record_batch(columns, ["id", "similar_id", "score"])

    return nearest


def _matches(tiles: DataFrame, k: int) -> DataFrame:
    """For each of a tile's `asking` films, its `k` nearest `offered` ones."""
    nearest = _make_knn_matcher(k)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            yield nearest(tile["asking"].values, tile["offered"].values)

    return tiles.select("asking", "offered").mapInArrow(match, MATCH_SCHEMA)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    distinct = (
        matches.repartition("id")
        .groupBy("id", "similar_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(distinct, ["id"], [desc("score"), "similar_id"], k)


def _build_block_tiles(catalog: _VectorizedCatalog, drawers: DataFrame) -> DataFrame:
    """The films of each drawer, as both the `asking` and the `offered` ones."""
    unpack = _make_unpacker(catalog.idf)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filed in (batch["filed"] for batch in batches):
            ids, gaps = filed.flatten().flatten()
            offsets, *vectors = unpack(gaps)
            columns = [
                ids,
                *(pa.ListArray.from_arrays(offsets, values) for values in vectors),
            ]
            films = pa.StructArray.from_arrays(columns, ["id", "terms", "weights"])
            starts = np.r_[0, np.cumsum(filed.value_lengths().to_numpy())]
            yield pa.record_batch({"asking": pa.ListArray.from_arrays(starts, films)})

    filed = spread(
        drawers.repartition("id").distinct().join(catalog.packed, "id"), "drawer"
    )
    gathered = filed.groupBy("drawer").agg(
        collect_list(struct("id", "gaps")).alias("filed")
    )
    schema = "asking array<struct<id string, terms array<int>, weights array<double>>>"
    return (
        gathered.select("filed")
        .mapInArrow(weigh, schema)
        .withColumn("offered", col("asking"))
    )


def _select_query_terms(
    texts: DataFrame, uses: Broadcast, postings_per_word: int
) -> DataFrame:
    """Each `film` with the `term`, `weight` and `count` of uses of the words that its budget covers."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, weights = (
                batch[name].flatten().to_numpy() for name in ("terms", "weights")
            )
            film = np.repeat(
                np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
            )
            counts = uses.value[terms]
            order = np.lexsort([terms, counts, film])
            order = order[weights[order] > 0]
            words = np.bincount(film[order], minlength=len(batch))
            totals = np.r_[0, np.cumsum(counts[order])]
            budgets = np.maximum(words, MIN_BUDGET_WORDS) * postings_per_word
            read = order[
                totals[1:]
                <= np.repeat(totals[np.cumsum(words) - words] + budgets, words)
            ]
            columns = [
                batch["film"].take(film[read]),
                terms[read],
                weights[read],
                counts[read],
            ]
            yield pa.record_batch(columns, ["film", "term", "weight", "count"])

    return texts.mapInArrow(
        choose, "film bigint, term int, weight double, count bigint"
    )


def _fetch_postings(catalog: _VectorizedCatalog, postings_per_word: int) -> DataFrame:
    """A block of a word's `postings` beside its `readers` in one `crew`, in a partition for each crew.

    A film is listed in the same `slice` under all its words, and a crew gets slice after slice.
    """

    def lists(uses: DataFrame, keys: list[str], name: str) -> DataFrame:
        listed = uses.groupBy(keys).agg(
            collect_list(struct("film", "weight")).alias(name)
        )
        return listed.withColumn(
            name, struct(*(col(name)[n].alias(n) for n in ("film", "weight")))
        )

    texts = catalog.texts.select(xxhash64("id").alias("film"), "terms", "weights")
    read = materialize(_select_query_terms(texts, catalog.uses, postings_per_word))
    # At most a row for each of the `WORD_BUCKETS`.
    wanted = materialize(read.select("term", "count").distinct())
    slices = math.ceil(
        (wanted.agg(F.sum("count")).first()[0] or 1) / POSTINGS_PER_SLICE
    )
    blocks = slices * ceil(col("count") / (slices * POSTINGS_PER_BLOCK))
    uses = texts.select(
        "film", inline(arrays_zip("terms", "weights")).alias("term", "weight")
    )
    uses = uses.join(broadcast(wanted), "term").withColumn(
        "block", pmod("film", blocks)
    )
    read = read.withColumn("crew", pmod("film", lit(catalog.crews)).cast("int"))
    asking = lists(read, ["term", "count", "crew"], "readers")
    asking = asking.withColumn("block", explode(sequence(lit(0), blocks - 1)))
    joined = asking.join(lists(uses, ["term", "block"], "postings"), ["term", "block"])
    sliced = joined.select(
        "crew", (col("block") % slices).alias("slice"), "readers", "postings"
    )
    return sliced.repartitionById(catalog.crews, "crew").sortWithinPartitions("slice")


def _shortlists(postings: DataFrame, length: int) -> DataFrame:
    """Each `film` with those `askers` of a `crew` for whom it has one of the `length` highest sums."""

    def in_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            numbers, starts = np.unique(batch["slice"].to_numpy(), return_index=True)
            yield from zip(
                numbers, (batch[a:b] for a, b in pairwise([*starts, len(batch)]))
            )

    def lists_in(
        parts: list[pa.RecordBatch], name: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        films, weights = pa.concat_arrays([part[name] for part in parts]).flatten()
        return (
            films.value_lengths().to_numpy(),
            films.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def sums_in(
        parts: list[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        sizes, listed, weights = lists_in(parts, "postings")
        reader_counts, readers, own_weights = lists_in(parts, "readers")
        ends = np.cumsum(sizes)
        blocks = np.repeat(np.arange(len(sizes)), reader_counts)
        order = np.argsort(readers, kind="stable")
        films, starts = np.unique(readers[order], return_index=True)
        for film, (first, last) in zip(films.tolist(), pairwise([*starts, len(order)])):
            read = order[first:last]
            counts = sizes[blocks[read]]
            at = np.repeat(ends[blocks[read]] - np.cumsum(counts), counts) + np.arange(
                counts.sum()
            )
            others, places = np.unique(listed[at], return_inverse=True)
            sums = np.bincount(
                places, np.repeat(own_weights[read], counts) * weights[at]
            )
            yield film, others[others != film], sums[others != film].round(
                SCORE_DECIMALS
            )

    def highest(others: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(sums) > length:
            is_high = sums >= np.partition(sums, -length)[-length]
            others, sums = others[is_high], sums[is_high]
        best = np.lexsort([others, -sums])[:length]
        return others[best], sums[best]

    def shortlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for _, numbered in groupby(in_slices(batches), key=lambda pair: pair[0]):
            parts = [part for _, part in numbered]
            for film, *found in sums_in(parts):
                known = (
                    map(np.concatenate, zip(best[film], found))
                    if film in best
                    else found
                )
                best[film] = highest(*known)
        if not best:
            return
        askers = np.repeat(list(best), [len(others) for others, _ in best.values()])
        others = np.concatenate([others for others, _ in best.values()])
        best.clear()
        order = np.argsort(others)
        films, starts = np.unique(others[order], return_index=True)
        askers = pa.ListArray.from_arrays(np.r_[starts, len(order)], askers[order])
        crew = pa.repeat(parts[0]["crew"][0], len(films))
        yield from pa.table({"film": films, "crew": crew, "askers": askers}).to_batches(
            ROWS_PER_BATCH
        )

    return postings.mapInArrow(shortlist, "film bigint, crew int, askers array<bigint>")


def _rerank_candidates(
    catalog: _VectorizedCatalog, shortlists: DataFrame, k: int
) -> DataFrame:
    """Each film's `k` nearest on its shortlist. A crew gets its own vectors, then the listed ones."""
    unpack = _make_unpacker(catalog.idf)

    def in_turn(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[list, Iterator[pa.RecordBatch]]:
        own = []
        for batch in batches:
            count = batch["askers"].null_count
            own.append(batch[:count])
            if count < len(batch):
                return own, chain([batch[count:]], batches)
        return [], batches

    def cosines(
        own: tuple, askers: np.ndarray, gaps: pa.Array, offered: np.ndarray
    ) -> np.ndarray:
        """Look up each word of an offered film among the `own` words, which are sorted by film."""
        (keys, own_weights), (offsets, terms, weights) = own, unpack(gaps)
        sizes = np.diff(offsets)[offered]
        scores = np.zeros(len(askers))
        cuts = np.unique(np.cumsum(sizes) // COMPARED_AT_ONCE, return_index=True)[1]
        for part in (slice(*cut) for cut in pairwise([*cuts, len(sizes)])):
            pair = np.repeat(np.arange(len(sizes[part])), sizes[part])
            at = (offsets[offered[part] + 1] - np.cumsum(sizes[part]))[
                pair
            ] + np.arange(len(pair))
            wanted = askers[part][pair] * NUM_HASH_BUCKETS + terms[at]
            found = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            products = np.where(
                keys[found] == wanted, own_weights[found] * weights[at], 0
            )
            scores[part] = np.bincount(pair, products, len(sizes[part]))
        return scores.round(SCORE_DECIMALS)

    def nearest(scored: list[pa.Table]) -> pa.Table:
        order = [
            ("asker", "ascending"),
            ("score", "descending"),
            ("similar_id", "ascending"),
        ]
        ranked = pa.concat_tables(scored).sort_by(order)
        askers = ranked["asker"].to_numpy()
        return ranked.filter(
            np.arange(len(askers)) - np.searchsorted(askers, askers) < k
        )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, listed = in_turn(iter(batches))
        if not own:
            return
        own = pa.Table.from_batches(own).sort_by("film")
        films, (offsets, terms, weights) = own["film"].to_numpy(), unpack(own["gaps"])
        keys = (
            np.repeat(np.arange(len(own)) * NUM_HASH_BUCKETS, np.diff(offsets)) + terms
        )
        scored = []
        for batch in listed:
            askers = np.searchsorted(films, batch["askers"].flatten().to_numpy())
            offered = np.repeat(
                np.arange(len(batch)), batch["askers"].value_lengths().to_numpy()
            )
            scores = cosines((keys, weights), askers, batch["gaps"], offered)
            similar = batch["id"].take(offered)
            scored.append(
                pa.table({"asker": askers, "similar_id": similar, "score": scores})
            )
            if sum(map(len, scored)) > 3 * k * len(own):
                scored = [nearest(scored)]
        best = nearest(scored)
        yield from best.set_column(0, "id", own["id"].take(best["asker"])).to_batches(
            ROWS_PER_BATCH
        )

    own = catalog.packed.withColumn(
        "crew", pmod("film", lit(catalog.crews)).cast("int")
    )
    listed = shortlists.join(catalog.packed, "film").drop("film")
    rows = own.unionByName(listed, allowMissingColumns=True).repartitionById(
        catalog.crews, "crew"
    )
    return rows.sortWithinPartitions(isnotnull("askers")).mapInArrow(
        match, MATCH_SCHEMA
    )


def _brute_force_matches(texts: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """The matches of a bounded block of films with all `texts`, which stay where they are."""
    nearest = _make_knn_matcher(k)
    asking = texts.sparkSession.sparkContext.broadcast(block.toArrow())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [
            part.to_struct_array()
            for part in asking.value.combine_chunks().to_batches()
        ]
        for offered in (batch.to_struct_array() for batch in batches):
            for first in range(0, len(offered), PROBED_AT_ONCE):
                yield from (
                    nearest(part, offered.slice(first, PROBED_AT_ONCE))
                    for part in parts
                )

    return texts.mapInArrow(match, MATCH_SCHEMA)


def _compute_probe_thresholds(texts: DataFrame, k: int, probes: int) -> DataFrame:
    """For films drawn by a hash of their `id`: the `places` to fill, and the last one's true `bar`."""
    drawn = materialize(texts.orderBy(xxhash64("id"), "id").limit(probes))
    words = drawn.agg(F.sum(size("terms"))).first()[0]
    count = math.ceil((words or 1) / PROBE_BLOCK_WORDS)
    blocks = (
        drawn.filter(pmod(F.hash("id"), count) == number) for number in range(count)
    )
    true = _top_k_matches(
        reduce(
            DataFrame.union, (_brute_force_matches(texts, block, k) for block in blocks)
        ),
        k,
    )
    return materialize(
        true.groupBy("id").agg(
            F.count("*").alias("places"), F.min("score").alias("bar")
        )
    )


def _compute_recall(neighbours: DataFrame, bars: DataFrame) -> float:
    is_as_near = col("score") >= col("bar") - 2 * 10**-SCORE_DECIMALS
    found = (
        neighbours.join(bars, "id")
        .filter(is_as_near & (col("place") <= col("places")))
        .count()
    )
    wanted = bars.agg(F.sum("places")).first()[0]
    return found / wanted if wanted else 1.0


def estimate_overview_recall(
    films: DataFrame, neighbours: DataFrame, k: int = 5, probes: int = NUM_PROBES
) -> float:
    """The share of the true `k` nearest that a result of `similar_overviews` has, by `probes` films.

    Each probe is compared with the whole catalog. A neighbour that ties with a true one is as good as
    it, and where there is nothing to find the share is 1.
    """
    with scratch_scope(films.sparkSession):
        return _compute_recall(
            neighbours,
            _compute_probe_thresholds(
                materialize(compute_tfidf_vectors(films)), k, probes
            ),
        )


@materialized
def similar_overviews(
    films: DataFrame,
    k: int = 5,
    keywords: int = 4,
    drawer_size: int = 64,
    postings_per_word: int = 64,
    shortlist_factor: int = 10,
    least_recall: float = 0.0,
    most_postings_per_word: int = 1024,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """For each film, `k` others that are nearly always its nearest, with exact cosines. Ties are open.

    A film reads `postings_per_word` postings for each of its words, and `shortlist_factor` times `k`
    candidates are scored in full. With the defaults that finds over nine in ten of the true nearest
    among ten thousand films. The share falls as the lists of a fixed vocabulary lengthen, and a budget
    that grows with them holds it, at a cost that grows with the square of the catalog.

    With a `least_recall`, the share is measured as by `overview_recall`, and the budget is raised until
    it is reached. The job fails if `most_postings_per_word`, which bounds a task's memory, won't do.
    """
    if drawer_size < keywords * (k + 1):
        raise ValueError(
            f"a drawer must hold {keywords * (k + 1)} cards to give a film {k} others"
        )
    catalog = _vectorize_catalog(films)
    in_drawers = _matches(
        _build_block_tiles(
            catalog, _assign_keyword_blocks(catalog.texts, keywords, drawer_size)
        ),
        k,
    )

    def improved(known: DataFrame, budget: int) -> DataFrame:
        shortlists = _shortlists(_fetch_postings(catalog, budget), shortlist_factor * k)
        matches = known.drop("place").union(_rerank_candidates(catalog, shortlists, k))
        return _top_k_matches(matches, k).select("id", "place", "similar_id", "score")

    found, budget = improved(in_drawers, postings_per_word), postings_per_word
    if not least_recall:
        return found
    found = materialize(found)
    bars = _compute_probe_thresholds(catalog.texts, k, probes)
    while (recall := _compute_recall(found, bars)) < least_recall:
        if budget >= most_postings_per_word:
            raise ValueError(
                f"the recall is only {recall:.3f} at most_postings_per_word, {budget}"
            )
        budget = min(max(budget * BUDGET_GROWTH_FACTOR, 1), most_postings_per_word)
        found = materialize(improved(found, budget))
    return found

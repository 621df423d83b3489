"""Detect exact and edited copies of benchmark items in a corpus using seed-and-extend alignment.

1. Select each item's rare n-grams as seeds: those that are improbable given the corpus word
   frequencies and not shared by many items. The n-gram's own frequency is not used, since a heavily
   leaked item would then lose its seeds. Every item keeps at least the rarer half of its n-grams.
2. Scan the corpus and extract passages around n-grams that match a Bloom filter of the seeds. Only
   these passages are materialized and shuffled, and duplicates are processed once. Passage width
   depends only on the items whose seeds matched, so a long item adds no cost where it is absent.
3. Join passages to items on their seeds and score each pair with Smith-Waterman alignment.

The benchmark is never collected to the driver, so it can be any size. A single seed, item or passage
may occur in a third of all documents, so joins on these skewed keys are salted unless the small side
can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from ourives.llm.alignment import MATCH, align
from ourives.llm.bloom import build_bloom_filter
from ourives.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    repartition_for_compute,
)
from ourives.llm.ragged import RaggedArray, concat_ranges, run_starts
from ourives.llm.text import (
    split_words_caseless,
    ngram_hashes,
    apply_text_udf,
    make_struct_array,
    slice_batches,
    valid_text,
)
from ourives.operators.frames import summarize
from ourives.operators.joins import join_null_safe, join_parent
from ourives.storage.scratch import materialize

_PASSAGE_SCHEMA = (
    "doc_id bigint, digest bigint, offset bigint, words array<bigint>, "
    "hits array<struct<seed: bigint, at: bigint>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Words are case-insensitive runs of letters and digits.

    An alignment scores +1 per matched word and -0.5 per substitution, insertion or deletion. The
    required score is `min_share` of the item's word count, capped at `enough_words`, and never
    below the smaller of `least_words` and the item's word count.

    Attributes:
        seed_words: Seed n-gram size. Shorter items are inconclusive and are never reported.
        rare_bits: Surprisal in bits at which an n-gram becomes a seed even if it is not in the
            rarer half of its item's n-grams.
    """

    seed_words: int = 3
    rare_bits: float = 26.0
    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per matching pair of document passage and `benchmark` item.

    The output columns are `doc_id`, `digest` (a hash of the text), `item_id`, `score` (1 for a
    complete, exact copy) and the word offsets `start:end`. Texts are searched in full. Null or
    empty texts on either side never match. Null ids are treated as regular ids, duplicate rows
    count once, and items with identical words are reported under their minimum id. Other columns
    are ignored.
    """
    docs = select_id_and_text(docs)
    items = materialize(_prepare_benchmark_items(benchmark, criteria.seed_words))
    seeds = materialize(_select_rare_seeds(items, docs, criteria))
    passages = _extract_passages(docs, seeds, criteria.seed_words)
    passages = materialize(passages.withColumn("passage", xxhash64("words")))
    leaks = materialize(
        _align_candidates(_build_candidate_windows(passages, seeds, items), criteria)
    )

    locations = passages.select("doc_id", "digest", "offset", "passage")
    doc_leaks = join_parent(
        locations.distinct(),
        leaks,
        ["passage"],
        "inner",
        spread_by="doc_id, digest",
        keys_like=locations,
    )
    return materialize(
        doc_leaks.selectExpr(
            "doc_id",
            "digest",
            "item_id",
            "score",
            "offset + start AS start",
            "offset + end AS end",
        )
    )


def leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `contaminated` flag, matched item count and highest-scoring leak."""
    leak_summary = summarize(
        leaks,
        ["doc_id", "digest"],
        "count(DISTINCT struct(item_id)) AS n_items",
        "min(struct(-score AS deficit, item_id, start, end)) AS best",
    )
    doc_keys = select_id_and_text(docs).selectExpr("doc_id", "xxhash64(text) AS digest")
    return join_null_safe(
        doc_keys, leak_summary, ["doc_id", "digest"], "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(-best.deficit, 0) AS score",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.start AS start_word",
        "best.end AS end_word",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged, using an anti join on id and text hash."""
    leak_keys = broadcast_if_small(
        leaks.select(struct("doc_id", "digest").alias("guilty"))
    )
    join_key = struct(col("doc_id").cast("bigint"), xxhash64(valid_text()))
    return docs.join(leak_keys, join_key == leak_keys["guilty"], "left_anti")


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_words_caseless(texts).hashes()
        return make_struct_array(
            words=words.to_lists(), grams=ngram_hashes(words, seed_words).to_lists()
        )

    hashed = apply_text_udf(
        hash_texts, pa.struct(dict.fromkeys(["words", "grams"], pa.list_(pa.int64())))
    )
    items = benchmark.select("item_id", hashed.alias("hashed")).select(
        "item_id", "hashed.*"
    )
    items = summarize(items, ["words", "grams"], "min(item_id) AS item_id")
    return items.withColumn("item", xxhash64("words"))


def _select_rare_seeds(
    items: DataFrame, docs: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Select each item's seeds, with their word offset (`place`) and the item's length (`size`)."""
    words = items.selectExpr("item", "grams", "posexplode(words) AS (place, word)")
    words = words.selectExpr(
        "item", "place", "word", "grams[place] AS seed", "size(grams) AS size"
    )
    counts = materialize(_count_words(docs, build_bloom_filter(words, "word")))
    (total,) = summarize(counts, [], "coalesce(sum(count), 0)").first()

    ngram_window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, criteria.seed_words - 1)
    )
    surprisal = expr(f"log2({total + 1} / (coalesce(count, 0) + 1))")
    ngrams = words.join(counts, "word", "left").withColumn(
        "bits", F.sum(surprisal).over(ngram_window)
    )
    ngrams = ngrams.where(f"place + {criteria.seed_words} <= size")
    items_per_seed = summarize(words, ["seed"], "count(DISTINCT item) AS items")
    ranked = ngrams.join(items_per_seed, "seed").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY item ORDER BY bits / items DESC, place) AS rank",
    )
    is_rare = f"bits / items >= {criteria.rare_bits} OR 2 * rank <= size - {criteria.seed_words} + 2"
    return ranked.where(is_rare).select("seed", "item", "place", "size")


def _count_words(
    docs: DataFrame, word_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Count each corpus word that passes `word_filter`. All others are counted under a null key."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words_caseless(batch["text"])
            hashes = words.vocabulary_hashes()
            indices = word_filter(hashes)
            counts = np.bincount(words.codes.values, minlength=len(hashes))[indices]
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays(
                        [pa.array(hashes[indices]), pa.nulls(1, pa.int64())]
                    ),
                    "count": np.append(counts, len(words.codes.values) - counts.sum()),
                }
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return summarize(partial_counts, ["word"], "sum(count) AS count")


def _extract_passages(docs: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Merge overlapping windows around candidate seeds into passages, each with its seed `hits`."""
    find_hits = _build_seed_finder(seeds)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words_caseless(batch["text"]).hashes()
            ngrams = ngram_hashes(words, seed_words).values
            hits, radii = find_hits(ngrams)
            hit_rows = words.owners_of(hits)
            window_starts = np.maximum(hits - radii, words.bounds[hit_rows])
            window_starts = np.minimum.accumulate(window_starts[::-1])[::-1]
            window_ends = np.maximum.accumulate(
                np.minimum(hits + radii, words.bounds[hit_rows + 1])
            )
            first_hits = np.flatnonzero(window_starts >= np.append(0, window_ends)[:-1])
            bounds = np.append(first_hits, len(hits))
            rows = hit_rows[first_hits]
            starts = window_starts[first_hits]
            lengths = window_ends[bounds[1:] - 1] - starts
            hit_structs = make_struct_array(
                seed=ngrams[hits], at=hits - np.repeat(starts, np.diff(bounds))
            )
            passages = RaggedArray.of_lengths(
                words.values[concat_ranges(starts, lengths)], lengths
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "digest": batch["digest"].take(rows),
                    "offset": starts - words.bounds[rows],
                    "words": passages.to_lists(),
                    "hits": pa.ListArray.from_arrays(
                        bounds.astype(np.int32), hit_structs
                    ),
                }
            )

    return docs.withColumn("digest", xxhash64("text")).mapInArrow(
        extract_partition, _PASSAGE_SCHEMA
    )


def _build_seed_finder(
    seeds: DataFrame,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that returns candidate seed positions and their search radii.

    The radius is twice the item's length, rounded up to a power of two, so there are at most 32
    distinct radii. The Bloom filter stores every seed twice: as is, and XORed with the hash of
    its radius.
    """
    seed_radii = seeds.selectExpr(
        "seed",
        "shiftleft(2L, int(ceil(log2(size)))) AS reach",
        "xxhash64(reach) AS mark",
    )
    radius_hashes = sorted(
        map(tuple, seed_radii.select("reach", "mark").distinct().collect())
    )
    bloom_filter = build_bloom_filter(
        seed_radii.selectExpr("explode(array(seed, seed ^ mark)) AS key"), "key"
    )

    def find_hits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hits = bloom_filter(ngrams)
        radii = np.zeros(len(hits), np.int64)
        for radius, radius_hash in radius_hashes:
            radii[bloom_filter(ngrams[hits] ^ radius_hash)] = radius
        return hits[radii > 0], radii[radii > 0]

    return find_hits


def _build_candidate_windows(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each item's words (`wanted`) with the passage `window` around its matching seeds."""
    hits = passages.selectExpr("passage", "inline(hits)")
    seed_matches = join_parent(
        hits.distinct(), seeds, ["seed"], "inner", spread_by="passage", keys_like=hits
    )
    diagonals = "min(at - place) AS low", "max(at - place) AS high"
    pairs = summarize(seed_matches, ["passage", "item", "size"], *diagonals)
    unique_passages = passages.select("passage", "words").dropDuplicates(["passage"])
    windows = pairs.join(unique_passages, "passage").selectExpr(
        "passage",
        "item",
        "greatest(low - size, 0) AS shift",
        "slice(words, shift + 1, high + 2 * size - shift) AS window",
    )
    item_words = items.selectExpr("item", "item_id", "words AS wanted")
    return join_parent(
        windows,
        item_words,
        ["item"],
        "inner",
        spread_by="passage",
        keys_like=seed_matches,
    )


def _align_candidates(windows: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Align each item with its candidate window and keep the pairs that meet `criteria`."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.zeros((len(batch), 3), np.int64)
            items = RaggedArray.of_lists(batch["wanted"])
            windows = RaggedArray.of_lists(batch["window"])
            thresholds = np.minimum(
                criteria.min_share * items.lengths, criteria.enough_words
            )
            thresholds = np.maximum(
                thresholds, np.minimum(items.lengths, criteria.least_words)
            )
            for row, (item, window) in enumerate(zip(items, windows)):
                window_words = set(window.tolist())
                if (
                    sum(word in window_words for word in item.tolist())
                    >= thresholds[row]
                ):
                    results[row] = align(item, window)
            raw_scores, start, end = results.T
            window_offsets = batch["shift"].to_numpy()
            yield pa.record_batch(
                {
                    "passage": batch["passage"],
                    "item_id": batch["item_id"],
                    "score": raw_scores / (MATCH * items.lengths),
                    "start": window_offsets + start,
                    "end": window_offsets + end,
                }
            ).filter(raw_scores >= MATCH * thresholds)

    item_id_type = dict(windows.dtypes)["item_id"]
    schema = f"passage bigint, item_id {item_id_type}, score double, start bigint, end bigint"
    return repartition_for_compute(windows, "passage", "item_id").mapInArrow(
        align_partition, schema
    )

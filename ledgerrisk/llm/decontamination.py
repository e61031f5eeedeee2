"""Detect benchmark contamination in training documents by n-gram overlap, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.llm.frames import (
    text_digest,
    lookup_join,
    sanitize_text,
    unpack_row,
    with_digest,
)
from ledgerrisk.llm.phrase_index import (
    find_phrases,
    build_postings,
    extract_terms,
    get_text_lengths,
)
from ledgerrisk.operators.skew import hot_keys, skew_join
from ledgerrisk.sources.scratch import stage, stage_with_count, stage_outcome

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as ``item_id``, ``phrase_id`` and ``terms``.

    An item with fewer than ``ngram_size`` words yields one shorter n-gram, and an item with no words yields none.
    """
    items = benchmark.select(
        "item_id", F.explode(F.array(extract_terms(sanitize_text()))).alias("all_terms")
    )
    start_positions = F.explode(
        F.expr(f"sequence(1, greatest(size(all_terms) - {ngram_size} + 1, 1))")
    )
    ngrams = items.filter("size(all_terms) > 0").withColumn("first", start_positions)
    return (
        ngrams.select(
            "item_id", F.slice("all_terms", "first", ngram_size).alias("terms")
        )
        .withColumn("phrase_id", text_digest(F.array_join("terms", " ")))
        .distinct()
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Search ``text`` for n-grams from a benchmark of ``item_id`` and ``text``, and add contamination columns.

    * ``n_words`` and ``n_hit``: the total word count, and the number of words covered by any n-gram match.
    * ``hit_spans``: the matched words as spans with a zero-based ``start`` and exclusive ``end``.
    * ``item_ids``: the sorted, distinct ids of matched items. An item with a null id matches but is not listed.
    * ``contaminated``: whether at least one word, and at least ``threshold_percent`` of all words, matched.

    A nonzero ``slop`` also matches n-grams whose words have shifted slightly; see ``find_phrases``. A null or empty
    text has no words and is clean, as is every text if the benchmark is empty. Each row is evaluated on its own text.
    Only the postings of the benchmark's terms are staged, and they are deleted after the search.

    The rows are shuffled along with any columns used downstream. ``drop_contaminated`` can avoid that shuffle.
    """
    stats = _compute_contamination_stats(
        docs, benchmark, ngram_size, threshold_percent, slop
    )
    hot_digests = hot_keys(stats, "digest")
    lengths = stats.select("digest", "n_words").distinct()
    stats_by_digest = lengths.join(
        stats.filter("n_hit IS NOT NULL").drop("n_words"), "digest", "left"
    )
    return unpack_row(
        skew_join(with_digest(docs), stats_by_digest, "digest", hot_left=hot_digests),
        n_words=F.col("n_words"),
        n_hit=F.expr("coalesce(n_hit, 0)"),
        hit_spans=F.expr("coalesce(spans, array())"),
        item_ids=F.expr("coalesce(item_ids, array())"),
        contaminated=F.expr("coalesce(contaminated, false)"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, by an anti join on their digests. Columns are unchanged."""
    stats = _compute_contamination_stats(
        docs, benchmark, ngram_size, threshold_percent, slop
    )
    contaminated = stage_with_count(stats.filter("contaminated").select("digest"))
    return unpack_row(
        lookup_join(with_digest(docs), *contaminated, "digest", "left_anti")
    )


def _compute_contamination_stats(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    threshold_percent: float,
    slop: int,
) -> DataFrame:
    """Stage ``digest`` and ``n_words`` for every row, plus an extra row of match statistics for each matched text."""

    def compute_stats() -> DataFrame:
        ngrams = stage(build_benchmark_ngrams(benchmark, ngram_size))
        postings = stage(
            build_postings(docs, ngrams.select(F.explode("terms").alias("term")))
        )
        lengths = stage(get_text_lengths(postings))
        matches = _aggregate_matches(
            find_phrases(postings, ngrams.drop("item_id").distinct(), slop), ngrams
        )
        # With nonzero slop, the inferred span of a match may extend past either end of the text.
        clip_span_sql = (
            "s -> struct(greatest(s.start, 0L) AS start, least(s.end, n_words) AS end)"
        )
        match_stats = (
            matches.join(lengths.distinct(), "digest")
            .withColumn("spans", F.expr(f"transform(spans, {clip_span_sql})"))
            .withColumn(
                "n_hit",
                F.expr("aggregate(spans, 0L, (total, s) -> total + s.end - s.start)"),
            )
            .withColumn(
                "contaminated",
                F.expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
            )
        )
        return match_stats.unionByName(lengths, allowMissingColumns=True)

    return stage_outcome(docs.sparkSession, compute_stats)


def _aggregate_matches(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return ``digest``, ``item_ids`` and ``spans`` per matched text, merging overlapping or adjacent matches."""
    window_sql = "OVER (PARTITION BY digest ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    with_gaps = matches.selectExpr(
        "*",
        f"start > max(start + length) {window_sql.format('1 PRECEDING')} AS after_gap",
    )
    with_runs = with_gaps.selectExpr(
        "*", f"count_if(after_gap) {window_sql.format('CURRENT ROW')} AS run"
    )
    runs = with_runs.groupBy("digest", "run").agg(
        F.min("start").alias("start"), F.expr("max(start + length) AS end")
    )
    spans = runs.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    matched_items = skew_join(
        matches.select("digest", "phrase_id").distinct(),
        ngrams.drop("terms"),
        "phrase_id",
    )
    item_ids = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return spans.join(item_ids, "digest")

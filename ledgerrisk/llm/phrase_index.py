"""A positional inverted index over a corpus, with batch phrase search implemented entirely as joins.

Postings are rows of ``term``, ``digest`` and ``position``. Texts are keyed by digest, so exact duplicates
share their matches, and null or duplicate document ids are harmless. Every text ends with a sentinel posting
for the empty term, whose position is the text's word count.

A phrase matches where its terms' postings give the same start position after subtracting each term's offset in
the phrase. Posting lists are intersected rarest term first. Phrases with the same two rarest terms at the
same distance share that first intersection. Common terms are checked last, when only a few candidate texts
remain, and only against the postings of those texts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.llm.frames import text_digest, lookup_join, sanitize_text
from ledgerrisk.sources.scratch import release_staged, stage, stage_with_count

# A word is a run of ASCII letters, digits and non-ASCII characters. Its term is the word with A-Z lower-cased.
# Java matches this character class several times faster than a negated class of separators.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
END_OF_TEXT = ""

_MATCH_COLUMNS = ["phrase_id", "digest", "start", "length"]


def extract_words(text: Column) -> Column:
    """Split a text into words, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lower-case only A-Z in a word. ``lower`` is much faster, but would also change any non-ASCII letters."""
    return (
        F.when(F.length(word) == F.octet_length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )


def extract_terms(text: Column) -> Column:
    """Split a text into the normalized terms that ``find_phrases`` expects."""
    return F.transform(extract_words(text), term_of)


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build postings for every word in ``text``, optionally restricted to the terms in ``vocabulary``.

    Persist the result to reuse it across searches. Every row yields one ``END_OF_TEXT``, even if it has no words.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "digest", text_digest(F.col("text"))
    )
    words = F.concat(extract_words(F.col("text")), F.array(F.lit(END_OF_TEXT)))
    postings = texts.select(
        "digest", F.posexplode(words).alias("position", "word")
    ).select(term_of(F.col("word")).alias("term"), "digest", "position")
    if vocabulary is None:
        return postings
    sentinel = docs.sparkSession.range(1, numPartitions=1).select(F.lit(END_OF_TEXT))
    return _semi_join(postings, vocabulary.select("term").union(sentinel), "term")


def get_text_lengths(postings: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``n_words`` of every indexed row without rescanning its text."""
    sentinels = postings.filter(F.col("term") == END_OF_TEXT)
    return sentinels.select("digest", F.col("position").cast("long").alias("n_words"))


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return all phrase matches as ``phrase_id``, ``digest``, and ``start`` and ``length`` in words.

    ``postings`` must be materialized. ``phrases`` has a unique ``phrase_id`` and a ``terms`` array; an empty phrase
    matches nothing. Each term may be up to ``slop`` words from its expected position relative to the phrase's
    rarest term (ties go to the earliest). ``start`` is derived from the position of that rarest term.
    """
    query_terms = stage(
        phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
    )
    frequencies, row_count = stage_with_count(
        _semi_join(postings.groupBy("term").count(), query_terms, "term")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("phrase_id").orderBy(F.asc_nulls_first("count"), "offset")
    )
    ranked_terms, row_count = stage_with_count(
        lookup_join(query_terms, frequencies, row_count, "term", "left").withColumn(
            "rarity", rarity_rank
        )
    )

    candidates = stage(
        _find_candidate_positions(postings, ranked_terms, row_count, slop)
    )
    matches = stage(
        _intersect(
            candidates,
            ranked_terms.filter("rarity > 2"),
            row_count,
            _semi_join(postings, candidates, "digest"),
            slop,
        )
    )
    release_staged(query_terms, frequencies, ranked_terms, candidates)
    return matches


def _find_candidate_positions(
    postings: DataFrame, ranked_terms: DataFrame, num_terms: int, slop: int
) -> DataFrame:
    """Find the positions where a phrase's two rarest terms match. A single-term phrase uses its term for both."""
    first, second = (
        f"{agg_func}(struct(term, offset), rarity)" for agg_func in ("min_by", "max_by")
    )
    phrases = (
        ranked_terms.filter("rarity <= 2")
        .groupBy("phrase_id", "length")
        .agg(
            F.expr(f"{first}.offset AS offset"),
            F.expr(
                f"struct({first}.term AS term, {second}.term AS second, {second}.offset - {first}.offset AS gap) AS pair"
            ),
        )
    )
    phrases = stage(phrases.withColumn("opening", text_digest(F.to_json("pair"))))
    term_pairs = phrases.select("opening", "pair.*").distinct()
    probes = lookup_join(postings, term_pairs, num_terms, "term").selectExpr(
        "opening",
        "position AS anchor",
        "second AS term",
        "digest",
        "position + gap AS position",
    )
    expanded_postings = _within_reach(
        _semi_join(postings, phrases.selectExpr("pair.second AS term"), "term"), slop
    )
    pair_matches = stage(
        probes.distinct()
        .join(expanded_postings, expanded_postings.columns, "left_semi")
        .select("opening", "digest", "anchor")
    )
    return (
        lookup_join(pair_matches, phrases, num_terms, "opening")
        .withColumn("start", F.expr("anchor - offset"))
        .select(_MATCH_COLUMNS)
    )


def _within_reach(postings: DataFrame, slop: int) -> DataFrame:
    """Expand each posting to every position within ``slop``, and deduplicate."""
    if slop:
        postings = postings.withColumn(
            "position",
            F.explode(F.expr(f"sequence(position - {slop}, position + {slop})")),
        )
    return postings.distinct().hint("merge")


def _semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``lookup``."""
    return lookup_join(
        rows, *stage_with_count(lookup.select(key).distinct()), key, "left_semi"
    )


def _intersect(
    candidates: DataFrame,
    terms: DataFrame,
    num_terms: int,
    postings: DataFrame,
    slop: int,
) -> DataFrame:
    """Keep the candidates whose phrase ``terms`` all occur within ``slop`` of their expected positions."""
    probes = lookup_join(
        candidates,
        terms.select("phrase_id", "term", "offset"),
        num_terms,
        "phrase_id",
        "left",
    )
    expanded_postings = _within_reach(postings, slop).withColumn("found", F.lit(True))
    joined = probes.withColumn("position", F.expr("start + offset")).join(
        expanded_postings, postings.columns, "left"
    )
    match_status = joined.groupBy(_MATCH_COLUMNS).agg(
        F.expr("bool_and(term IS NULL OR found IS NOT NULL) AS complete")
    )
    return match_status.filter("complete").select(_MATCH_COLUMNS)

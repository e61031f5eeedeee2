"""Score texts by toxicity category using a classifier chain over word and stem features.

Stems match inflected and unseen forms in any language. Each feature value is the square root of its frequency per
hundred words, so long texts are not flagged for the incidental matches they inevitably contain.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerrisk.llm.batches import (
    RaggedArray,
    broadcast_model,
    dictionary_encode_words,
    iter_text_slices,
)
from ledgerrisk.llm.classifier_chain import (
    MIN_EVIDENCE,
    MIN_LIFT,
    CategoryModel,
    SparseRows,
    fit_chain,
    predict_chain,
)
from ledgerrisk.llm.frames import (
    sample_labelled_docs,
    sanitize_text,
    with_struct_fields,
)
from ledgerrisk.sources.scratch import scratch_scope, stage_measured

LABELLED_ROWS = 20_000
THRESHOLD = 0.5

# Typical words for each toxicity category. Only used to categorise examples that are already labelled toxic.
SEED_WORDS = {
    "insult": ("dumb", "fool", "idiot", "jerk", "loser", "moron", "stupid", "ugly"),
    "obscene": ("asshole", "bastard", "bitch", "fuck", "fucking", "shit"),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_BYTES = (4, 5, 6, 7)
# The feature hash and the text's row index within its slice are packed into a single sort key.
_FEATURE_HASH_BITS = 47
_RATE_WORDS = 100


def text_features(
    texts: pa.Array, allowed_features: np.ndarray | None = None
) -> SparseRows:
    """Extract hashed word and stem features from a slice of texts, optionally restricted to ``allowed_features``."""
    vocabulary, words = dictionary_encode_words(texts)
    word_lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    word_rows = words.owners
    keys = []
    for stem_length in (*_STEM_BYTES, None):
        hashes = np.fromiter(
            (xxh3_64_intdigest(word[:stem_length]) for word in vocabulary),
            np.uint64,
            len(vocabulary),
        )
        features = (hashes >> (64 - _FEATURE_HASH_BITS)).view(np.int64)
        is_selected = (word_lengths > (stem_length or 0)) & (
            True if allowed_features is None else np.isin(features, allowed_features)
        )
        positions = np.flatnonzero(is_selected[words.values])
        keys.append(
            word_rows[positions] << _FEATURE_HASH_BITS
            | features[words.values[positions]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices = keys >> _FEATURE_HASH_BITS
    rates = counts * _RATE_WORDS / (words.sizes[row_indices] + _RATE_WORDS)
    return SparseRows(
        len(texts), row_indices, keys & (2**_FEATURE_HASH_BITS - 1), np.sqrt(rates)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | None = None,
    max_labelled_rows: int = LABELLED_ROWS,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> list[CategoryModel]:
    """Fit a classifier chain on at most ``max_labelled_rows`` documents, using every feature with enough evidence.

    ``categories`` lists 0/1 columns of ``labels`` in chain order, with the overall label last. If omitted,
    ``labels`` only needs ``toxic``. Toxic examples are then assigned to the categories whose ``seed_words`` they
    contain, or to ``other``, and these precede ``toxic`` in the chain. A null label excludes the row from that
    category's fit, identical examples are deduplicated, and a category with no examples remains untrained.
    """
    sample_df = sample_labelled_docs(
        docs, labels, categories or ["toxic"], max_labelled_rows
    )
    targets = (
        {name: F.col(name) for name in categories}
        if categories
        else _seed_word_labels(seed_words)
    )
    train_df = sample_df.select(
        "text",
        F.array(*(target.cast("double") for target in targets.values())).alias(
            "targets"
        ),
    )
    with scratch_scope(docs.sparkSession):
        prior_exprs = {f"share_{i}": f"avg(targets[{i}])" for i in range(len(targets))}
        train_df, metrics = stage_measured(train_df.distinct(), **prior_exprs)
        candidates = _candidate_features(
            train_df, [metrics[name] for name in prior_exprs]
        )
        table = train_df.select(
            F.xxhash64("text", "targets").alias("ticket"),
            "targets",
            _features(candidates),
        ).toArrow()
    _, target_lists, feature_structs = (
        column.combine_chunks() for column in table.sort_by("ticket").columns
    )
    features, values = feature_structs.flatten()
    row_indices = np.repeat(np.arange(len(table)), features.value_lengths().to_numpy())
    feature_matrix = SparseRows(
        len(table),
        row_indices,
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    targets_by_category = (
        target_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(targets))
        .T
    )
    return fit_chain(feature_matrix, dict(zip(targets, targets_by_category)))


def score_toxicity(
    docs: DataFrame, chain: Sequence[CategoryModel], threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``category_scores`` (a map), ``toxicity`` (the last category's probability) and ``is_toxic``.

    A text is toxic if its score is strictly above ``threshold``. Texts with no words, including nulls, score 0.
    Untrained categories have null scores; if the last category is untrained, ``toxicity`` is 0 and no rows
    are flagged. Scoring does not require a shuffle.
    """
    chain_bc = broadcast_model(docs.sparkSession, list(chain))
    untrained_mask = [not model.is_trained for model in chain]

    @F.arrow_udf("array<double>")
    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_features = np.unique(
            np.concatenate([model.features for model in chain_bc.value])
        )
        for texts in iter_text_slices(batches):
            scores = predict_chain(chain_bc.value, text_features(texts, model_features))
            scores[
                ~pc.match_substring_regex(texts, r"[0-9A-Za-z[:^ascii:]]").to_numpy(
                    zero_copy_only=False
                )
            ] = 0
            masked_scores = np.ma.array(
                scores.ravel(), mask=np.tile(untrained_mask, len(texts))
            )
            yield RaggedArray(
                masked_scores, np.arange(len(texts) + 1) * scores.shape[1]
            ).as_lists()

    score_map = F.map_from_arrays(
        F.lit([model.category for model in chain]),
        predict_probabilities(sanitize_text()),
    )
    scored_df = with_struct_fields(docs, F.struct(score_map.alias("category_scores")))
    overall_score = F.coalesce(F.col("category_scores")[chain[-1].category], F.lit(0.0))
    return scored_df.withColumns(
        {"toxicity": overall_score, "is_toxic": overall_score > threshold}
    )


def _seed_word_labels(seed_words: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    is_toxic = F.col("toxic") == 1
    words = F.split(F.lower("text"), r"\P{L}+")
    category_labels = {
        name: is_toxic & F.arrays_overlap(words, F.lit(list(seeds)))
        for name, seeds in seed_words.items()
    }
    all_seeds = F.lit([seed for seeds in seed_words.values() for seed in seeds])
    return {
        **category_labels,
        "other": is_toxic & ~F.arrays_overlap(words, all_seeds),
        "toxic": is_toxic,
    }


def _features(allowed_features: np.ndarray | None = None) -> Column:
    @F.arrow_udf("features array<long>, values array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            num_rows, row_indices, *columns = text_features(texts, allowed_features)
            offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
            lists = [RaggedArray(column, offsets).as_lists() for column in columns]
            yield pa.StructArray.from_arrays(lists, ["features", "values"])

    return extract_features("text").alias("found")


def _candidate_features(
    train_df: DataFrame, class_priors: Sequence[float | None]
) -> np.ndarray:
    """Return candidates for per-fold feature selection: those meeting ``MIN_LIFT`` and ``MIN_EVIDENCE / 2`` in any category."""
    exploded_df = train_df.select(
        "targets", F.explode_outer(_features()["features"]).alias("feature")
    )
    evidence_columns = [F.lit(0.0)]
    for i, prior in enumerate(class_priors):
        if prior:
            num_positive = f"sum(targets[{i}])"
            num_labelled = f"count(targets[{i}])"
            has_min_lift = f"{num_positive} > 0 AND {num_positive} * {1 - prior}D >= {MIN_LIFT * prior}D * ({num_labelled} - {num_positive})"
            log_likelihood_ratio = f"{num_positive} * (ln({num_positive} / ({num_labelled} * {prior}D)) - 1) + {num_labelled} * {prior}D"
            evidence_columns.append(
                F.expr(f"if({has_min_lift}, {log_likelihood_ratio}, 0)")
            )
    max_evidence = F.array_max(F.array(*evidence_columns)).alias("evidence")
    feature_stats_df = exploded_df.groupBy("feature").agg(
        F.count("feature").alias("holders"), max_evidence
    )
    candidates_df = feature_stats_df.filter(
        f"holders > 0 AND evidence >= {MIN_EVIDENCE / 2}"
    ).select("feature")
    return np.sort(candidates_df.toArrow()["feature"].to_numpy())

"""Deterministic, exact-size samples and train/test splits.

Rows are ordered by a seeded hash of the key alone, and the lowest hashes are selected. Every key therefore has
the same selection probability, and the result is independent of file order and partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.defaults import SAMPLE_ILLICIT_FRACTION, SEED, TEST_FRACTION
from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions.sql import double, exprs, union_all
from ledgerrisk.operators.labels import labeled_wallets
from ledgerrisk.operators.ranking import top_ranked, with_rank
from ledgerrisk.schemas import ILLICIT
from ledgerrisk.sources.scratch import stage_with_count, stage_measured


def _uniform_hash_sql(key: str, seed: int, salt: str = "sample") -> str:
    """Return SQL that hashes ``key`` uniformly onto [0, 1], independently for each seed and salt."""
    return f"(xxhash64({seed}L, '{salt}', {key}) / {double(2**64)} + 0.5D)"


def sample_without_replacement(
    df: DataFrame, key: str, size: int, seed: int = SEED, population: int | None = None
) -> DataFrame:
    """Sample ``size`` rows without replacement (all if fewer), numbered by ``draw_no``. ``key`` must be unique.

    Pass the row count as ``population`` unless the sample is tiny. Hashes too high to be selected are then
    filtered out at the scan, with a safety margin that is exceeded with probability below 1e-20.
    """
    hash_expr = _uniform_hash_sql(key, seed)
    if population:
        df = df.filter(
            f"{hash_expr} <= {double((size + 10 * math.sqrt(size) + 100) / population)}"
        )
    return top_ranked(df, [F.expr(hash_expr), key], size, "draw_no")


def quota_sample(
    classes: DataFrame,
    size: int,
    illicit_fraction: float = SAMPLE_ILLICIT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` txids with a fixed illicit fraction, so that the minority class stays represented."""
    strata = (
        classes.filter("txid IS NOT NULL")
        .groupBy("txid")
        .agg(
            *exprs(f"if(bool_or(tx_class = {ILLICIT}), 'illicit', 'other') AS stratum")
        )
    )
    candidates, counts = stage_measured(
        strata,
        illicit="count_if(stratum = 'illicit')",
        other="count_if(stratum = 'other')",
    )
    n_illicit = min(
        counts["illicit"], math.floor(size * Fraction(str(illicit_fraction)))
    )
    return union_all(
        sample_without_replacement(
            candidates.filter(f"stratum = '{stratum}'"),
            "txid",
            quota,
            seed,
            counts[stratum],
        )
        for stratum, quota in {"illicit": n_illicit, "other": size - n_illicit}.items()
    ).select("stratum", "draw_no", "txid")


def sample_wallets(
    inputs: DataFrame, outputs: DataFrame, max_wallets: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``max_wallets`` distinct addresses, each with its input and output row counts."""
    address_counts = (
        union_addresses(inputs, outputs)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            *exprs(
                "count_if(is_input) AS input_rows",
                "count_if(NOT is_input) AS output_rows",
            )
        )
    )
    candidates, population = stage_with_count(address_counts)
    return sample_without_replacement(
        candidates, "address", max_wallets, seed, population
    )


def union_addresses(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union the input and output address tables, adding an ``is_input`` flag."""
    return inputs.selectExpr(
        "ord", "txid", "input_address AS address", "true AS is_input"
    ).union(
        outputs.selectExpr(
            "ord", "txid", "output_address AS address", "false AS is_input"
        )
    )


def stratified_split(
    wallets: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split the labeled wallets into train and test sets with the same illicit fraction in both.

    ``class_weight`` balances the training set so that the illicit and licit classes have equal total weight.
    """
    labeled, class_counts = stage_measured(
        labeled_wallets(wallets).select("wallet", "target"),
        illicit="count_if(target = 1)",
        licit="count_if(target = 0)",
    )
    n_illicit = class_counts["illicit"]
    n_licit = class_counts["licit"]
    if min(n_illicit, n_licit) < 2:
        raise UnusableDataError(
            f"a split needs two wallets of each class, but there are {n_illicit} illicit and {n_licit} licit"
        )
    n_test = math.ceil((n_illicit + n_licit) * Fraction(str(test_fraction)))
    n_illicit_test = math.floor(
        Fraction(n_test * n_illicit, n_illicit + n_licit) + Fraction(1, 2)
    )
    n_licit_test = n_test - n_illicit_test
    n_illicit_train = n_illicit - n_illicit_test
    illicit_weight = (
        (n_licit - n_licit_test) / n_illicit_train if n_illicit_train else 1.0
    )

    ranked = with_rank(
        labeled,
        ["target", F.expr(_uniform_hash_sql("wallet", seed, "split")), "wallet"],
        "place",
    )
    max_test_rank = f"if(target = 1, {n_licit + n_illicit_test}, {n_licit_test})"
    return ranked.selectExpr(
        "wallet",
        "target",
        f"if(place <= {max_test_rank}, 'test', 'train') AS split",
        f"if(target = 1, {double(illicit_weight)}, 1D) AS class_weight",
    )

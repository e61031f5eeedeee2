"""Cross-check network observations against IP geolocation ranges and the ledger's time steps."""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import DAYS_PER_STEP
from ledgerrisk.errors import MissingInputError
from ledgerrisk.functions.parsing import ipv4_to_long, step_start
from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.ingest import first_parts_per_txid, observation_parts
from ledgerrisk.operators.skew import hot_keys, skew_join
from ledgerrisk.sources.scratch import stage

# The /16 block is the join key between addresses and ranges.
_IP_BLOCK_SIZE = 2**16
_MAX_IPV4_ADDRESS = 2**32 - 1

# The name of the time step column identifies the export dialect.
_DIALECT_BY_TIME_COLUMN = {"local_time_step": "named", "time_step": "anonymized"}


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Split overlapping IP ranges into disjoint segments, each within one block and assigned to one range.

    The narrowest range takes precedence, with ties broken by lowest ``range_id``. Each address matches at most
    one segment, so lookups need no aggregation after the join.
    """
    clipped = ranges.selectExpr(
        "greatest(first_ip, 0) AS first_ip",
        f"least(last_ip, {_MAX_IPV4_ADDRESS}) AS last_ip",
        "struct(CAST(last_ip AS DECIMAL(20)) - first_ip AS width, range_id, country, asn) AS owner",
    ).filter("first_ip <= last_ip")
    block_ranges = clipped.selectExpr(
        "*",
        f"explode(sequence(first_ip DIV {_IP_BLOCK_SIZE}, last_ip DIV {_IP_BLOCK_SIZE})) AS block",
    ).selectExpr(
        "block",
        f"greatest(first_ip, block * {_IP_BLOCK_SIZE}) AS part_start",
        f"least(last_ip + 1, (block + 1) * {_IP_BLOCK_SIZE}) AS part_end",
        "owner",
    )
    block_ranges = block_ranges.groupBy("block", "part_start", "part_end").agg(
        *exprs("min(owner) AS owner")
    )
    boundaries = block_ranges.selectExpr(
        "block", "explode(array(part_start, part_end)) AS start"
    ).distinct()
    segments = boundaries.selectExpr(
        "*", "lead(start) OVER (PARTITION BY block ORDER BY start) AS end"
    )
    covered_segments = segments.join(block_ranges, "block").filter(
        "part_start <= start AND end <= part_end"
    )
    return covered_segments.groupBy("block", "start", "end").agg(
        *exprs("min(owner) AS owner")
    )


def geolocate_observations(observations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Look up the country and ASN of each observation's source IP and flag whether the reported values match."""
    ip_exprs = [
        f"{ipv4_to_long('src_ip')} AS number",
        f"number DIV {_IP_BLOCK_SIZE} AS block",
    ]
    observed_ips = observations.select("ord", "txid", "src_ip", "country", "asn")
    geolocated = skew_join(
        observed_ips.distinct().selectExpr("*", *ip_exprs),
        stage(disjoint_ranges(ranges)),
        "block",
        "left",
        hot_left=hot_keys(observed_ips.selectExpr(*ip_exprs), "block"),
        condition="start <= number AND number < end",
    )
    return geolocated.selectExpr(
        "ord",
        "txid",
        "src_ip",
        "owner.range_id",
        "owner.country AS geo_country",
        "owner.asn AS geo_asn",
        "if(owner IS NULL, NULL, coalesce(owner.country = country AND owner.asn = asn, false)) AS agrees",
    )


def align_time_steps(exports: list[DataFrame], observations: DataFrame) -> DataFrame:
    """Compare each export row's weekly time step with the time its transaction was first observed."""
    steps = union_all(map(_extract_time_steps, exports))
    first_observations = first_parts_per_txid(
        observation_parts(observations)
    ).selectExpr("txid", "sighting.timestamp AS observed_time")
    return skew_join(steps, first_observations, "txid", "left").selectExpr(
        "dialect",
        "ord",
        "txid",
        "time_step",
        f"{step_start('time_step')} AS step_start",
        "observed_time",
        "(unix_micros(observed_time) - unix_micros(step_start)) / 1e6 AS lag_seconds",
        f"lag_seconds >= 0 AND lag_seconds < {DAYS_PER_STEP * 86_400} AS within_step",
    )


def _extract_time_steps(export: DataFrame) -> DataFrame:
    for column, dialect in _DIALECT_BY_TIME_COLUMN.items():
        if column in export.columns:
            return export.selectExpr(
                f"'{dialect}' AS dialect", "ord", "txid", f"{column} AS time_step"
            )
    raise MissingInputError(
        f"the export has none of the columns {', '.join(_DIALECT_BY_TIME_COLUMN)}"
    )

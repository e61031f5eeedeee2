"""Structural graph features of transactions, for exports that do not provide them as named columns."""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.cycles import strong_components
from ledgerrisk.operators.skew import skew_join

_COUNTS = ("num_input_addresses", "num_output_addresses", "in_degree", "out_degree")


def label_cycle_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle of the materialized ``edges`` with its component's smallest member and size."""
    members = strong_components(edges)
    component_stats = members.groupBy("root").agg(
        *exprs("min(node) AS loop_id", "count(*) AS loop_size")
    )
    return skew_join(members, component_stats, "root").drop("root")


def transaction_structure(
    inputs: DataFrame, outputs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute distinct address counts, in- and out-degree, and loop membership for each txid in any of the tables.

    A loop is a strongly connected component: transactions that all fund one another, directly or indirectly. Null
    addresses, self-loops and edges with a null endpoint are not counted, but their txids still get a row.
    """
    neighbor_template = "if(txid1 != txid2, {}, NULL)"
    stack_args = f"txid2, 2, {neighbor_template.format('txid1')}, txid1, 3, {neighbor_template.format('txid2')}"
    relations = union_all(
        [
            inputs.selectExpr("txid", "0 AS kind", "input_address AS value"),
            outputs.selectExpr("txid", "1 AS kind", "output_address AS value"),
            edges.selectExpr(f"stack(2, {stack_args}) AS (txid, kind, value)"),
        ]
    )
    counts = (
        relations.filter("txid IS NOT NULL")
        .distinct()
        .groupBy("txid")
        .agg(
            *exprs(
                *(
                    f"count(if(kind = {kind}, value, NULL)) AS {name}"
                    for kind, name in enumerate(_COUNTS)
                )
            )
        )
    )
    loops = label_cycle_components(edges.select("txid1", "txid2")).withColumnRenamed(
        "node", "txid"
    )
    return counts.join(loops, "txid", "left").selectExpr(
        *counts.columns, "int(loop_id IS NOT NULL) AS loop_flag", "loop_id", "loop_size"
    )

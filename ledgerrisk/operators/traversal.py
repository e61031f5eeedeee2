"""Breadth-first search (BFS) queries on the undirected graph, each batched over many wallets in one job."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.graph import (
    undirected_links,
    vertex_id,
    vertex_key,
    vertex_type,
)
from ledgerrisk.operators.labels import IS_ILLICIT
from ledgerrisk.operators.skew import HotKeys, hot_keys, most_rows_per_key, skew_join
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.scratch import (
    stage,
    stage_with_count,
    stage_measured,
    stage_outcome,
)
from ledgerrisk.sources.shards import ShardedTable, stage_keys

DEFAULT_RADIUS, MAX_RADIUS = 2, 3

# A path search always expands its smaller frontier, and also the other one while it is at most this size.
_NARROW_FRONTIER = 1000
# The weight of a hot vertex in the frontier size, so that a search only expands it as a last resort.
_HOT_FRONTIER_WIDTH = 10**12
_VISIT_KEYS = ("lookup_id", "forward", "id")
_POINTER_JOINS_PER_BATCH = 8
# Visits use sort-based aggregation. Leading with this hash avoids comparing ids, which share long prefixes.
_SORT_KEY = "xxhash64(lookup_id, id) AS sort_key"


@dataclass(frozen=True)
class Adjacency:
    """The staged ``graph.undirected_links`` with their row count and hot keys, computed once for all steps."""

    links: DataFrame
    link_count: int
    busy_wallets: HotKeys
    busy_others: HotKeys

    @classmethod
    def of(cls, edges: DataFrame) -> "Adjacency":
        degree_bounds = {
            column: most_rows_per_key(column) for column in ("wallet_id", "other_id")
        }
        links, metrics = stage_measured(
            undirected_links(edges), link_count="count(*)", **degree_bounds
        )
        hot_key_jobs = (
            partial(hot_keys, links, column, metrics[column])
            for column in degree_bounds
        )
        return cls(
            links,
            metrics["link_count"],
            *run_concurrently(links.sparkSession, *hot_key_jobs),
        )

    def from_wallets(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Join rows on ``wallet_id`` to each adjacent transaction and IP.

        Stage ``rows`` first if it may be small, so that Spark broadcasts it instead of shuffling the links.
        """
        links = self.links.select("wallet_id", "other_id", *attributes)
        return skew_join(links, rows, "wallet_id", hot_left=self.busy_wallets)

    def to_wallets(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Join rows on ``other_id`` to each adjacent wallet."""
        links = self.links.select("wallet_id", "other_id", *attributes)
        return skew_join(links, rows, "other_id", hot_left=self.busy_others)

    @cached_property
    def busy_vertices(self) -> HotKeys:
        return self.busy_wallets | self.busy_others

    def is_narrow(self, vertices: float) -> bool:
        """Return whether a frontier with this many vertices is small enough to benefit from shard pruning."""
        return (
            max(vertices, self.links.sparkSession.sparkContext.defaultParallelism)
            < self._neighbors.shards
        )

    def step(self, rows: DataFrame, prune_shards: bool = False) -> DataFrame:
        """Join rows on the ``id`` of a vertex of any type to each ``neighbor``. Only ``rows`` is shuffled.

        With ``prune_shards``, the rows are staged first so that only the shards containing their links are read.
        """
        if self.busy_vertices:
            rows = self.busy_vertices.repeated(rows, "id", "slice")
        rows, shard_ids = (
            stage_keys(rows, *self._step_keys) if prune_shards else (rows, None)
        )
        return (
            self._neighbors.rows(shard_ids)
            .join(rows.hint("shuffle_hash"), self._step_keys)
            .drop("slice")
        )

    def beside_links(self, rows: DataFrame) -> DataFrame:
        """Co-partition rows with the links by ``id``, so that an aggregation and a ``step`` share one shuffle.

        If any vertex is hot, the rows are returned unchanged so that they can be aggregated before the shuffle.
        """
        return (
            rows
            if self.busy_vertices
            else rows.repartition(self._neighbors.shards, "id")
        )

    @property
    def _step_keys(self) -> list[str]:
        return ["id", "slice"] if self.busy_vertices else ["id"]

    @cached_property
    def _neighbors(self) -> ShardedTable:
        """The links in both directions, sharded once, with hot vertices salted across shards."""
        bidirectional = self.links.selectExpr(
            "stack(2, wallet_id, other_id, other_id, wallet_id) AS (id, neighbor)"
        )
        if self.busy_vertices:
            bidirectional = self.busy_vertices.sliced(bidirectional, "id", "slice")
        return ShardedTable.staged(bidirectional, self._step_keys, 2 * self.link_count)


def shortest_paths(lookups: DataFrame, graph: Adjacency) -> DataFrame:
    """Find one shortest path from each lookup's ``wallet`` to its ``other_wallet``, or null if there is none.

    Each lookup runs a bidirectional BFS that advances from wallet to wallet in each iteration, and stops as soon
    as the two sides meet or one is exhausted. Expanding the smaller frontier lets the sides meet at an exchange
    or a public IP instead of fanning out from it. Only the outermost levels are written, because in an
    undirected graph earlier levels cannot be reached again. A visit only points back to where its iteration began,
    so its size does not grow with the distance, and parent pointers are only followed from a meeting point.
    """
    source = vertex_id("wallet", "wallet")
    target = vertex_id("wallet", "other_wallet")
    nontrivial_lookups = lookups.filter("wallet != other_wallet")
    endpoints = nontrivial_lookups.selectExpr(
        "lookup_id", f"stack(2, true, {source}, false, {target}) AS (forward, id)"
    )
    self_lookups = lookups.filter("wallet = other_wallet").selectExpr(
        "lookup_id", f"{source} AS id"
    )
    prune_shards = graph.is_narrow(2) and graph.is_narrow(2 * lookups.count())

    def find_paths() -> DataFrame:
        self_paths = (
            graph.step(self_lookups, prune_shards)
            .selectExpr("lookup_id", "array(id) AS out", "array(id) AS back")
            .distinct()
        )
        meeting_points, parent_pointers = _bidirectional_search(
            endpoints, graph, prune_shards
        )
        return _reconstruct_paths(meeting_points.union(self_paths), parent_pointers)

    paths = stage_outcome(lookups.sparkSession, find_paths)
    return lookups.join(paths, "lookup_id", "left").select(
        "lookup_id", "wallet", "other_wallet", "hops", "path"
    )


def _bidirectional_search(
    endpoints: DataFrame, graph: Adjacency, prune_shards: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the meeting points, and the parent pointers of the visits expanded in each iteration after the first."""
    flags = (f"true AS {name}" for name in ("on_frontier", "advances", "moves"))
    visits = endpoints.selectExpr(
        *_VISIT_KEYS,
        "0 AS hops",
        "CAST(array() AS array<string>) AS trail",
        "false AS held",
        *flags,
    )
    active_width = " + ".join(
        f"if({_should_expand_sql(side)}, {side}.width, 0)"
        for side in ("ahead", "behind")
    )
    meeting_points, parent_pointers = [], []
    while True:
        frontiers = stage(_expand_frontiers(visits, graph, prune_shards))
        states, metrics = stage_measured(
            _search_states(frontiers, graph),
            moving=f"sum(if(running, {active_width}, 0))",
        )
        meeting_points.append(
            states.filter("found IS NOT NULL").select(
                "lookup_id", "found.out", "found.back"
            )
        )
        if not metrics["moving"]:
            return union_all(meeting_points), parent_pointers
        visits = _active_visits(frontiers, states)
        prune_shards = graph.is_narrow(metrics["moving"])
        parent_pointers.append(visits.filter("moves").select(*_VISIT_KEYS, "trail"))


def _reconstruct_paths(
    meeting_points: DataFrame, parent_pointers: list[DataFrame]
) -> DataFrame:
    """Rebuild each path by following parent pointers from its meeting point to both endpoints, last iteration first."""
    half_paths = meeting_points.selectExpr(
        "lookup_id", "stack(2, true, out, false, back) AS (forward, path)"
    )
    for join_count, pointers in enumerate(reversed(parent_pointers), start=1):
        with_parents = half_paths.selectExpr("*", "path[0] AS id").join(
            pointers, list(_VISIT_KEYS), "left"
        )
        half_paths = with_parents.selectExpr(
            "lookup_id", "forward", "concat(coalesce(trail, array()), path) AS path"
        )
        if join_count % _POINTER_JOINS_PER_BATCH == 0:
            half_paths = stage(half_paths)
    prefix = "min(if(forward, path, NULL))"
    suffix = "min(if(forward, NULL, slice(reverse(path), 2, size(path))))"
    return (
        half_paths.groupBy("lookup_id")
        .agg(*exprs(f"concat({prefix}, {suffix}) AS path"))
        .selectExpr("*", "size(path) - 1 AS hops")
    )


def _first_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate to one row per lookup and vertex, keeping the nearest visit from the source and from the target.

    A visit's ``trail`` holds its parent frontier vertex and the intermediate transaction or IP, if any.
    """
    visit = "struct(hops, trail, on_frontier)"
    nearest = (
        f"min(if(forward, {visit}, NULL)) AS out",
        f"min(if(forward, NULL, {visit})) AS back",
    )
    return (
        visits.groupBy(*exprs(_SORT_KEY, "lookup_id", "id"))
        .agg(*exprs(*nearest))
        .drop("sort_key")
    )


def _search_states(frontiers: DataFrame, graph: Adjacency) -> DataFrame:
    """Return each lookup's best meeting point, if any, and the state of both sides of its search.

    A side is ``held`` if its last iteration stopped early at a hot IP.
    """
    candidate_path = "struct(out.hops + back.hops, array_append(out.trail, id) AS out, array_append(back.trail, id) AS back)"
    side_states = (
        f"""struct(sum(if({visit}.on_frontier, if(slices > 1, {_HOT_FRONTIER_WIDTH}D, 1), 0)) AS width,
                   count_if({visit}.on_frontier AND {visit}.hops % 2 = 1) > 0 AS held) AS {side}"""
        for visit, side in (("out", "ahead"), ("back", "behind"))
    )
    states = (
        graph.busy_vertices.marked(frontiers, "id", "slices")
        .groupBy("lookup_id")
        .agg(
            *exprs(
                f"min(if(out IS NULL OR back IS NULL, NULL, {candidate_path})) AS found",
                *side_states,
            )
        )
    )
    return states.selectExpr(
        "*", "found IS NULL AND ahead.width > 0 AND behind.width > 0 AS running"
    )


def _should_expand_sql(side: str) -> str:
    return f"{side}.width <= greatest(least(ahead.width, behind.width), {_NARROW_FRONTIER})"


def _active_visits(frontiers: DataFrame, states: DataFrame) -> DataFrame:
    """Flag which visits of running searches expand next. A ``held`` side only expands the IPs where it stopped."""
    visits = frontiers.selectExpr(
        "lookup_id", "id", "stack(2, true, out, false, back) AS (forward, visit)"
    )
    side = "if(forward, ahead, behind)"
    running = states.filter("running").select("lookup_id", "ahead", "behind")
    return skew_join(
        visits.filter("visit IS NOT NULL"), running, "lookup_id"
    ).selectExpr(
        *_VISIT_KEYS,
        "visit.*",
        f"{side}.held AS held",
        f"{_should_expand_sql(side)} AS advances",
        "advances AND visit.on_frontier AND (visit.hops % 2 = 1) = held AS moves",
    )


def _expand_frontiers(
    visits: DataFrame, graph: Adjacency, prune_shards: bool
) -> DataFrame:
    """Return the frontiers after expanding the selected sides to the next wallets, stopping early at hot IPs."""
    columns = *_VISIT_KEYS, "hops", "trail"

    def expand_one_hop(rows: DataFrame) -> DataFrame:
        return graph.step(rows.select(*columns), prune_shards).selectExpr(
            "lookup_id",
            "forward",
            "neighbor AS id",
            "hops + 1 AS hops",
            "array_append(trail, id) AS trail",
        )

    to_expand = visits.filter("moves").withColumn("trail", *exprs("slice(trail, 1, 0)"))
    visited_intermediates = visits.filter("hops % 2 = 1").select(*_VISIT_KEYS)
    reached = union_all(
        [expand_one_hop(to_expand.filter("NOT held")), visited_intermediates]
    )
    intermediates = (
        (reached if prune_shards else graph.beside_links(reached))
        .groupBy(*exprs(_SORT_KEY, *_VISIT_KEYS))
        .agg(
            *exprs(
                "min(hops) AS hops",
                "min(trail) AS trail",
                "count(hops) = count(*) AS is_new",
            )
        )
    )
    intermediates = graph.busy_others.marked(
        intermediates.filter("is_new"), "id", "slices"
    )
    second_hop_sources = (
        union_all([intermediates.filter("slices = 1"), to_expand.filter("held")])
        if graph.busy_others
        else intermediates
    )
    retained = visits.filter("on_frontier OR held OR NOT advances")
    frontiers = {
        "on_frontier AND NOT moves": retained,
        "slices > 1": intermediates,
        "true": expand_one_hop(second_hop_sources),
    }
    return _first_visits(
        union_all(
            rows.selectExpr(*columns, f"{predicate} AS on_frontier")
            for predicate, rows in frontiers.items()
        )
    )


def _ego_links(lookups: DataFrame, graph: Adjacency) -> list[DataFrame]:
    """Return the links traversed at the first, second and third hop from each lookup's wallet.

    Wallets are only adjacent to transactions and IPs, so every link in a neighborhood connects two consecutive
    BFS levels and is traversed during the expansion. The third hop also revisits the links of the second.
    """
    requested_radius = "radius" if "radius" in lookups.columns else "NULL"
    centers = lookups.selectExpr(
        "lookup_id",
        f"least(greatest(coalesce({requested_radius}, {DEFAULT_RADIUS}), 1), {MAX_RADIUS}) AS radius",
        f"{vertex_id('wallet', 'wallet')} AS wallet_id",
    )
    attributes = "relation", "multiplicity"
    first = stage(graph.from_wallets(centers, *attributes))
    frontier = (
        first.filter("radius >= 2")
        .drop(*attributes)
        .withColumnRenamed("wallet_id", "center")
    )
    second = stage(
        graph.to_wallets(frontier, *attributes)
        .filter("wallet_id != center")
        .drop("center")
    )
    third = graph.from_wallets(
        second.filter("radius >= 3").select(*centers.columns).distinct(), *attributes
    )
    return [first, second, third]


def _ego_vertices(first: DataFrame, second: DataFrame, third: DataFrame) -> DataFrame:
    levels = (
        (first, "wallet_id"),
        (first, "other_id"),
        (second, "wallet_id"),
        (third, "other_id"),
    )
    visited = union_all(
        links.selectExpr("lookup_id", f"{id_col} AS id", f"{hops} AS hops")
        for hops, (links, id_col) in enumerate(levels)
    )
    return visited.groupBy("lookup_id", "id").agg(
        *exprs(f"{vertex_type('id')} AS type", "min(hops) AS hops")
    )


def ego_vertices(lookups: DataFrame, graph: Adjacency) -> DataFrame:
    """Return the vertices within the requested radius of each lookup's wallet, with their distance."""
    return _ego_vertices(*_ego_links(lookups, graph))


def ego_subgraphs(lookups: DataFrame, graph: Adjacency) -> DataFrame:
    """Return the links of each lookup's ego network, with its node and edge counts."""
    first, second, third = map(stage, _ego_links(lookups, graph))
    ego_links = union_all([first, second.filter("radius = 2"), third]).select(
        "lookup_id", *graph.links.columns
    )
    node_counts = (
        _ego_vertices(first, second, third)
        .groupBy("lookup_id")
        .agg(*exprs("count(*) AS node_count"))
    )
    edge_counts = ego_links.groupBy("lookup_id").agg(
        *exprs("sum(multiplicity) AS edge_count")
    )
    return skew_join(
        ego_links, stage(node_counts.join(edge_counts, "lookup_id")), "lookup_id"
    )


def illicit_proximity(labels: DataFrame, graph: Adjacency) -> DataFrame:
    """Find the nearest *other* illicit wallet for every wallet, with its distance in hops.

    A multi-source BFS from all illicit wallets assigns each wallet to its nearest source. An illicit wallet is
    assigned to itself, but its path to any other must leave its Voronoi region, so its result is the shortest
    path across the region boundary (Mehlhorn, 1988).
    """
    wallets = stage(
        labels.selectExpr(
            "wallet", "wallet_label", f"{vertex_id('wallet', 'wallet')} AS wallet_id"
        )
    )
    voronoi_regions = _nearest_sources(
        wallets.filter(IS_ILLICIT).select("wallet_id"), graph
    )
    nearest = voronoi_regions.filter("hops > 0").unionByName(
        _nearest_other_sources(voronoi_regions, graph)
    )
    return wallets.join(nearest, "wallet_id", "left").selectExpr(
        "wallet",
        "wallet_label",
        "hops",
        f"{vertex_key('wallet', 'source')} AS nearest_illicit",
    )


def _nearest_per_key(rows: DataFrame, key: str) -> DataFrame:
    nearest = rows.groupBy(key).agg(*exprs("min(struct(hops, source)) AS best"))
    return nearest.select(key, "best.hops", "best.source")


def _nearest_sources(sources: DataFrame, graph: Adjacency) -> DataFrame:
    """Return every wallet reachable from ``sources``, with its nearest source and the distance to it."""

    def expand_one_hop(rows: DataFrame) -> DataFrame:
        return graph.step(rows).selectExpr(
            "neighbor AS id", "hops + 1 AS hops", "source"
        )

    levels = [sources.selectExpr("wallet_id AS id", "0 AS hops", "wallet_id AS source")]
    while True:
        reached = expand_one_hop(_nearest_per_key(expand_one_hop(levels[-1]), "id"))
        # In an undirected graph only the last two levels can be reached again.
        visited = union_all(levels[-2:]).selectExpr("id", "-1 AS hops", "source")
        level, size = stage_with_count(
            _nearest_per_key(reached.union(visited), "id").filter("hops > 0")
        )
        if not size:
            return stage(union_all(levels).withColumnRenamed("id", "wallet_id"))
        levels.append(level)


def _nearest_other_sources(voronoi_regions: DataFrame, graph: Adjacency) -> DataFrame:
    """Find the nearest other source for each source."""
    region_links = graph.from_wallets(voronoi_regions)
    nearest = _nearest_per_key(region_links, "other_id").selectExpr(
        "other_id", "hops AS owner_hops", "source AS owner"
    )
    boundary_links = skew_join(
        region_links,
        nearest,
        "other_id",
        hot_left=graph.busy_others,
        condition="source != owner",
    )
    source_pairs = boundary_links.selectExpr(
        "stack(2, source, owner, owner, source) AS (wallet_id, source)",
        "hops + 2 + owner_hops AS hops",
    )
    return _nearest_per_key(source_pairs, "wallet_id")

"""Iterative algorithms on a directed graph stored as distinct ``(src, dst)`` rows of node ids.

Each hop is one join and one aggregation, both tolerant of skew from high-degree nodes. Traversal depth is
unbounded, so the state is checkpointed to shared storage every few hops. This keeps query plans short and
limits recomputation after an executor failure. Each checkpoint is deleted once the next is written.
"""

from collections.abc import Mapping
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import any_of, is_true
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.scratch import materialize, materialize_step, release
from keyatlas.session import run_concurrently

_HOPS_PER_PLAN = 4
# Number of independent random node rankings used to separate strongly connected components.
_NUM_RANKINGS = 8


def _join_node_attributes(
    edges: DataFrame, nodes: DataFrame, end: str, how: str = "inner"
) -> DataFrame:
    """Join ``nodes`` (one row per ``node``) to the ``src`` or ``dst`` endpoint of each edge."""
    return join_lookup(
        edges,
        nodes.withColumnRenamed("node", end),
        [end],
        how,
        spread_by=["src", "dst"],
    )


def _expand_edges(
    edges: DataFrame, *pairs: tuple[Column | str, Column | str]
) -> DataFrame:
    """Expand each edge into the given endpoint pairs and deduplicate the result."""
    endpoints = [endpoint for pair in pairs for endpoint in pair]
    return edges.select(
        F.stack(F.lit(len(pairs)), *endpoints).alias("src", "dst")
    ).distinct()


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add self-loops to carry node state across hops, so the state is read once per hop and plans grow linearly."""
    return _expand_edges(edges, ("src", "dst"), ("src", "src"), ("dst", "dst"))


def _is_self_loop() -> Column:
    return F.col("src") == F.col("dst")


def _random_rank(node: Column | str, *seeds: int) -> Column:
    """Hash a 64-bit id to a pseudorandom rank. The hash is one-to-one on such ids, so a rank identifies its node."""
    return F.xxhash64(*map(F.lit, seeds), node)


def _propagate_min_labels(
    arcs: DataFrame, labels: DataFrame, sent: Mapping[str, Column]
) -> DataFrame:
    """Propagate minimum labels for ``_HOPS_PER_PLAN`` hops along ``arcs``, which must include self-loops.

    ``sent`` maps each label column to its message expression. ``moving`` flags the nodes whose labels
    decreased in the last hop.
    """
    decreased = any_of(
        ~F.min(msg).eqNullSafe(F.min(F.when(_is_self_loop(), msg)))
        for msg in sent.values()
    )
    min_labels = [F.min(msg).alias(name) for name, msg in sent.items()]
    for hop in range(1, _HOPS_PER_PLAN + 1):
        flags = [decreased.alias("moving")] if hop == _HOPS_PER_PLAN else []
        labels = (
            _join_node_attributes(arcs, labels, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(*min_labels, *flags)
        )
    return labels


def _propagate_until_converged(
    arcs: DataFrame, labels: DataFrame, sent: Mapping[str, Column]
) -> DataFrame:
    """Repeat ``_propagate_min_labels`` until no label decreases, resuming only from nodes flagged as ``moving``."""
    is_previous = F.isnull("moving")
    improved = any_of(
        ~F.min(name).eqNullSafe(F.min(F.when(is_previous, F.col(name))))
        for name in sent
    )

    def update_state(state: DataFrame) -> DataFrame:
        return (
            union_all(
                [
                    state.drop("moving"),
                    _propagate_min_labels(
                        arcs, state.filter("moving").drop("moving"), sent
                    ),
                ]
            )
            .groupBy("node")
            .agg(
                *(F.min(name).alias(name) for name in sent),
                (improved & F.max("moving")).alias("moving"),
            )
        )

    state = materialize_step(_propagate_min_labels, arcs, labels, sent)
    while not state.filter("moving").isEmpty():
        state = materialize_step(update_state, state, spent=[state])
    return state.drop("moving")


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` of each edge's endpoints as ``src_label`` and ``dst_label``."""
    for end in ("src", "dst"):
        edges = _join_node_attributes(
            edges, labels.select("node", F.col("label").alias(f"{end}_label")), end
        )
    return edges


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` and nearest ``start`` (lowest id on ties)."""
    start_nodes = materialize(start_nodes.select("node"))
    self_loops = start_nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )
    arcs = materialize(_with_self_loops(edges.unionByName(self_loops)))
    edge_cost = (~_is_self_loop()).cast("int")
    extended_path = F.struct(
        (F.col("path.hops") + edge_cost).alias("hops"),
        F.col("path.start").alias("start"),
    )
    paths = start_nodes.withColumn(
        "path", F.struct(F.lit(0).alias("hops"), F.col("node").alias("start"))
    )
    return _propagate_until_converged(arcs, paths, {"path": extended_path}).select(
        "node", "path.*"
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` for each ``node`` with an outgoing edge, or null if it reaches a cycle.

    Each iteration resolves and prunes the nodes whose paths all end within ``_HOPS_PER_PLAN`` hops.
    """

    def compute_capped_lengths(edges: DataFrame) -> DataFrame:
        lengths = edges.select(
            F.col("src").alias("node"), F.lit(1).alias("length")
        ).distinct()
        for _ in range(_HOPS_PER_PLAN):
            by_source = _join_node_attributes(edges, lengths, "dst", "left").groupBy(
                F.col("src").alias("node")
            )
            lengths = by_source.agg((1 + F.max(F.zeroifnull("length"))).alias("length"))
        return lengths

    edges = materialize(edges)
    results = []
    for pruned_hops in count(0, _HOPS_PER_PLAN):
        lengths = materialize_step(compute_capped_lengths, edges)
        is_final = F.col("length") <= _HOPS_PER_PLAN
        results.append(
            lengths.filter(is_final).withColumn("length", F.col("length") + pruned_hops)
        )
        # Finite lengths are contiguous, so if none equals the hop limit, all remaining nodes reach a cycle.
        if lengths.filter(F.col("length") == _HOPS_PER_PLAN).isEmpty():
            return union_all([*results, lengths.filter(~is_final).select("node")])
        remaining_nodes = lengths.filter(F.col("length") >= _HOPS_PER_PLAN)
        edges = materialize_step(
            _join_node_attributes, edges, remaining_nodes, "dst", "semi", spent=[edges]
        )


def _assign_component_ids(members: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with its ``component`` id (the lowest node id) and component ``size``."""
    components = members.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(members, components, ["label"], spread_by=["node"]).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected ``component`` (lowest node id) and its ``size`` for each ``node`` with an edge.

    Each iteration contracts the graph by merging nodes into the lowest-ranked node within a few hops.
    Random ranks shrink it by a constant factor per iteration, even for a path graph.
    """

    def to_undirected(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return _expand_edges(pairs, (a, b), (b, a), (a, a), (b, b))

    def contract(arcs: DataFrame, labels: DataFrame) -> DataFrame:
        labeled_edges = _with_endpoint_labels(
            arcs.filter(F.col("src") < F.col("dst")), labels
        )
        return to_undirected(
            labeled_edges.filter(F.col("src_label") != F.col("dst_label")),
            "src_label",
            "dst_label",
        )

    arcs = materialize(to_undirected(edges, "src", "dst"))
    merges = []
    while not merges or not arcs.isEmpty():
        ranked = arcs.filter(_is_self_loop()).select(
            F.col("src").alias("node"), _random_rank("src", len(merges)).alias("label")
        )
        merges.append(
            materialize_step(
                _propagate_min_labels, arcs, ranked, {"label": F.col("label")}
            ).drop("moving")
        )
        arcs = materialize_step(contract, arcs, merges[-1], spent=[arcs])

    # Identify each component by its final label and the contraction level that assigned it.
    members = merges[-1].select(
        "node", F.array(F.lit(len(merges)), "label").alias("name")
    )
    for level in range(len(merges) - 1, 0, -1):
        joined = join_lookup(
            merges[level - 1],
            members.toDF("label", "name"),
            ["label"],
            "left",
            spread_by=["node"],
        )
        members = joined.select(
            "node", F.coalesce("name", F.array(F.lit(level), "label")).alias("name")
        )
    return _assign_component_ids(members.toDF("node", "label"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component`` (lowest node id) and ``size``, omitting singletons.

    Under several random rankings, each node is labeled with its lowest-ranked upstream and downstream nodes.
    If the two match in any ranking, it belongs to that node's component. Members of a component share all
    labels, so edges with different endpoint labels lie on no cycle and are dropped. The process repeats on
    the unresolved subgraph.
    """

    def get_unresolved_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
        labeled_edges = _with_endpoint_labels(edges, labels.filter(~F.col("is_placed")))
        return labeled_edges.filter(F.col("src_label") == F.col("dst_label")).select(
            "src", "dst"
        )

    edges = materialize(edges.filter(~_is_self_loop()))
    results = []
    while not results or not edges.isEmpty():
        labels = materialize_step(_label_by_bidirectional_ranks, edges, len(results))
        results.append(labels.filter("is_placed").drop("is_placed"))
        edges = materialize_step(get_unresolved_edges, edges, labels, spent=[edges])
    release(edges)
    return _assign_component_ids(union_all(results)).filter(F.col("size") > 1)


def _label_by_bidirectional_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with its minimum upstream and downstream ranks. ``is_placed`` flags resolved nodes."""
    arcs = materialize(_with_self_loops(edges))
    ranked = arcs.select(_random_rank("src", seed), _random_rank("dst", seed))
    directions = [ranked.toDF("src", "dst"), ranked.toDF("dst", "src")]
    upstream, downstream = run_concurrently(
        arcs.sparkSession, [partial(_best_upstream_ranks, df) for df in directions]
    )
    ranks_match = any_of(
        F.col("before")[i] == F.col("after")[i] for i in range(_NUM_RANKINGS)
    )
    return (
        arcs.filter(_is_self_loop())
        .select(F.col("src").alias("node"), _random_rank("src", seed).alias("rank"))
        .join(upstream.toDF("rank", "before"), "rank")
        .join(downstream.toDF("rank", "after"), "rank")
        .select(
            "node",
            F.concat("before", "after").alias("label"),
            ranks_match.alias("is_placed"),
        )
    )


def _best_upstream_ranks(arcs: DataFrame) -> DataFrame:
    """For each ``node`` and ranking, return the minimum rank among the nodes that reach it.

    The ids in ``arcs`` double as the first ranking. Each iteration can therefore add a shortcut to every node
    from its lowest-ranked known ancestor, so a path or cycle of length n takes about log n iterations.
    """
    ranks = {
        f"best_{i}": _random_rank("node", i) if i else F.col("node")
        for i in range(_NUM_RANKINGS)
    }
    labels = (
        arcs.filter(_is_self_loop())
        .select(F.col("src").alias("node"))
        .withColumns(ranks)
    )
    messages = {name: F.col(name) for name in ranks}

    def with_shortcuts(arcs: DataFrame, labels: DataFrame) -> DataFrame:
        return arcs.unionByName(
            labels.select("best_0", "node").toDF("src", "dst")
        ).distinct()

    while True:
        labels = materialize_step(
            _propagate_min_labels, arcs, labels, messages, spent=[labels]
        )
        if labels.filter("moving").isEmpty():
            return labels.select("node", F.array(*ranks))
        arcs = materialize_step(with_shortcuts, arcs, labels, spent=[arcs])


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and unnormalized PageRank ``weight`` after ``iterations``."""
    edges = materialize(edges)
    shares = edges.groupBy(F.col("src").alias("node")).agg(
        (1 / F.count("*")).alias("share")
    )
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
    )
    arcs = materialize(
        _join_node_attributes(edges, shares, "src").unionByName(self_loops)
    )
    in_degree = F.count_if(F.col("share") > 0).alias("in_degree")
    weights = arcs.groupBy(F.col("dst").alias("node")).agg(
        in_degree, F.lit(1.0).alias("weight")
    )
    weight = (1 - damping) + damping * F.sum(F.col("weight") * F.col("share"))

    def propagate_weights(weights: DataFrame, hops: int) -> DataFrame:
        for _ in range(hops):
            incoming = _join_node_attributes(
                arcs, weights.select("node", "weight"), "src"
            ).groupBy(F.col("dst").alias("node"))
            weights = incoming.agg(in_degree, weight.alias("weight"))
        return weights

    for _ in range(iterations // _HOPS_PER_PLAN):
        weights = materialize_step(
            propagate_weights, weights, _HOPS_PER_PLAN, spent=[weights]
        )
    return propagate_weights(weights, iterations % _HOPS_PER_PLAN)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node (``end``) and distance (``hops``), or flag a cycle in ``loops``.

    Requires one edge per ``src``. Pointer jumping doubles the distance in each iteration, so a chain of a
    million nodes takes twenty. Distances are contiguous, so once an iteration resolves no path, all
    remaining paths reach a cycle.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        successors = paths.select(
            F.col("src").alias("node"), F.struct("dst", "hops", "ended").alias("ahead")
        )
        extended_paths = _join_node_attributes(
            paths.filter(~F.col("ended")), successors, "dst", "left"
        ).select(
            "src",
            F.coalesce("ahead.dst", "dst").alias("dst"),
            (F.col("hops") + F.zeroifnull("ahead.hops")).alias("hops"),
            (F.isnull("ahead") | is_true("ahead.ended")).alias("ended"),
        )
        return paths.filter("ended").unionByName(extended_paths)

    paths = materialize(
        edges.select(
            "src",
            "dst",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    n_unresolved = paths.count()
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        paths = materialize_step(jump_pointers, paths, spent=[paths])
        n_unresolved, prev_n_unresolved = (
            paths.filter(~F.col("ended")).count(),
            n_unresolved,
        )
    return paths.select(
        F.col("src").alias("node"),
        F.col("dst").alias("end"),
        "hops",
        (~F.col("ended")).alias("loops"),
    )

"""Detect near duplicates with an inverted-index join on MinHash signature coordinates.

1. Texts with the same shingle set are deduplicated to one representative, so exact duplicates add no further cost.
2. Each set is indexed by every coordinate-value pair of its signature and keeps the rarest as its prefix. Sets that
   reach the match threshold share a prefix posting. Most sets share none and are filtered out here.
3. The remaining posting lists are merged in tasks of bounded size, which count collisions, verify candidates on the
   full sets and return a spanning forest. Candidate pairs are never materialized as rows. Neighbouring sets form a
   block, and two blocks are compared in a task only if they share a posting list.
4. A hot posting list spans too many blocks to compare pairwise. Its most representative set is first replicated to
   each block, which connects a large near-duplicate cluster in linear work. Sets that remain unconnected and share
   enough shingles to possibly match are then compared with the rest, so no posting list is truncated.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import bounds_of
from keyatlas.llm.batches import sanitize_text, with_computed
from keyatlas.llm.minhash import SimilarityConfig, label_components, full_sets, sketch
from keyatlas.operators.frames import union_all
from keyatlas.operators.graph import connected_components
from keyatlas.operators.joins import join_sparse_lookup, join_lookup
from keyatlas.scratch import materialize

BLOCK_SETS = 1000
# Each set uses one slot of its block's capacity, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1000
_MAX_BLOCKS_PER_LIST = 16


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster ``documents`` (integer ``doc_id``, ``text``) that are near duplicates, directly or transitively.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its cluster),
    ``kept`` (true for the document with that id) and ``n_rows``. Words are split on ASCII whitespace, and A to Z
    are lower-cased. ``block_sets`` bounds task memory and does not affect the result.

    A text shorter than a shingle forms a single shingle. Null or wordless texts match nothing. Rows that share an id
    are treated as one document, which matches through any of its texts and takes the largest shingle count. Rows with
    a null id collapse into one unmatched row. Extra columns are ignored, and empty input returns no rows.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "n_shingles long, set_id long, checksum long, signature array<long>"
    sketches = materialize(
        with_computed(
            documents, F.col("text"), partial(sketch, similarity), schema
        ).drop("text")
    )
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    set_keys = ["set_id", "checksum", "n_shingles"]
    sets = materialize(
        valid_sketches.groupBy(set_keys).agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        )
    )

    representatives = sets.select(*set_keys, F.col("doc_id").alias("dst"))
    exact_matches = join_lookup(
        valid_sketches.select(*set_keys, F.col("doc_id").alias("src")),
        representatives,
        set_keys,
        spread_by=["src"],
    )
    edges = [
        exact_matches.filter("src != dst").select("src", "dst"),
        *_build_similarity_edges(documents, sets, similarity, block_sets),
    ]
    sizes = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    clustered = _with_component(sizes, union_all(edges), "component_id")
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_canonical, "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_near_duplicates`` cluster, with all its columns.

    If several rows share that id, the one with the longest text is kept. All rows with a null id are kept.
    """
    clusters = find_near_duplicates(documents, similarity).dropna(subset="doc_id")
    affected_ids = materialize(
        clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id", "kept")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unaffected_rows = join_sparse_lookup(
        rows, affected_ids.select("doc_id"), "doc_id", "anti"
    ).select("row.*")
    if (duplicate_ids := affected_ids.filter("kept").select("doc_id")).isEmpty():
        return unaffected_rows
    longest_row = F.max_by(
        "row", F.struct(F.length("row.text"), F.xxhash64(F.col("row").cast("string")))
    ).alias("row")
    return unaffected_rows.union(
        join_sparse_lookup(rows, duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )


def _with_component(df: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    components = connected_components(edges).select(
        F.col("node").alias("doc_id"), F.col("component").alias(name)
    )
    return df.join(components, "doc_id", "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )


def _build_similarity_edges(
    documents: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> list[DataFrame]:
    """Return ``(src, dst)`` edges between representatives that preserve the full similarity graph's components."""
    prefixed_sets = materialize(
        _prefixes(sets, similarity).join(
            sets.select("set_id", "doc_id", "n_shingles"), "set_id"
        )
    )
    texts = join_sparse_lookup(
        documents, prefixed_sets.select("doc_id"), "doc_id", "semi"
    )
    shingled = with_computed(
        texts,
        F.col("text"),
        partial(full_sets, similarity),
        "set_id long, shingles array<long>",
    )
    shingles = materialize(
        shingled.select("set_id", "shingles").dropDuplicates(["set_id"])
    )

    entries = _assign_blocks(
        _posting_entries(prefixed_sets.withColumn("label", F.col("doc_id"))), block_sets
    )
    spans = materialize(_posting_list_spans(entries))
    hot_postings = materialize(
        spans.groupBy("posting")
        .count()
        .filter(F.col("count") > _MAX_BLOCKS_PER_LIST)
        .drop("count")
    )
    if hot_postings.isEmpty():
        return [
            _merge_posting_lists(
                _block_comparisons(entries, spans), shingles, similarity
            )
        ]

    replicated_leaders = join_lookup(
        spans, hot_postings, ["posting"], "semi", spread_by=["block"]
    ).select("block", "leader.*")
    intra_block = union_all(
        [entries.select(replicated_leaders.columns), replicated_leaders]
    ).withColumn("other_block", F.col("block"))
    comparisons = _block_comparisons(
        entries,
        join_lookup(spans, hot_postings, ["posting"], "anti", spread_by=["block"]),
    )
    edges = _merge_posting_lists(
        union_all([comparisons, intra_block]), shingles, similarity
    )

    hot_entries = _posting_entries(_with_component(prefixed_sets, edges, "label"))
    hot_entries = materialize(
        join_lookup(
            hot_entries, hot_postings, ["posting"], "semi", spread_by=["set_id"]
        )
    )
    remaining = _assign_blocks(
        _within_reach(hot_entries, shingles, similarity), block_sets
    )
    return [
        edges,
        _merge_posting_lists(
            _block_comparisons(remaining, _posting_list_spans(remaining)),
            shingles,
            similarity,
        ),
    ]


def _prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's ``prefix`` postings that are shared with another set, rarest first. Omit sets with none."""
    postings = sets.select("set_id", F.explode("signature").alias("posting"))
    posting_counts = materialize(
        postings.groupBy("posting").count().filter(F.col("count") > 1)
    )
    shared_postings = join_lookup(
        postings, posting_counts, ["posting"], spread_by=["set_id"]
    )
    sorted_postings = shared_postings.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "posting"))).alias("shared")
    )
    prefix_length = F.size("shared") - similarity.min_collisions + 1
    return sorted_postings.filter(prefix_length > 0).select(
        "set_id", F.slice("shared.posting", 1, prefix_length).alias("prefix")
    )


def _posting_entries(prefixed_sets: DataFrame) -> DataFrame:
    """Explode prefixes to one row per set and posting. Sets with the same ``label`` are known to be connected."""
    return prefixed_sets.select(
        "set_id",
        "n_shingles",
        "label",
        F.posexplode("prefix").alias("position", "posting"),
        "prefix",
    )


def _assign_blocks(entries: DataFrame, block_sets: int) -> DataFrame:
    """Drop posting lists whose sets are all connected, then assign each list a ``leader`` and each set a ``block``.

    The leader is the set with the most postings more frequent than the list's own. A set's blocking key (``home``) is
    the lowest set id in any of its lists, which near duplicates usually share. Oversized groups are split into blocks,
    with sets not connected to a leader (``apart``) placed separately so that the others need few block comparisons.
    """
    leader_rank = F.struct(
        F.col("position") - F.size("prefix"), F.xxhash64("set_id", "posting")
    )
    posting_lists = entries.groupBy("posting").agg(
        F.min("set_id").alias("home"),
        F.min_by(F.struct("set_id", "label"), leader_rank).alias("leader"),
        (F.min("label") != F.max("label")).alias("is_open"),
    )
    unresolved_lists = materialize(posting_lists.filter("is_open").drop("is_open"))
    unresolved_entries = join_lookup(
        entries.drop("prefix", "position"),
        unresolved_lists,
        ["posting"],
        spread_by=["set_id"],
    )
    is_unconnected = F.col("label") != F.col("leader.label")
    keyed_sets = materialize(
        unresolved_entries.groupBy("set_id", "n_shingles", "label").agg(
            F.min("home").alias("home"),
            F.max(is_unconnected).alias("ever_apart"),
            F.collect_list(
                F.struct("posting", "leader", is_unconnected.alias("apart"))
            ).alias("lists"),
        )
    )

    load = (1 + F.col("n_shingles") / _SHINGLES_PER_PLACE) / block_sets
    key_loads = keyed_sets.groupBy("home").agg(
        F.sum(load).alias("load"),
        F.sum(F.when(F.col("ever_apart"), load).otherwise(0)).alias("apart_load"),
    )
    sets_with_load = join_lookup(
        keyed_sets,
        key_loads.filter(F.col("load") > 1),
        ["home"],
        "left",
        spread_by=["set_id"],
    )
    subgroup_load = F.when(F.col("ever_apart"), F.col("apart_load")).otherwise(
        F.col("load") - F.col("apart_load")
    )
    salt = F.when(
        F.isnotnull("load"),
        F.struct("ever_apart", F.pmod("set_id", F.floor(subgroup_load) + 1)),
    )
    return materialize(
        sets_with_load.select(
            "set_id",
            "label",
            F.xxhash64("home", salt).alias("block"),
            F.inline("lists"),
        )
    )


def _posting_list_spans(entries: DataFrame) -> DataFrame:
    """Return the blocks each posting list spans, flagging those where any of its sets is not connected to the leader."""
    return entries.groupBy("posting", "block", "leader").agg(
        F.max("apart").alias("any_apart")
    )


def _block_comparisons(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the blocks to compare each set with, skipping pairs where both are connected to their list's leader."""
    other_blocks = spans.select(
        "posting", F.col("block").alias("other_block"), "any_apart"
    )
    join_flags = F.when(
        F.col("any_apart"), F.array(F.lit(True), F.lit(False))
    ).otherwise(F.array(F.lit(True)))
    other_blocks = other_blocks.withColumn("apart", F.explode(join_flags))
    comparisons = join_lookup(
        entries.drop("leader"), other_blocks, ["posting", "apart"], spread_by=["set_id"]
    )
    return comparisons.select("set_id", "label", "block", "other_block")


def _within_reach(
    entries: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune entries that cannot match within their posting list, such as pages that share only boilerplate.

    A set's overlap is at most the number of shingles it shares with any other set, which bounds the size of a match.
    """
    candidate_sets = shingles.join(
        entries.select("set_id").distinct(), "set_id", "semi"
    )
    by_shingle = candidate_sets.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    ).filter("holders = 1")
    entries_with_counts = entries.join(
        unshared_shingles.groupBy("set_id").agg(F.count("*").alias("n_own")),
        "set_id",
        "left",
    )

    size = F.col("n_shingles")
    percent = similarity.min_percent
    max_overlap = size - F.zeroifnull("n_own")
    max_match_size = F.floor(max_overlap * (100 + percent) / percent) - size
    candidates = materialize(
        entries_with_counts.filter(100 * max_overlap >= percent * size).withColumn(
            "reach", max_match_size
        )
    )
    size_limits = candidates.groupBy("posting").agg(
        F.min(size).alias("min_size"), F.max("reach").alias("max_reach")
    )
    candidates_with_limits = join_lookup(
        candidates, size_limits, ["posting"], spread_by=["set_id"]
    )
    return materialize(
        candidates_with_limits.filter(
            "reach >= min_size AND n_shingles <= max_reach"
        ).select(entries.columns)
    )


def _merge_posting_lists(
    comparisons: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group sets by block pair and return edges from each label to the lowest label in its component."""

    def merge_block_pair(sets: pa.Table) -> pa.Table:
        shingle_lists = sets["shingles"].combine_chunks()
        labels = sets["label"].to_numpy()
        bounds = bounds_of(pc.list_value_length(shingle_lists).to_numpy())
        component_labels = label_components(
            shingle_lists.flatten().to_numpy().view("uint64"),
            bounds,
            labels,
            similarity,
        )
        return pa.table({"src": labels, "dst": component_labels}).filter(
            labels != component_labels
        )

    block_columns = ("block", "other_block")
    tasks = comparisons.select(
        "set_id",
        "label",
        F.xxhash64(F.least(*block_columns), F.greatest(*block_columns)).alias(
            "meeting"
        ),
    )
    task_inputs = tasks.distinct().join(shingles, "set_id").drop("set_id")
    return materialize(
        task_inputs.groupBy("meeting").applyInArrow(
            merge_block_pair, "src long, dst long"
        )
    )

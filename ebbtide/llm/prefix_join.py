"""Grouped prefix-filter join on shingle sets (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

With shingles sorted by ascending frequency, two similar sets must share at least one shingle in their prefixes.
Sets with the same size and prefix form a group. Candidate group pairs are pruned by size and position filters,
then expanded to member pairs and verified.

Each set is a row with a unique `node` ID, its `shingles`, the shingle count `size`, and a bitmap `sketch` in
which each shingle flips one bit. The Hamming distance between two sketches is a lower bound on the size of the
sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.rows import row
from ebbtide.llm.components import connected_components
from ebbtide.llm.runtime import store
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import skew_aware_join

# Anchors are resampled while the full join would take more than this many comparisons per posting.
# This is roughly the cost of another anchor round, which shuffles every posting several times.
CHEAP_PAIRS_PER_POSTING = 500
SKETCH_BITS = 1024
# Placeholder component ID for all sets until the first edges are found.
UNKNOWN = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `width`-word shingle sets is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of `size` must share with any matching set."""
        numerator, denominator = self._ratio()
        return F.call_function(
            "div", size * numerator + denominator - 1, F.lit(denominator)
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def similarity_self_join(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each matching pair of `sets` exactly once, with columns `node`, `other` and `jaccard`."""
    members = store(_build_prefixes(sets, config)).withColumn(
        "component", F.col("group")
    )
    self_pairs = members.select(
        _pair_side_key().alias("left"), _pair_side_key().alias("right")
    ).distinct()
    group_pairs = _find_candidate_group_pairs(
        _build_postings(members, config), config
    ).union(self_pairs)
    is_canonical_pair = (F.col("left") != F.col("right")) | (
        F.col("node") < F.col("other")
    )
    return _verify(
        _expand(group_pairs, members, config).filter(is_canonical_pair), sets, config
    )


def cluster_similar_sets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected `component` of each matched `node`, as defined by the `similarity_self_join` pairs.

    A large near-duplicate cluster has too many pairs to enumerate. Each group is therefore first compared with one
    anchor, which connects such a cluster in a linear number of comparisons. The join then only considers pairs
    that are still in different components.
    """
    prefixes = store(_build_prefixes(sets, config))
    members = prefixes.withColumn("component", F.lit(UNKNOWN))
    postings = _build_postings(members, config)
    edges, n_pairs = [], math.inf
    for attempt in count():
        anchor_pairs = members.join(
            _select_anchors(postings, config, attempt), ["group", "component"]
        )
        edges.append(_verify(anchor_pairs, sets, config))
        components = connected_components(union_by_name(edges).drop("jaccard"))
        members = prefixes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        postings = store(
            _filter_cross_component_postings(_build_postings(members, config))
        )
        prev_n_pairs, (n_pairs, n_postings) = n_pairs, _estimate_join_cost(postings)
        if (
            n_pairs <= CHEAP_PAIRS_PER_POSTING * n_postings
            or 2 * n_pairs > prev_n_pairs
        ):
            break
    if not n_pairs:
        return components
    new_edges = _verify(
        _expand(_find_candidate_group_pairs(postings, config), members, config),
        sets,
        config,
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges.drop("jaccard")))
    )


def _build_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each set's `prefix` and `group`, excluding shingles unique to that set and dropping empty prefixes.

    A prefix is an array of tokens: hashes whose top bits hold the log frequency, so that rare tokens sort first.
    """
    node_shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    frequency_bits = F.shiftleft(F.log2("count").cast("long"), 56)
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", frequency_bits.alias("rarity"))
    )
    token = F.col("rarity") + F.shiftrightunsigned("shingle", 8)
    node_tokens = (
        node_shingles.join(store(shared_shingles), "shingle")
        .groupBy("node")
        .agg(F.collect_list(token).alias("tokens"))
    )
    prefix_length = F.size("tokens") - config.least_overlap(F.col("size")) + 1
    prefix = F.slice(F.sort_array("tokens"), 1, prefix_length.cast("int"))
    candidates = node_tokens.join(sets.select("node", "size", "sketch"), "node").filter(
        prefix_length > 0
    )
    return (
        candidates.withColumn("prefix", prefix)
        .drop("tokens")
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _build_postings(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index: one row per group, known component and prefix `token`, with a representative `node`.

    `rest` is the number of shingles from that token onward, an upper bound on the overlap with any set that shares
    no earlier token. `is_early` is true if that overlap would meet the threshold for a set of the same size. The
    first token shared by two matching sets is always early in the smaller set, so two postings need not be
    compared if neither is early.
    """
    by_group = members.groupBy("group", "component", "size", "prefix")
    groups = by_group.agg(F.min("node").alias("node"), _sketch_if_single_row("sketch"))
    size = F.col("size")
    with_shared_count = groups.withColumn(
        "n_shared", F.size("prefix") + config.least_overlap(size) - 1
    )
    max_overlap = F.col("n_shared") - F.col("position")
    tokens = with_shared_count.select(
        "*", F.posexplode("prefix").alias("position", "token")
    )
    is_early = config.is_reached(max_overlap, size, size).alias("is_early")
    return tokens.select(
        "token",
        "group",
        "component",
        "size",
        "node",
        "sketch",
        max_overlap.alias("rest"),
        is_early,
    )


def _pair_side_key() -> Column:
    """Return the join key for one side of a group pair."""
    return F.struct("group", "component")


def _sketch_if_single_row(column: str) -> Column:
    """Aggregate to the sketch if there is exactly one row, and to null otherwise."""
    return F.when(F.count("*") == 1, F.first(column)).alias("sketch")


def _passes_sketch_filter(other: Column, config: SimilarityConfig) -> Column:
    """Check whether the sketches of the row and `other` are close enough for a match, or either is null."""
    sizes = F.col("size"), other["size"]
    hamming_distance = sum(
        F.bit_count(F.col("sketch")[i].bitwiseXOR(other["sketch"][i]))
        for i in range(SKETCH_BITS // 64)
    )
    return config.is_reached(
        (sum(sizes) - F.coalesce(hamming_distance, F.lit(0))) / 2, *sizes
    )


def _passes_size_and_position_filter(other: Column, config: SimilarityConfig) -> Column:
    """Check whether a posting and `other`, a posting of the same token, pass the size and position filter."""
    return config.is_reached(
        F.least("rest", other["rest"]), F.col("size"), other["size"]
    )


def _select_anchors(
    postings: DataFrame, config: SimilarityConfig, attempt: int
) -> DataFrame:
    """For each group, return the most frequent anchor node among its tokens as `other`.

    On the first attempt, a token's anchor is the set with the fewest rarer shingles, which is likely the original
    that the others were copied from. Later attempts sample anchors at random.
    """
    priority = F.col("rest") / F.col("size") if attempt == 0 else F.lit(0)
    tiebreaker = F.xxhash64("group", "component", F.lit(attempt))
    anchor = F.max(
        F.struct(priority, tiebreaker, "node", "component", "size", "rest")
    ).alias("anchor")
    with_anchors = skew_aware_join(
        postings,
        postings.filter("is_early").groupBy("token").agg(anchor),
        ["token"],
        "inner",
    )
    is_unconnected = (F.col("component") == UNKNOWN) | (
        F.col("component") != F.col("anchor.component")
    )
    candidates = with_anchors.filter(
        is_unconnected & _passes_size_and_position_filter(F.col("anchor"), config)
    )
    return candidates.groupBy("group", "component").agg(
        F.mode("anchor.node", deterministic=True).alias("other")
    )


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of tokens that have at least one early posting and occur in multiple components."""
    is_candidate_token = F.bool_or("is_early") & (
        F.min("component") < F.max("component")
    )
    tokens = (
        postings.groupBy("token")
        .agg(is_candidate_token.alias("is_contested"))
        .filter("is_contested")
    )
    return skew_aware_join(postings, tokens, ["token"], "left_semi")


def _estimate_join_cost(postings: DataFrame) -> tuple[float, float]:
    """Return the number of cross-component comparisons against early postings, and the total posting count."""
    counts = F.count_if("is_early").cast("double").alias("early"), F.count("*").alias(
        "every"
    )
    component_counts = postings.groupBy("token", "component").agg(*counts)
    n_early = F.col("early")
    n_total = F.col("every")
    n_comparisons = F.sum(n_early) * F.sum(n_total) - F.sum(n_early * n_total)
    token_costs = component_counts.groupBy("token").agg(
        n_comparisons.alias("pairs"), F.sum(n_total).alias("postings")
    )
    n_pairs, n_postings = token_costs.agg(F.sum("pairs"), F.sum("postings")).first()
    return n_pairs or 0, n_postings or 0


def _find_candidate_group_pairs(
    postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cross-component group pairs (`left`, `right`) that share a token and pass the filters.

    Each posting is first compared with best-case bounds for each other component of its token, and only then
    joined to that component's groups. This avoids generating pairs within a component.
    """

    def passes_filters(other: str) -> Column:
        return _passes_size_and_position_filter(
            F.col(other), config
        ) & _passes_sketch_filter(F.col(other), config)

    early_postings = postings.filter("is_early").select(
        "token", F.col("component").alias("rival"), F.struct("*").alias("other")
    )
    best_case = row(
        rest=F.max("other.rest"),
        size=F.min("other.size"),
        sketch=_sketch_if_single_row("other.sketch"),
    )
    with_bounds = skew_aware_join(
        postings,
        early_postings.groupBy("token", "rival").agg(best_case.alias("best_case")),
        ["token"],
        "inner",
    )
    # Two early postings would otherwise be paired twice, once in each direction.
    is_canonical_pair = F.when(
        F.col("is_early"), F.expr("component < rival")
    ).otherwise(F.expr("component != rival"))
    pairs = (
        with_bounds.filter(is_canonical_pair & passes_filters("best_case"))
        .join(early_postings, ["token", "rival"])
        .filter(passes_filters("other"))
    )
    pair_keys = _pair_side_key(), F.struct("other.group", "other.component")
    return pairs.select(
        F.least(*pair_keys).alias("left"), F.greatest(*pair_keys).alias("right")
    ).distinct()


def _expand(
    group_pairs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Expand group pairs into the member pairs (`node`, `other`) that pass the sketch filter."""
    member_columns = "node", "size", "sketch"
    with_left_members = group_pairs.join(
        members.select(_pair_side_key().alias("left"), *member_columns), "left"
    )
    pairs = with_left_members.join(
        members.select(
            _pair_side_key().alias("right"), F.struct(*member_columns).alias("other")
        ),
        "right",
    )
    return pairs.filter(_passes_sketch_filter(F.col("other"), config)).withColumn(
        "other", F.col("other.node")
    )


def _verify(pairs: DataFrame, sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the pairs (`node`, `other`) whose full sets meet the threshold, with their exact `jaccard`."""
    shingle_sets = sets.select("node", "size", "shingles")
    joined = (
        pairs.select("node", "other")
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("other", "other_size", "theirs"), "other")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    matches = joined.filter("node != other").filter(
        config.is_reached(overlap, F.col("size"), F.col("other_size"))
    )
    jaccard = overlap / (F.col("size") + F.col("other_size") - overlap)
    return store(
        matches.select("node", "other", jaccard.alias("jaccard")).hint("rebalance")
    )

"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two sets with overlap `o` share one of their first
`size - o + 1` shingles, two of their first `size - o + 2`, and so on. A longer prefix adds index
entries but yields fewer false-positive candidates, so each document uses the number of required
matches with the lowest estimated cost. Candidates are then verified on their full shingle sets.

Identical sets are deduplicated into one node up front. Shingles are compared by 64-bit hash.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.columns import text_or_empty, unique_column_name
from cohortloom.llm.frames import (
    Materializer,
    document_key,
    freed_shuffles,
    join_lookup,
    with_join_hint,
    scratch_tables,
    filter_by_document_keys,
)
from cohortloom.llm.shingles import (
    PARITY_WORDS,
    count_shingles,
    choose_count_table_bits,
    compute_signatures,
    compute_full_shingle_sets,
)
from cohortloom.operators.components import EDGES_IN_MEMORY, connected_components
from cohortloom.operators.skew import HOT_ROWS, MOST_HOT_KEYS, salted_join
from cohortloom.sources.workspace import materialize

# Cost of verifying one shingle of a candidate, relative to reading one posting list entry.
VERIFY_COST = 0.1

# Long posting lists are salted into buckets of about this many entries, which are joined separately.
ENTRIES_PER_SALT = 256

# Posting lists are summarised by set size band, with this many bands per doubling in size.
BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Similarity:
    """Documents match if their `width`-word shingle sets have Jaccard similarity >= `threshold`.

    The other settings only affect performance. `most_matches` caps the number of shared prefix
    shingles a document can require. Shingle frequencies are counted in a table of `2 ** count_bits`
    cells, sized to the corpus by default. `hub_passes` is the number of passes that cluster near
    duplicates around hub nodes before the remaining pairs are compared.
    """

    width: int = 5
    threshold: float = 0.8
    most_matches: int = 4
    count_bits: int | None = None
    hub_passes: int = 2

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be in (0, 1].")
        if min(self.width, self.most_matches, self.hub_passes) < 1:
            raise ValueError("width, most_matches and hub_passes must be at least 1.")


def near_duplicate_groups(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, set_id and key for each row of `docs` (doc_id, text).

    `component_id` is the minimum doc_id in the connected component, and `set_id` the minimum doc_id
    with an identical shingle set. The result is exact, but pairs already known to be connected skip
    verification, so a large cluster of near duplicates costs about one verification per member.

    Null or blank text has an empty set and matches nothing. Rows with duplicate ids are each grouped
    by their own text. Rows with null ids match as usual, but a group's id is null only if all its
    ids are null. Other columns are ignored, and empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as store, freed_shuffles(docs.sparkSession):
        index = PrefixIndex(docs, config, store)
        components = _find_connected_components(index, config.hub_passes, store)
        grouped = store(_with_groups(index.nodes.drop("key"), components))
        component_ids = grouped.groupBy("group").agg(
            F.min("set_id").alias("component_id")
        )
        labeled_sets = salted_join(grouped, component_ids, "group").select(
            "fingerprint", "component_id", "set_id"
        )
        rows = index.rows.select("key", "key.doc_id", "size", "fingerprint")
        id_cols = (
            F.coalesce(name, "doc_id").alias(name)
            for name in ("component_id", "set_id")
        )
        joined = salted_join(rows, labeled_sets, "fingerprint", "left")
        return materialize(
            joined.select("doc_id", F.col("size").alias("n_shingles"), *id_cols, "key")
        )


def similar_pairs(docs: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Return each similar pair of distinct sets once: set_id, other_set_id (the larger) and jaccard.

    See `near_duplicate_groups` for the document-to-set mapping and edge case handling. Prefer it
    for deduplication, since the number of pairs is quadratic in the size of a cluster.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = PrefixIndex(docs, config, store)
        entries = index.with_parities(index.entries)
        pair_filter = (F.col("node") > F.col("probe.node")) & index.parities_agree()
        edges = index.verify(
            index.candidates(entries, entries, pair_filter, F.col("parts"))
        )
        for endpoint in ("node", "other"):
            set_ids = index.nodes.select("node", "set_id").toDF(
                endpoint, f"{endpoint}_id"
            )
            edges = salted_join(edges, set_ids, endpoint)
        sorted_ids = F.sort_array(F.array("node_id", "other_id"))
        return materialize(edges.select(sorted_ids[0], sorted_ids[1], "jaccard")).toDF(
            "set_id", "other_set_id", "jaccard"
        )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each of `near_duplicate_groups`.

    Exact duplicate rows are kept once. If that id has several distinct texts in the group, all are
    kept. The texts are joined only against the duplicate keys, which are usually far fewer than
    the keys to keep.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    key_counts = (
        near_duplicate_groups(docs, config).groupBy("key", is_representative).count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_docs = filter_by_document_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("leads")
    if repeated_keys.isEmpty():
        return unique_docs
    key_name = unique_column_name(docs, "key")
    repeated_docs = filter_by_document_keys(docs, repeated_keys).withColumn(
        key_name, document_key()
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_name]).drop(key_name))


class PrefixIndex:
    """Inverted index of prefix shingles, plus the full shingle sets needed to verify candidates.

    `rows` holds each document's signature and `nodes` each distinct set. `entries` has one row per
    prefix shingle (`token`) that a node shares with another node, along with the number of salt
    buckets (`parts`) in that token's posting list.
    """

    def __init__(self, docs: DataFrame, config: Similarity, store: Materializer):
        self._store = store
        self._most_matches = config.most_matches
        self._threshold = threshold = Fraction(config.threshold).limit_denominator(
            10**6
        )
        slack = threshold.denominator - threshold.numerator
        denominator = threshold.denominator
        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))

        def max_prefix_length(size: int) -> int:
            return size * slack // denominator + config.most_matches

        count_bits = config.count_bits or choose_count_table_bits(texts)
        shingle_counts = count_shingles(texts, config.width, count_bits)
        signatures = compute_signatures(
            texts, config.width, shingle_counts, max_prefix_length
        )
        self.rows = store(
            signatures.withColumn("node", F.monotonically_increasing_id())
        )
        by_fingerprint = self.rows.filter(F.col("size") > 0).groupBy("fingerprint")
        distinct_sets = by_fingerprint.agg(
            F.min(F.struct("node", "key")).alias("one"),
            F.min("key.doc_id").alias("set_id"),
        )
        self.nodes = store(distinct_sets.select("fingerprint", "one.*", "set_id"))

        prefixes = self.rows.join(
            with_join_hint(self.nodes.select("node")), "node", "left_semi"
        )
        postings = prefixes.select(
            "node", "size", F.posexplode("prefix").alias("position", "token")
        )
        token_counts = store(
            postings.groupBy("token").count().filter(F.col("count") > 1)
        )
        hot_tokens = token_counts.filter(F.col("count") >= HOT_ROWS).orderBy(
            F.desc("count"), "token"
        )
        hot_counts = dict(hot_tokens.limit(MOST_HOT_KEYS).collect())
        indexed = salted_join(
            postings, token_counts.hint("shuffle_hash"), "token", hot=hot_counts
        )
        self.entries = store(self._adapt(indexed))

        indexed_nodes = store(
            self.nodes.join(self.entries.select("node").distinct(), "node", "left_semi")
        )
        doc_key, indexed = F.col("key"), F.col("listed")
        lookup = indexed_nodes.select(doc_key.alias("listed"), "node")
        node_texts = join_lookup(
            texts, lookup, doc_key == indexed, (doc_key.doc_id, indexed.doc_id)
        )
        node_texts = node_texts.select("node", "text")
        self._sets = store(
            compute_full_shingle_sets(node_texts.dropDuplicates(["node"]), config.width)
        )

    def with_parities(self, entries: DataFrame) -> DataFrame:
        """Add the `parity` bitmap of each entry's shingle set."""
        return entries.join(self._sets.select("node", "parity"), "node")

    def parities_agree(self) -> Column:
        """Check whether the parity bitmaps of an entry and its `probe` allow a match."""
        entry_parity = F.col("parity")
        probe_parity = F.col("probe.parity")
        total_size = F.col("size") + F.col("probe.size")
        hamming_distance = sum(
            F.bit_count(entry_parity[i].bitwiseXOR(probe_parity[i]))
            for i in range(PARITY_WORDS)
        )
        return hamming_distance <= total_size - 2 * self._least_overlap(total_size)

    def in_prefix(
        self, position: Column, size: Column, other_size: Column, matches: Column
    ) -> Column:
        """Check whether a shingle can be among the first `matches` shared with a set of `other_size`."""
        return position < size - self._least_overlap(size + other_size) + matches

    def reach(self) -> Column:
        """Return the maximum size of a matching set whose first shared shingle is this entry's."""
        factor = (1 + self._threshold) / self._threshold
        scaled = (F.col("size") - F.col("position")) * factor.numerator
        return F.call_function("div", scaled, F.lit(factor.denominator)) - F.col("size")

    def candidates(
        self,
        entries: DataFrame,
        probes: DataFrame,
        pair_filter: Column,
        num_probe_salts: Column | None = None,
    ) -> DataFrame:
        """Return the entry-probe pairs (node, other) that share enough prefix shingles.

        Pass `num_probe_salts` to also salt the probe side when a posting list can have many probes.
        """
        probe, size = F.col("probe"), F.col("size")
        join_keys = ["token", "part"]
        probes = probes.withColumn("probe", F.struct("*"))
        if num_probe_salts is not None:
            entries = entries.withColumn("probe_part", _explode_salts(num_probe_salts))
            probes = probes.withColumn("probe_part", _assign_salt(num_probe_salts))
            join_keys.append("probe_part")
        entries, probes = _salt_join_sides(entries, probes)
        required_matches = F.least("matches", probe.matches).alias("needed")
        joined = entries.join(probes.select(*join_keys, "probe"), join_keys).filter(
            pair_filter
            & (
                F.least(size, probe.size)
                >= _ceil_multiply(F.greatest(size, probe.size), self._threshold)
            )
            & self.in_prefix(F.col("position"), size, probe.size, required_matches)
            & self.in_prefix(probe.position, probe.size, size, required_matches)
        )
        # Normalise the pair order, since the probe side can differ between posting lists.
        low = F.least("node", probe.node)
        high = F.greatest("node", probe.node)
        pair_counts = joined.groupBy(
            low.alias("low"), high.alias("high"), required_matches
        ).agg(F.count("*").alias("shared"), F.max(probe.node).alias("other"))
        entry_node = F.coalesce(F.nullif("low", "other"), "high").alias("node")
        return self._store(
            pair_counts.filter("shared >= needed").select(entry_node, "other")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` whose full shingle sets meet the threshold, with their `jaccard`."""
        endpoints = pairs.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        shingle_sets = self._sets.drop("parity").join(
            with_join_hint(materialize(endpoints)), "node", "left_semi"
        )
        with_other_set = salted_join(
            pairs, shingle_sets.toDF("other", "other_shingles"), "other"
        )
        with_both_sets = with_other_set.join(shingle_sets, "node")
        total_size = (
            (F.size("shingles") + F.size("other_shingles")).cast("long").alias("sizes")
        )
        overlap = F.size(F.array_intersect("shingles", "other_shingles")).alias(
            "common"
        )
        pair_stats = self._store(
            with_both_sets.select("node", "other", total_size, overlap)
        )
        overlap = F.col("common")
        union_size = F.col("sizes") - F.col("common")
        verified = pair_stats.filter(
            overlap >= _ceil_multiply(union_size, self._threshold)
        )
        return verified.select("node", "other", (overlap / union_size).alias("jaccard"))

    def _least_overlap(self, total_size: Column) -> Column:
        return _ceil_multiply(total_size, self._threshold / (1 + self._threshold))

    def _adapt(self, entries: DataFrame) -> DataFrame:
        """Choose the lowest-cost number of `matches` for each node and truncate its prefix to fit.

        Each candidate accounts for `matches` of the entries read, which bounds the candidate count.
        A node that shares fewer shingles than it requires cannot match and is dropped from the index.
        """
        size = F.col("size")
        match_options = range(1, self._most_matches + 1)
        min_overlap = _ceil_multiply(size, self._threshold)
        entries = self._store(
            entries.withColumn("beyond", F.col("position") - (size - min_overlap))
        )

        def build_prefix_stats(matches: int) -> Column:
            within_prefix = F.col("beyond") < matches
            reads = F.sum(F.when(within_prefix, F.col("count") - 1).otherwise(0)).alias(
                "reads"
            )
            num_lists = F.count_if(within_prefix).alias("lists")
            return F.struct(F.lit(matches).alias("matches"), num_lists, reads)

        hub_score = (
            (F.sum("count") / (size - min_overlap + self._most_matches))
            .cast("float")
            .alias("pull")
        )
        prefix_stats = F.array(*map(build_prefix_stats, match_options)).alias("each")
        node_stats = entries.groupBy("node", size).agg(hub_score, prefix_stats)
        matches, reads = F.col("matches"), F.col("reads")
        max_candidates = F.when(F.col("lists") >= matches, reads / matches).otherwise(0)
        cost = reads + VERIFY_COST * size * max_candidates
        feasible_plans = node_stats.select(
            "node", size, "pull", F.inline("each")
        ).filter(matches <= min_overlap)
        cheapest_plan = F.min(
            F.struct(cost, matches, max_candidates.alias("candidates"))
        ).alias("plan")
        plans = (
            feasible_plans.groupBy("node", size, "pull")
            .agg(cheapest_plan)
            .filter("plan.candidates > 0")
        )
        truncated = entries.join(plans, ["node", "size"]).filter(
            F.col("beyond") < F.col("plan.matches")
        )
        num_salts = F.ceil(F.col("count") / ENTRIES_PER_SALT).alias("parts")
        return truncated.select(
            "token", num_salts, "node", "size", "position", "plan.matches", "pull"
        )


def _find_connected_components(
    index: PrefixIndex, hub_passes: int, store: Materializer
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge.

    Within a posting list, only pairs from different groups need checking, and each such pair has a
    node outside the list's largest group. The hub passes probe each list with a single hub: the
    outside node with the most widely shared prefix, which tends to be the original document. The
    final pass probes with all outside nodes, after which every pair has been pruned, verified or
    connected transitively.
    """
    edges = index.nodes.select("node", F.col("node").alias("other")).limit(0)
    components = edges.toDF("node", "component")
    group, is_outside, probe = F.col("group"), F.col("outside"), F.col("probe")

    def verify_and_merge(pairs: DataFrame) -> None:
        nonlocal edges, components
        new_edges = index.verify(pairs).select("node", "other")
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            num_partitions = edges.count() // EDGES_IN_MEMORY + 1
            components = store(connected_components(edges.coalesce(num_partitions)))

    entries = index.entries.withColumns(
        {"group": F.col("node"), "outside": F.lit(True)}
    )
    for _ in range(hub_passes):
        best_hub = F.max(
            F.struct("pull", "node", "group", "size", "position", "matches")
        ).alias("hub")
        hubs = entries.filter(is_outside).groupBy("token", "parts").agg(best_hub)
        hubs = hubs.select("token", "parts", "hub.*")
        verify_and_merge(index.candidates(entries, hubs, group != probe.group))
        grouped = store(
            _with_groups(entries.select(*index.entries.columns), components)
        )
        remaining = store(
            grouped.join(_find_candidate_nodes(index, grouped), "node", "left_semi")
        )
        entries = store(_find_candidate_entries(index, remaining))
        if entries.isEmpty():
            return components

    entries = index.with_parities(entries)
    pair_filter = (~is_outside | (group > probe.group)) & index.parities_agree()
    num_probe_salts = F.ceil(F.col("outsiders") / ENTRIES_PER_SALT)
    verify_and_merge(
        index.candidates(
            entries, entries.filter(is_outside), pair_filter, num_probe_salts
        )
    )
    return components


def _find_candidate_nodes(index: PrefixIndex, entries: DataFrame) -> DataFrame:
    """Return the nodes with an entry that could be the first shared shingle of a cross-group match.

    Entries are joined to summaries of their posting list rather than to each other. Each size band
    has one summary per large group and one for all small groups. Ruling out two clusters that fall
    just below the threshold therefore scales with their members rather than their pairs.
    """
    size = F.col("size")
    band = F.floor(BANDS_PER_DOUBLING * F.log2("size")).alias("band")
    group_stats = entries.groupBy("token", "parts", band, "group").agg(
        F.count("*").alias("members"),
        F.min(size).alias("size"),
        F.max(index.reach()).alias("reach"),
    )
    large_group = F.when(F.col("members") >= ENTRIES_PER_SALT, F.col("group")).alias(
        "large"
    )
    summary = F.struct(
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
        F.min(size).alias("size"),
        F.max("reach").alias("reach"),
    )
    summaries = group_stats.groupBy("token", "parts", "band", large_group).agg(
        summary.alias("others")
    )
    entries, summaries = _salt_join_sides(entries, summaries)
    summaries = summaries.select("token", "part", "others").toDF(
        "listed", "listed_part", "others"
    )
    others = F.col("others")
    join_condition = (
        (F.col("token") == F.col("listed"))
        & (F.col("part") == F.col("listed_part"))
        & ~F.col("group").eqNullSafe(others.only_group)
        & (others.size <= index.reach())
        & (size <= others.reach)
    )
    return (
        entries.join(summaries, join_condition, "left_semi").select("node").distinct()
    )


def _find_candidate_entries(index: PrefixIndex, entries: DataFrame) -> DataFrame:
    """Return the entries that could still connect two groups.

    `outside` flags entries outside their posting list's largest group, and `outsiders` counts them.
    """
    group_stats = entries.groupBy("token", "parts", "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("pull").alias("pull"),
    )
    token_stats = group_stats.groupBy("token", "parts").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("size").alias("least_size"),
        F.max(F.struct("members", "pull", "group")).group.alias("main"),
    )
    entries, token_stats = _salt_join_sides(
        entries, token_stats.filter(F.col("outsiders") > 0)
    )
    within_prefix = index.in_prefix(
        *map(F.col, ("position", "size", "least_size", "matches"))
    )
    joined = entries.join(token_stats.drop("parts"), ["token", "part"]).filter(
        within_prefix
    )
    flagged = joined.withColumn("outside", F.col("group") != F.col("main"))
    return flagged.drop("part", "least_size", "main")


def _salt_join_sides(
    entries: DataFrame, token_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each entry one salt (`part`) and replicate `token_rows` across all salts."""
    salt = _assign_salt(F.col("parts"))
    all_salts = _explode_salts(F.col("parts"))
    return entries.withColumn("part", salt), token_rows.withColumn("part", all_salts)


def _assign_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    """Compute `ceil(count * factor)` using integer arithmetic."""
    scaled = count * factor.numerator + factor.denominator - 1
    return F.call_function("div", scaled, F.lit(factor.denominator))

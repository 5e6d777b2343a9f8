"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

No step enumerates the pairs within a group of duplicates, and no links are lost:

1. Collapse documents with identical shingle sets into one *set* with a duplicate count.
2. Prefilter on each set's lowest hashes to prune most sets that have no match.
3. Sort the remaining sets' shingles by ascending frequency and drop those unique to one set.
   Sets that are then equivalent have the same matches, so one represents the whole *class*.
4. Pack classes with the same min-hash, which are likely to be highly similar, into *blocks* of
   bounded size. A very large group of near duplicates is split across many blocks.
5. Join each block with itself and with the blocks that share a prefix shingle, using
   :mod:`wardlens.llm.skip_join`. Each such *tile* returns link counts and a spanning forest.
6. Merge the forests into connected components.

Deduplication needs the components but not the link counts, so the classes of a very large group are
first compared with a few *hubs*. Classes connected through hubs form a *hub cluster* (the
``circle`` column) and are joined with all other classes but not with each other. This makes the
cost linear rather than quadratic in the group size.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.components import find_component_roots
from wardlens.llm.rows import (
    attach,
    pack_keyed_rows,
    select_keyed_texts,
    materialize_and_release,
)
from wardlens.llm.skip_join import OrderedSet, ceil_fraction, find_similar_sets
from wardlens.llm.words import iter_text_chunks, to_long_list_array, split_words
from wardlens.operators.joins import join_dimension
from wardlens.operators.sizing import repartition_small_input
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize

# Fraction of a set that the prefilter examines beyond the shortest safe prefix. Larger values prune
# more sets that only share boilerplate. Does not affect results.
PREFILTER_MARGIN = Fraction(1, 20)

# Approximate upper limits on the number of classes and shingles per block.
BLOCK_CLASSES = 256
SHINGLES_PER_BLOCK = 2**17

# Shingles in more set prefixes than this are hot and get assigned hubs. Does not affect results.
CROWD_SETS = 2_048

_NO_HUB_CLUSTER = 0


def link_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is the distinct
    shingles of its full text; a text shorter than ``shingle_words`` is a single shingle. Two rows
    are linked when their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` is the
    number of other rows linked directly.

    Null texts and texts without words have no shingles or links. Duplicate rows are treated like
    any other duplicate text. Rows with a null ``doc_id`` are linked as usual but never supply the
    component id. Empty input gives an empty result.
    """
    compute_components = partial(
        _compute_components, docs, shingle_words, threshold, all_links=True
    )
    return materialize_and_release(docs.sparkSession, compute_components).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each component of :func:`link_documents`.

    All columns are preserved. Rows without words have no links, so they are always kept.
    """

    def find_duplicate_keys() -> DataFrame:
        linked = _compute_components(
            docs, shingle_words, threshold, all_links=False
        ).filter(F.col("n_links") > 0)
        return linked.groupBy("key", "leads").count().filter("count > 1 OR NOT leads")

    duplicate_keys = materialize_and_release(docs.sparkSession, find_duplicate_keys)
    keyed_rows = pack_keyed_rows(docs)
    deduplicated = attach(keyed_rows, duplicate_keys, "left_anti")
    duplicated_representatives = duplicate_keys.filter("leads").select("key")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            attach(keyed_rows, duplicated_representatives).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, in ascending order."""
    for chunk in iter_text_chunks(texts):
        words = split_words(chunk)
        shingles = words.pattern_hashes(range(shingle_words))
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_words:
                sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                text_hash = xxhash.xxh3_64_intdigest(words.hashes[start:end].tobytes())
                yield np.array([text_hash] if end > start else [], np.uint64)


def _compute_components(
    docs: DataFrame, shingle_words: int, similarity: float, all_links: bool
) -> DataFrame:
    """Compute the :func:`link_documents` output plus ``key`` and a representative flag, ``leads``.

    If ``all_links`` is false, components are unchanged but ``n_links`` only shows if links exist.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    threshold = Fraction(similarity).limit_denominator(10**6)

    sketches = materialize(
        _build_sketches(repartition_small_input(texts), shingle_words, threshold)
    )
    sets = materialize(_prefilter_candidates(sketches, threshold))
    ordered = materialize_and_release(
        spark,
        partial(_order_shingles_by_frequency, texts, sets, shingle_words, threshold),
    )
    class_links = materialize_and_release(
        spark, partial(_join_classes, ordered, threshold, all_links)
    )
    results = materialize(_expand_class_results(sets, ordered, class_links, threshold))

    representative = F.coalesce("leader", _representative_sort_key())
    return join_dimension(
        sketches.drop("lowest"), results, "digest", spread_by="key", how="left"
    ).select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative["key"] == F.col("key")).alias("leads"),
    )


def _representative_sort_key() -> Column:
    """Return the sort key that picks a component's representative: smallest id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")


def _ceil_fraction(amount: Column, fraction: Fraction) -> Column:
    dividend = amount * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", dividend, F.lit(fraction.denominator))


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    """Return the minimum intersection size that links two sets of combined size ``total_size``."""
    return _ceil_fraction(total_size, threshold / (1 + threshold))


def _prefix_shingles(threshold: Fraction) -> Column:
    """Return the prefix of rarest ``shared`` shingles. Prefixes of similar sets always overlap."""
    length = F.size("shared") - _ceil_fraction(F.col("size"), threshold) + 1
    return F.slice("shared", 1, length.cast("int"))


def _build_sketches(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Summarize each row's shingle set as its ``digest``, ``size`` and ``lowest`` hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, lowest_hashes = [], [], []
            for shingles in shingle_sets(batch["text"], shingle_words):
                size = len(shingles)
                length = (
                    size
                    - ceil_fraction(size, threshold)
                    + ceil_fraction(size, PREFILTER_MARGIN)
                )
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sizes.append(size)
                lowest_hashes.append(shingles[:length].copy())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": pa.array(sizes, pa.int64()),
                    "lowest": to_long_list_array(lowest_hashes),
                }
            )

    schema = "key binary, doc_id long, digest binary, size long, lowest array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _prefilter_candidates(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that have multiple ``copies`` or could match another set (``may_link``).

    If two sets are similar, their k lowest common hashes lie within the first size - overlap + k
    of each. A set that shares fewer than k of its lowest hashes with others therefore has no match.
    """
    sketches = sketches.filter(F.col("size") > 0).withColumn(
        "set_id", F.xxhash64("digest")
    )
    unshared_counts = (
        sketches.select("set_id", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_holder"))
        .filter(F.col("set_id") == F.col("last_holder"))
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    sets = sketches.groupBy(
        "digest", "set_id", "size", F.size("lowest").alias("examined")
    ).agg(
        F.count("*").alias("copies"), F.min(_representative_sort_key()).alias("leader")
    )
    min_match_size = _ceil_fraction(F.col("size"), threshold)
    n_shared = F.col("examined") - F.coalesce("unshared", F.lit(0))
    may_link = n_shared >= _ceil_fraction(min_match_size, PREFILTER_MARGIN)
    return (
        sets.join(unshared_counts, "set_id", "left")
        .select(
            "digest", "set_id", "size", "copies", "leader", may_link.alias("may_link")
        )
        .filter(F.col("may_link") | (F.col("copies") > 1))
    )


def _order_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the candidate sets with their ``class_id`` and ``shared`` shingles, rarest first."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = to_long_list_array(
                list(shingle_sets(batch["text"], shingle_words))
            )
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    sets = sets.filter("may_link")
    representatives = attach(texts, sets.select("leader.key", "set_id")).dropDuplicates(
        ["key"]
    )
    schema = "set_id long, shingles array<long>"
    shingled = materialize(
        representatives.select("set_id", "text").mapInArrow(shingle_batches, schema)
    )
    postings = shingled.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    shared_shingles = materialize(frequencies.filter(F.col("holders") > 1))
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    return (
        join_dimension(postings, shared_shingles, "shingle", spread_by="set_id")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(by_frequency["shingle"].alias("shared"), F.sum("holders").alias("holders"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .filter(F.size("shared") >= _ceil_fraction(F.col("size"), threshold))
        .withColumns(
            {"class_id": F.xxhash64("size", "shared"), "n_shared": F.size("shared")}
        )
    )


def _join_classes(
    ordered: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Return each linked class's spanning tree ``root`` and linked row count, per tile."""
    hub_clusters = None if all_links else _find_hub_clusters(ordered, threshold)
    if hub_clusters is None:
        ordered = ordered.withColumn("circle", F.lit(_NO_HUB_CLUSTER).cast("long"))
    else:
        ordered = join_dimension(
            ordered, hub_clusters, "class_id", spread_by="set_id", how="left"
        )
        ordered = ordered.fillna(_NO_HUB_CLUSTER, "circle")
    blocks = materialize(_pack_blocks(ordered))
    right_blocks = blocks.select("block", "classes").toDF("right_block", "right")
    cross_block_tiles = join_dimension(
        materialize(_block_pairs(blocks, threshold)),
        blocks,
        "block",
        spread_by="right_block",
    ).join(right_blocks, "right_block")
    self_join_tiles = blocks.filter(
        (F.size("classes") > 1) & (F.col("circle") == _NO_HUB_CLUSTER)
    )
    tiles = self_join_tiles.unionByName(cross_block_tiles, allowMissingColumns=True)
    return (
        tiles.repartition(
            shuffle_partitions(ordered.sparkSession), "block", "right_block"
        )
        .select("classes", "right")
        .mapInArrow(
            partial(_join_tiles, threshold), "class_id long, root long, links long"
        )
    )


def _find_hub_clusters(ordered: DataFrame, threshold: Fraction) -> DataFrame | None:
    """Map each hub-connected ``class_id`` to its cluster, or return ``None`` if no shingle is hot.

    Each class is compared with two hubs that share a hot shingle with it: the one with the most
    frequent shingles, and one sampled by hash. Hubs are excluded from the clusters so that the main
    join still finds the links that connect each cluster.
    """
    mean_frequency = F.col("holders") / F.col("size")
    hub_scores = {
        "typical": F.struct(mean_frequency, "set_id"),
        "drawn": F.struct("class_id", "set_id"),
    }
    max_scores = [F.max(name).alias(name) for name in hub_scores]
    postings = ordered.withColumns(hub_scores).withColumn(
        "shingle", F.explode(_prefix_shingles(threshold))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), *max_scores
    )
    hot_shingles = materialize(shingle_stats.filter(F.col("sets") > CROWD_SETS))
    if hot_shingles.isEmpty():
        return None

    postings = postings.select("set_id", "class_id", "shingle")
    hub_set_ids = F.array_distinct(F.array([f"{name}.set_id" for name in hub_scores]))
    candidate_pairs = materialize(
        join_dimension(postings, hot_shingles, "shingle", spread_by="set_id")
        .groupBy("class_id")
        .agg(F.min("set_id").alias("set_id"), *max_scores)
        .select("set_id", F.explode(hub_set_ids).alias("hub_set"))
    )
    sets = ordered.select("set_id", "class_id", "size", "shared")
    hub_candidates = sets.toDF("hub_set", "hub", "hub_size", "hub_shared")
    hubs = materialize(
        hub_candidates.join(candidate_pairs.select("hub_set").distinct(), "hub_set")
    )
    overlap = F.size(F.array_intersect("shared", "hub_shared"))
    hub_links = join_dimension(
        sets.join(candidate_pairs, "set_id"), hubs, "hub_set", spread_by="set_id"
    ).filter(overlap >= _min_overlap(F.col("size") + F.col("hub_size"), threshold))
    clusters = find_component_roots(hub_links.select("class_id", "hub")).toDF(
        "class_id", "circle"
    )
    return materialize(
        clusters.join(hubs, F.col("class_id") == F.col("hub"), "left_anti")
    )


def _pack_blocks(ordered: DataFrame) -> DataFrame:
    """Pack classes into blocks: ``block``, ``circle`` and ``classes`` with their row counts."""
    hub_cluster = F.nullif("circle", F.lit(_NO_HUB_CLUSTER))
    ordered = ordered.withColumn(
        "family", F.coalesce(hub_cluster, F.array_min("shared"))
    )
    load_factor = F.greatest(
        F.count("*") / BLOCK_CLASSES, F.sum("n_shared") / SHINGLES_PER_BLOCK
    )
    oversized_groups = materialize(
        ordered.select("family", "class_id", "n_shared")
        .distinct()
        .groupBy("family")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    classes = ordered.groupBy("family", "circle", "class_id", "size").agg(
        F.sum("copies").alias("rows"), F.first("shared").alias("shared")
    )
    salt = F.pmod("class_id", F.coalesce("parts", F.lit(1)))
    return (
        join_dimension(
            classes, oversized_groups, "family", spread_by="class_id", how="left"
        )
        .groupBy(F.xxhash64("family", salt).alias("block"), "circle")
        .agg(
            F.collect_list(F.struct("class_id", "size", "rows", "shared")).alias(
                "classes"
            )
        )
    )


def _block_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find block pairs passing the prefix, size and position filters, except within a cluster."""
    entries = materialize(
        blocks.select("block", "circle", F.inline("classes"))
        .withColumn("length", F.size("shared"))
        .select(
            "*", F.posexplode(_prefix_shingles(threshold)).alias("place", "shingle")
        )
        .groupBy("shingle", "circle", "block")
        .agg(
            F.min("size").alias("size"),
            F.max(F.col("length") - F.col("place")).alias("rest"),
        )
    )
    right_entries = entries.toDF(
        "shingle", "right_circle", "right_block", "right_size", "right_rest"
    )
    join_keys = ["shingle", "right_circle"]

    # The probed hub cluster is part of the join key, so intra-cluster pairs are never generated.
    probes = entries.withColumn("right_circle", F.lit(_NO_HUB_CLUSTER).cast("long"))
    cluster_keys = right_entries.filter(
        F.col("right_circle") != _NO_HUB_CLUSTER
    ).select(join_keys)
    if not cluster_keys.isEmpty():
        cluster_probes = join_dimension(
            entries, materialize(cluster_keys.distinct()), "shingle", spread_by="block"
        )
        probes = probes.unionByName(
            cluster_probes.filter(F.col("circle") != F.col("right_circle"))
        )
    required_overlap = _min_overlap(F.col("size") + F.col("right_size"), threshold)
    return (
        join_dimension(probes, right_entries, join_keys, spread_by="block")
        .filter(
            (F.col("block") < F.col("right_block"))
            & (F.least("rest", "right_rest") >= required_overlap)
        )
        .select("block", "right_block")
        .distinct()
    )


def _join_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["classes"], batch["right"])
        results = [
            _join_tile(left.values, right.values, threshold) for left, right in tiles
        ]
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), names=["class_id", "root", "links"]
            )


def _join_tile(
    left: pa.Array, right: pa.Array | None, threshold: Fraction
) -> np.ndarray:
    """Join two blocks, or self-join one, and return linked class ids, roots and link counts."""
    classes = left if right is None else pa.concat_arrays([left, right])
    ids = classes.field("class_id").to_numpy()
    row_counts = classes.field("rows").to_numpy()
    sets = [
        OrderedSet(size, shared.values.to_numpy())
        for size, shared in zip(
            classes.field("size").to_pylist(), classes.field("shared")
        )
    ]
    offset, indexed_sets = (
        (0, None) if right is None else (len(left), sets[len(left) :])
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for index, matches in find_similar_sets(sets[: len(left)], indexed_sets, threshold):
        matches = matches + offset
        link_counts[index] += row_counts[matches].sum()
        link_counts[matches] += row_counts[index]
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[index]
    return np.stack([ids, ids[roots], link_counts])[:, link_counts > 0]


def _expand_class_results(
    sets: DataFrame, ordered: DataFrame, class_links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Derive each set's ``n_links`` and component representative (``leader``) from its class.

    Two sets in one class intersect in exactly their shared shingles, which may be too few to link.
    """
    roots = find_component_roots(class_links.select("class_id", "root")).toDF(
        "class_id", "root"
    )
    is_clique = F.col("n_shared") >= _min_overlap(2 * F.col("size"), threshold)
    classes = materialize(
        ordered.groupBy("class_id")
        .agg(F.sum("copies").alias("rows"), F.bool_or(is_clique).alias("is_clique"))
        .join(
            class_links.groupBy("class_id").agg(F.sum("links").alias("links")),
            "class_id",
            "left",
        )
        .filter(F.col("is_clique") | F.col("links").isNotNull())
        .join(roots, "class_id", "left")
    )
    linked_sets = join_dimension(
        ordered.select("set_id", "class_id"), classes, "class_id", spread_by="set_id"
    )
    intra_class_links = (
        F.when(F.col("is_clique"), F.col("rows")).otherwise(F.col("copies")) - 1
    )
    assignments = materialize(
        sets.join(linked_sets, "set_id", "left").select(
            "digest",
            "leader",
            F.coalesce("root", "class_id", "set_id").alias("component"),
            (intra_class_links + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    representatives = assignments.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    return join_dimension(
        assignments.drop("leader"), representatives, "component", spread_by="digest"
    ).drop("component")

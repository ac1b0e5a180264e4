"""Group near duplicates using an exact Jaccard similarity join on parity sketches of word shingles.

1. Sketch each text per size band and join the sketches on equal blocks (see
   :mod:`tallyline.llm.parity`). Exact duplicates count once. A text that shares fewer blocks than
   its quorum (minimum overlap) cannot match, which prunes most of a corpus.
2. Apply prefix filtering: keep just enough of each candidate's rarest blocks that any match must
   share one. Assign each block to a group, whose centre is its most representative text.
3. Verify members against their centre. Those that match it need no pairwise comparison, so a large
   group of near duplicates costs one comparison per member.
4. Join the remaining members with their whole group, in tiles of bounded size.
5. Compute connected components over the matching pairs.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import from_bytes, get_list_offsets, raw_bytes
from tallyline.llm.documents import MAX_ID, owner, sanitize_text
from tallyline.llm.parity import (
    BAND_BITS,
    JaccardThreshold,
    build_sketch_blocks,
    tile_links,
)
from tallyline.llm.recurrence import find_duplicate_key_records
from tallyline.llm.tasks import (
    with_kernel_columns,
    map_groups,
    checkpoint_and_clean_shuffle,
    sum_column,
)
from tallyline.llm.words import SHINGLE_WORDS, build_shingle_sets, split_words
from tallyline.stats.components import connected_components
from tallyline.stats.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join_filter,
    salted_join,
)

# Blocks dominate shuffle size, so they identify their text by a digest prefix and clamp large
# quorums. Both can add false positive candidates but never cause false negatives.
TAG_BYTES = 6
BLOCK = np.dtype([("key", "i8"), ("tag", f"V{TAG_BYTES}"), ("quorum", "i2")])
# A tile pairs two cells. A text's weight is its shingle count plus a constant, so that limiting
# cell weight also bounds the number of pairs.
CELL_WEIGHT = 2_000_000
TEXT_WEIGHT = 2_000


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    Each text is represented by its set of ``width``-word shingles; a shorter text forms a single
    shingle. Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by
    64-bit hash. Two documents match if their Jaccard similarity is at least ``min_percent`` per
    cent. ``component_id`` is the smallest id in the connected component, and no match is missed.

    Null and blank texts have no shingles and never match. Each row is a separate document, so
    duplicate rows match but rows that only share an id do not. Null ids sort last. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, min_percent, width).select(
        "doc_id",
        "n_shingles",
        F.nullif(F.coalesce("first.owner", owner()), F.lit(MAX_ID)).alias(
            "component_id"
        ),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per :func:`near_duplicate_groups` group."""
    join_keys = ["owner", "digest"]
    grouped = _assign_duplicate_groups(docs, min_percent, width).filter(
        "component_size > 1"
    )
    decisions = grouped.groupBy(owner().alias("owner"), "digest", "first").count()
    decisions = decisions.selectExpr(
        *join_keys, "first = struct(owner, digest) AS stays", "count"
    )
    decisions = checkpoint_and_clean_shuffle(decisions.filter("NOT stays OR count > 1"))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), owner().alias("owner"), _text_digest()
    )
    deduped = keyed_docs.join(
        broadcast_if_small(decisions.select(join_keys), decisions.count()),
        join_keys,
        "left_anti",
    )
    duplicate_keys = decisions.filter("stays")
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            semi_join_filter(duplicate_keys, join_keys)(keyed_docs).dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")


def find_similar_pairs(
    docs: DataFrame, min_percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` for every matching pair of distinct texts.

    Matches are defined as in :func:`near_duplicate_groups`. Each text is identified by the smallest
    id among its exact duplicates, and the smaller id of a pair comes first. Unlike the groups, this
    output grows quadratically with the size of a near-duplicate group.
    """
    threshold = JaccardThreshold(min_percent)
    doc_sizes, candidates, sets = _generate_candidates(docs, threshold, width)
    members = _assign_candidate_groups(candidates).join(sets.hint("merge"), "id")
    members = checkpoint_and_clean_shuffle(
        members.select("centre", "id", F.lit(False).alias("linked"), _weight())
    )
    edges = _find_links_in_tiles(members, sets, threshold, spanning=False)
    pairs = edges.selectExpr(
        "least(id, other) a", "greatest(id, other) b", "jaccard"
    ).distinct()
    id_lookup = doc_sizes.groupBy("digest").agg(F.min(owner()).alias("name"))
    id_lookup = checkpoint_and_clean_shuffle(
        id_lookup.join(candidates.hint("merge"), "digest").select("id", "name")
    )
    for side in "ab":
        pairs = pairs.join(id_lookup.toDF(side, f"name_{side}").hint("merge"), side)
    ids = [
        F.nullif(func("name_a", "name_b"), F.lit(MAX_ID))
        for func in (F.least, F.greatest)
    ]
    return pairs.select(*ids, "jaccard").toDF("doc_id", "other_id", "jaccard")


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _digest_prefix() -> Column:
    return F.substring("digest", 1, TAG_BYTES).alias("tag")


def _weight() -> Column:
    return (F.octet_length("shingles") / 8 + TEXT_WEIGHT).alias("weight")


def _assign_duplicate_groups(
    docs: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return each row's digest and its component's size and first row (null for singletons)."""
    threshold = JaccardThreshold(min_percent)
    doc_sizes, candidates, sets = _generate_candidates(docs, threshold, width)
    members = _compare_to_centres(_assign_candidate_groups(candidates), sets, threshold)
    edges = _find_links_in_tiles(members, sets, threshold, spanning=True).drop(
        "jaccard"
    )
    edges = edges.union(members.filter("linked").select("id", "centre"))
    return _with_components(
        doc_sizes, candidates.select("id", "digest"), connected_components(edges)
    )


def _generate_candidates(
    docs: DataFrame, threshold: JaccardThreshold, width: int
) -> tuple[DataFrame, ...]:
    """Return per-row digests and set sizes, the :func:`_select_candidates` rows, and their sets."""
    if not (50 <= threshold.percent <= 100 and width > 0):
        raise ValueError(
            "The similarity must be 50 to 100 per cent, and the width positive."
        )
    texts = docs.select(sanitize_text().alias("text"), _text_digest(), "doc_id")
    doc_sizes = with_kernel_columns(
        texts, [F.col("text")], partial(_count_shingles, width), "n_shingles long"
    )
    doc_sizes = checkpoint_and_clean_shuffle(doc_sizes.drop("text"))
    blocks = find_duplicate_key_records(
        texts.select("text", _digest_prefix()),
        partial(_sketch_texts, threshold, width),
        BLOCK,
        expected_records=sum_column(doc_sizes, "n_shingles"),
        across="tag",
    )
    candidates = _select_candidates(blocks, doc_sizes)
    return doc_sizes, candidates, _build_candidate_sets(candidates, texts, width)


def _shingle_texts(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return build_shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _count_shingles(width: int, texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(_shingle_texts(width, texts)[1])]


def _pack_shingle_sets(width: int, texts: pa.Array) -> list[pa.Array]:
    hashes, offsets = _shingle_texts(width, texts)
    return [from_bytes(hashes, offsets * hashes.itemsize)]


def _unpack_shingle_sets(sets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in sets.to_pylist()]


def _sketch_texts(
    threshold: JaccardThreshold, width: int, texts: pa.Array, tags: pa.Array
) -> np.ndarray:
    unique_rows = np.unique(texts.dictionary_encode().indices, return_index=True)[1]
    rows, keys, quorums = build_sketch_blocks(
        *_shingle_texts(width, texts.take(unique_rows)), threshold
    )
    blocks = np.empty(len(keys), BLOCK)
    blocks["key"], blocks["tag"] = (
        keys,
        raw_bytes(tags)[0].view(BLOCK["tag"])[unique_rows[rows]],
    )
    blocks["quorum"] = np.minimum(quorums, np.iinfo(BLOCK["quorum"]).max)
    return blocks


def _select_candidates(blocks: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Return texts that reach a quorum, with an id and their ``rarest`` and ``common`` shared keys.

    Matching texts share at least ``quorum`` keys, so their rarest shared key cannot be among the
    ``quorum - 1`` most common keys of either. ``typicality`` is higher for texts with frequent keys.
    """
    band = F.col("key").bitwiseAND(BAND_BITS)
    sketches = blocks.groupBy("tag", band, "quorum").agg(
        F.sort_array(F.collect_set(F.struct("frequency", "key"))).alias("shared")
    )
    n_rare = "size(shared) - quorum + 1"
    keys_by_tag = (
        sketches.filter("size(shared) >= quorum")
        .groupBy("tag")
        .agg(
            F.expr(f"flatten(collect_list(slice(shared.key, 1, {n_rare}))) AS rarest"),
            F.expr(
                f"flatten(collect_list(slice(shared.key, {n_rare} + 1, quorum))) AS common"
            ),
            F.expr(
                "sum(reduce(shared.frequency, 0D, (sum, n) -> sum + log(n))) AS typicality"
            ),
        )
    )
    texts = keys_by_tag.join(
        doc_sizes.select(_digest_prefix(), "digest").distinct().hint("merge"), "tag"
    )
    # Sort so that the generated ids are deterministic across task retries.
    sorted_texts = texts.drop("tag").sortWithinPartitions("digest")
    return checkpoint_and_clean_shuffle(
        sorted_texts.withColumn("id", F.monotonically_increasing_id())
    )


def _build_candidate_sets(
    candidates: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    candidate_texts = semi_join_filter(candidates, ["digest"])(
        texts.drop("doc_id")
    ).dropDuplicates(["digest"])
    keyed_texts = candidate_texts.join(
        candidates.select("digest", "id", "rarest").hint("merge"), "digest"
    )
    sets = with_kernel_columns(
        keyed_texts,
        [F.col("text")],
        partial(_pack_shingle_sets, width),
        "shingles binary",
    )
    return checkpoint_and_clean_shuffle(sets.select("id", "rarest", "shingles"))


def _assign_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Return ``(centre, id)`` memberships such that texts sharing a ``rarest`` key share a group.

    Each key's representative (``holder``) is its text with the highest ``typicality``. Each text
    picks a centre by plurality vote over its keys' representatives. A key is assigned to the centre
    that its representative picked, so related keys end up in the same group.
    """
    keys = F.posexplode(F.concat("rarest", "common")).alias("place", "key")
    postings = candidates.select(
        "id", "typicality", F.size("rarest").alias("n_rare"), keys
    )
    most_typical_id = F.max(F.struct("typicality", "id"))["id"].alias("holder")
    representatives = checkpoint_and_clean_shuffle(
        postings.groupBy("key").agg(most_typical_id, F.count("*").alias("n_lines"))
    )
    text_keys = postings.selectExpr("id", "key", "place < n_rare AS rare")
    votes = salted_join(text_keys, representatives, "key", "inner").groupBy(
        "id", "holder"
    )
    votes = checkpoint_and_clean_shuffle(
        votes.agg(F.count("*").alias("votes"), F.expr("any(rare) AS rare"))
    )
    top_voted = votes.groupBy("id").agg(
        F.expr("max(struct(votes, holder)).holder AS centre")
    )
    centres = checkpoint_and_clean_shuffle(
        top_voted.withColumnRenamed("id", "holder")
    ).hint("merge")
    return (
        votes.filter("rare").join(centres, "holder").select("centre", "id").distinct()
    )


def _compare_to_centres(
    members: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    def verify_pairs(member_sets: pa.Array, centre_sets: pa.Array) -> list[list[bool]]:
        return [
            [
                threshold.links(*pair) > 0
                for pair in zip(
                    _unpack_shingle_sets(member_sets), _unpack_shingle_sets(centre_sets)
                )
            ]
        ]

    centre_sets = sets.selectExpr("id AS centre", "shingles AS central").hint("merge")
    pairs = members.join(sets.hint("merge"), "id").join(centre_sets, "centre")
    verified = with_kernel_columns(
        pairs, [F.col("shingles"), F.col("central")], verify_pairs, "linked boolean"
    )
    return checkpoint_and_clean_shuffle(
        verified.select("centre", "id", "linked", _weight())
    )


def _find_links_in_tiles(
    members: DataFrame, sets: DataFrame, threshold: JaccardThreshold, spanning: bool
) -> DataFrame:
    """Compare members not matched to their centre with their whole group, using a tiled self-join.

    Unmatched members are hashed into the group's first cells, each of which is paired with itself
    and every later cell. Cells are made up to ten times smaller if needed to give every task a tile.
    """
    grid_size = (
        math.isqrt(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )

    def count_cells(condition: str) -> Column:
        full_cells = F.expr(f"sum(if({condition}, weight, 0))") / CELL_WEIGHT
        return F.ceil(
            F.greatest(full_cells, F.least(10 * full_cells, F.lit(grid_size)))
        )

    groups = members.groupBy("centre").agg(
        count_cells("NOT linked").alias("n_loose"),
        count_cells("linked").alias("n_linked"),
        F.count("*").alias("n_lines"),
    )
    unresolved_groups = checkpoint_and_clean_shuffle(
        groups.filter("n_loose > 0 AND n_lines > 1")
    )
    bucketed = lookup_join(members, unresolved_groups, "centre", "inner").selectExpr(
        "id",
        "centre",
        "if(linked, n_loose + pmod(xxhash64(id), n_linked), pmod(xxhash64(id), n_loose)) AS cell",
        "sequence(0, n_loose + if(linked, 0, n_linked) - 1) AS partners",
    )
    replicas = bucketed.join(sets.hint("merge"), "id").withColumn(
        "partner", F.explode("partners")
    )
    tiles = replicas.selectExpr(
        "centre",
        "least(cell, partner) AS first_cell",
        "greatest(cell, partner) AS second_cell",
        "cell > partner AS second",
        *sets.columns,
    )
    return map_groups(
        tiles.groupBy("centre", "first_cell", "second_cell"),
        ["second", *sets.columns],
        partial(
            _join_tile, partial(tile_links, threshold=threshold, spanning=spanning)
        ),
        "id long, other long, jaccard double",
    )


def _join_tile(join: Callable, second: pa.Array, *columns: pa.Array) -> list:
    order = second.to_numpy(zero_copy_only=False).argsort()
    ids, keys, sets = (column.take(order) for column in columns)
    ids, keys = ids.to_pylist(), np.split(
        keys.flatten().to_numpy(), get_list_offsets(keys)[1:-1]
    )
    matches = join(_unpack_shingle_sets(sets), keys, second.false_count)
    edges = [(ids[left], ids[right], similarity) for left, right, similarity in matches]
    return list(zip(*edges)) or [(), (), ()]


def _with_components(
    doc_sizes: DataFrame, ids: DataFrame, components: DataFrame
) -> DataFrame:
    texts = doc_sizes.filter("n_shingles > 0").groupBy("digest")
    texts = texts.agg(F.min(owner()).alias("owner"), F.count("*").alias("n_lines"))
    digest_components = ids.join(
        components.withColumnRenamed("node", "id").hint("merge"), "id"
    )
    texts = checkpoint_and_clean_shuffle(
        texts.join(digest_components.hint("merge"), "digest", "left")
    )
    row_key = F.struct("owner", "digest")
    members = texts.filter("component IS NOT NULL")
    component_stats = members.groupBy("component").agg(
        F.min(row_key).alias("first"),
        F.sum("n_lines").alias("component_size"),
        F.count("*").alias("n_lines"),
    )
    grouped = lookup_join(
        members, checkpoint_and_clean_shuffle(component_stats), "component"
    )
    isolated = texts.filter("component IS NULL").select(
        "digest", "n_lines", row_key, "n_lines"
    )
    digest_stats = grouped.select("digest", "n_lines", "first", "component_size").union(
        isolated
    )
    return lookup_join(
        doc_sizes,
        checkpoint_and_clean_shuffle(digest_stats.filter("component_size > 1")),
        "digest",
    )

"""Near-duplicate document detection with an LSH forest.

Identical shingle sets are deduplicated first. The forest then generates candidate pairs, and every
edge is verified on the full sets. Verification takes two rounds, so that a group of n duplicates
costs about 2n comparisons: first each document's best candidates, then remaining cross-group pairs.

In a crowded LSH bucket, documents are compared only with their nearest neighbours. The remaining
pairs among those documents are covered exactly by prefix filtering (Xiao et al., 2008).
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shoptrail.llm.batches import sanitize_text, unique_column_name, with_arrow_columns
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.lsh_forest import SIGNATURE_SCHEMA, LshForest, shingle_sets
from shoptrail.llm.workspace import Workspace
from shoptrail.operators.joins import fits_broadcast, join_lookup

_PAIR_COLUMNS = ["doc", "partner"]


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each full text becomes a set of
    shingles of ``shingle_words`` words, compared by 64-bit hash; a shorter text is one shingle. Two
    documents share an edge if their Jaccard similarity is at least ``threshold``. Each connected
    component is identified by its smallest id, and that document is kept.

    A text that is null or has no words matches nothing. A row with a null id is kept and has no
    component. Rows that share an id are treated as one document, with the edges of all their texts.
    Empty input returns no rows, and other columns are ignored.
    """
    workspace = Workspace(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(col(doc_id).cast("bigint"), sanitize_text(text)).toDF(
        "doc", "text"
    )

    def compute_signatures(batch: pa.Array) -> list:
        return forest.signatures(*shingle_sets(batch, shingle_words))

    signatures = workspace.store(
        with_arrow_columns(texts, ["text"], compute_signatures, SIGNATURE_SCHEMA).drop(
            "text"
        )
    )
    unique_signatures, duplicate_edges = _collapse_exact_duplicates(
        signatures, workspace
    )
    candidates = workspace.store(forest.candidates(unique_signatures, threshold))
    sets = _build_candidate_shingle_sets(texts, candidates, shingle_words, workspace)
    prefix_index = _build_prefix_index(
        sets.filter("is_crowded"), min_similarity, workspace
    )

    priority_pairs = workspace.store(_select_priority_pairs(candidates, prefix_index))
    edges = workspace.store(
        _verify_pairs(priority_pairs, sets, min_similarity).union(duplicate_edges)
    )
    groups = find_connected_components(edges, workspace)
    remaining_pairs = _find_cross_group_pairs(
        candidates, prefix_index, groups, workspace
    ).subtract(priority_pairs)
    new_edges = workspace.store(
        _verify_pairs(workspace.store(remaining_pairs), sets, min_similarity)
    )
    if not new_edges.isEmpty():
        groups = find_connected_components(groups.union(new_edges), workspace)
    workspace.keep_only(signatures, groups)

    return join_lookup(
        signatures.select("doc", "n_shingles"), groups, ["doc"], "left"
    ).select(
        col("doc").alias(doc_id),
        "n_shingles",
        coalesce("component", "doc").alias("component_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to one row. All rows with a null id are retained.
    """
    key_col = unique_column_name(docs, "_doc")
    groups = near_duplicate_groups(docs, doc_id, **options).dropna(subset=doc_id)
    id_summary = (
        groups.groupBy(doc_id)
        .agg(bool_and("kept"), count("*"))
        .toDF(key_col, "kept", "rows")
    )
    affected_ids = Workspace(docs.sparkSession).store(
        id_summary.filter("not kept or rows > 1")
    )
    keyed = docs.withColumn(key_col, col(doc_id).cast("bigint"))
    deduplicated = join_lookup(keyed, affected_ids.select(key_col), [key_col], "anti")
    duplicate_ids = affected_ids.filter("kept").select(key_col)
    if not duplicate_ids.isEmpty():
        versions = join_lookup(keyed, duplicate_ids, [key_col], "semi")
        canonical_rows = versions.groupBy(key_col).agg(
            min_by(struct("*"), to_json(struct("*")))
        )
        deduplicated = deduplicated.union(
            canonical_rows.toDF(key_col, "row").select("row.*")
        )
    return deduplicated.drop(key_col)


def _collapse_exact_duplicates(
    signatures: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the smallest id's signature per distinct set, and edges to it from its duplicates."""
    valid = signatures.filter(isnotnull("doc") & (col("n_shingles") > 0))
    duplicates = valid.groupBy("fingerprint").agg(
        F.min("doc").alias("partner"), count("*")
    )
    duplicates = (
        duplicates.toDF("fingerprint", "partner", "rows")
        .filter("rows > 1")
        .drop("rows")
    )
    duplicates = workspace.store(duplicates)
    fingerprints = valid.select("fingerprint", "doc")
    edges = join_lookup(fingerprints, duplicates, ["fingerprint"]).filter(
        "doc != partner"
    )
    edges = workspace.store(edges.select(*_PAIR_COLUMNS))
    return join_lookup(valid, edges.select("doc"), ["doc"], "anti"), edges


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return ``shingles`` and the ``is_crowded`` flag for each document in a candidate pair."""

    def compute_shingles(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, shingle_words)
        return [pa.LargeListArray.from_arrays(offsets, shingles.view("int64"))]

    endpoints = candidates.select(
        explode(array(*_PAIR_COLUMNS)), col("doc") == col("partner")
    )
    endpoints = endpoints.toDF("doc", "is_crowded")
    candidate_docs = workspace.store(
        endpoints.groupBy("doc").agg(bool_or("is_crowded").alias("is_crowded"))
    )
    candidate_texts = join_lookup(texts, candidate_docs, ["doc"])
    sets = with_arrow_columns(
        candidate_texts, ["text"], compute_shingles, "shingles array<bigint>"
    )
    return workspace.store(sets.withColumn("version", xxhash64("text")).drop("text"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Filter the materialized ``pairs`` by exact Jaccard similarity, using integer arithmetic."""
    partner_sets = sets.select("doc", "shingles").toDF("partner", "theirs")
    joined = join_lookup(pairs, partner_sets, ["partner"], is_small=False).join(
        sets.hint("merge"), "doc"
    )
    overlap = F.size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("theirs")
    numerator, denominator = min_similarity.as_integer_ratio()
    return joined.filter(
        (numerator + denominator) * overlap >= numerator * total_size
    ).select(*_PAIR_COLUMNS)


def _build_prefix_index(
    sets: DataFrame, min_similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Index the shingles of each set that could be the rarest one it shares with a similar set.

    The overlap is then bounded by ``rest``, the suffix length from that shingle on, which limits a
    matching set to ``largest_partner`` shingles. A shingle's ``centre`` is the set with the fewest
    rarer shingles, and so the most likely match for every set that contains it.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    size, suffix_length = col("size"), col("rest")
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("bigint"))
    postings = sets_with_size.select(
        "doc", "version", size, explode("shingles").alias("shingle")
    )
    shared_shingles = workspace.store(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc", "version").orderBy(
        desc("count"), "shingle"
    )
    entries = workspace.store(
        join_lookup(postings, shared_shingles, ["shingle"])
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .filter(denominator * suffix_length >= numerator * size)
        .withColumn(
            "largest_partner",
            floor((numerator + denominator) * suffix_length / numerator) - size,
        )
    )
    bounds = entries.groupBy("shingle").agg(
        F.min(size).alias("smallest"),
        F.max("largest_partner").alias("largest"),
        min_by("doc", struct(size - suffix_length, size, "doc")).alias("centre"),
    )
    return workspace.store(
        join_lookup(entries, workspace.store(bounds), ["shingle"])
        .filter((col("smallest") <= col("largest_partner")) & (size <= col("largest")))
        .select("shingle", "doc", "size", "largest_partner", "centre")
    )


def _select_priority_pairs(candidates: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Pair each document with its closest and lowest-id candidates, and one shingle ``centre``."""
    closest = min_by("partner", struct("distance", "partner"))
    by_doc = candidates.filter("doc != partner").groupBy("doc")
    by_doc = by_doc.agg(array(closest, F.min("partner")).alias("partners"))
    best_centre = max_by("centre", struct("largest_partner", "centre"))
    centre_pairs = prefix_index.filter("doc != centre").groupBy("doc").agg(best_centre)
    return (
        by_doc.select("doc", explode("partners").alias("partner"))
        .union(centre_pairs)
        .distinct()
    )


def _find_cross_group_pairs(
    candidates: DataFrame,
    prefix_index: DataFrame,
    groups: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return all candidate pairs that could still merge two of the ``groups``."""
    can_broadcast = fits_broadcast(groups)

    def with_groups(df: DataFrame, *id_cols: str) -> DataFrame:
        for id_col in id_cols:
            group_col = f"{id_col}_group"
            df = join_lookup(
                df, groups.toDF(id_col, group_col), [id_col], "left", can_broadcast
            )
            df = df.withColumn(group_col, coalesce(group_col, id_col))
        return df

    # Pairs of two crowded documents are handled by prefix filtering, which prunes far more of them.
    lsh_pairs = with_groups(candidates, *_PAIR_COLUMNS).filter(
        "doc_group != partner_group"
    )
    crowded_docs = candidates.filter("doc = partner").select("doc", lit(True))
    for id_col in _PAIR_COLUMNS:
        lsh_pairs = join_lookup(
            lsh_pairs, crowded_docs.toDF(id_col, f"{id_col}_crowded"), [id_col], "left"
        )
    lsh_pairs = lsh_pairs.filter(isnull("doc_crowded") | isnull("partner_crowded"))

    # In any cross-group pair, at least one set is outside the group of the shared shingle's centre.
    entries = with_groups(prefix_index, "doc")
    probes = with_groups(entries, "centre").filter("doc_group != centre_group")
    probes = probes.select("shingle", "doc", "doc_group", "size", "largest_partner")
    probes = probes.toDF(
        "shingle", "partner", "partner_group", "partner_size", "largest"
    )
    prefix_pairs = join_lookup(entries, workspace.store(probes), ["shingle"]).filter(
        "doc_group != partner_group and size <= largest and partner_size <= largest_partner"
    )
    return lsh_pairs.select(*_PAIR_COLUMNS).union(prefix_pairs.select(*_PAIR_COLUMNS))

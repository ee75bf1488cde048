"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.llm.frames import document_key, select_documents_by_key
from clinicatlas.llm.shingles import CHUNK_BYTES, build_shared_shingle_sets, text_digest
from clinicatlas.llm.token_groups import GroupLimits, TokenGroupMatrix
from clinicatlas.operators.components import connected_components, with_component
from clinicatlas.operators.joins import join_lookup
from clinicatlas.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Similar sets spanning more than this many groups are pre-clustered, which prunes most of their group pairs.
_HOT_KEY_GROUPS = 8


def _filter_hot_key_sets(
    sets: DataFrame, key: Column, max_groups: int, limits: GroupLimits
) -> DataFrame:
    """Return the sets whose ``key`` has more sets or tokens than fit into ``max_groups`` groups."""
    keyed = sets.withColumn("crowd", key)
    is_hot = (F.count("*") > max_groups * limits.sets) | (
        F.sum("size") > max_groups * limits.tokens
    )
    hot_keys = (
        keyed.groupBy("crowd").agg(is_hot.alias("full")).filter("full").select("crowd")
    )
    return (
        sets.limit(0)
        if hot_keys.isEmpty()
        else join_lookup(keyed, materialize(hot_keys), ["crowd"], "left_semi").drop(
            "crowd"
        )
    )


def _find_families(
    sets: DataFrame, threshold: Fraction, limits: GroupLimits
) -> DataFrame:
    """Find large connected components among hot-key sets in linear time, mapping each ``text_id`` to its ``family``."""
    hot_sets = _filter_hot_key_sets(
        sets, F.col("signature")[0], _HOT_KEY_GROUPS, limits
    )
    if hot_sets.isEmpty():
        return hot_sets.selectExpr("text_id", "text_id AS family")
    matrix = TokenGroupMatrix(
        hot_sets.withColumn("family", F.lit(None).cast("bigint")), threshold, limits
    )
    components = connected_components(
        matrix.links(matrix.likely_pairs()).select("text_id", "root")
    )
    components = materialize(
        components.toDF("text_id", "family").join(
            sets.select("text_id", "size"), "text_id"
        )
    )
    return _filter_hot_key_sets(components, F.col("family"), 1, limits).select(
        "text_id", "family"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    count_links: bool = True,
    group_size: GroupLimits = GroupLimits(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate cluster, returning one row per input row.

    Each document is represented by its set of distinct shingles, with ASCII letters lowercased. A text shorter than
    ``shingle_words`` is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. Candidates are never capped or sampled; ``group_size`` and
    ``chunk_bytes`` only affect the execution plan.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component),
    ``kept`` (true for the document with that id) and ``document_key``. ``count_links`` adds ``n_links``, the number of
    linked rows. This requires an all-pairs comparison of a text's near duplicates, in bounded blocks, whereas
    clustering alone is linear in their number. Identical texts are processed once in either mode.

    A text that is null or has no words has no shingles or links, and is kept. Duplicate rows count as copies of each
    other and get the same result. Rows with the same id but different texts are separate documents. Null ids sort last.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    metadata_columns = {
        "digest": text_digest(),
        "bytes": F.octet_length("text"),
        "document_key": document_key(),
    }
    digests = materialize(docs.withColumns(metadata_columns).drop("text"))
    texts = build_shared_shingle_sets(
        docs, digests, shingle_words, threshold_ratio, chunk_bytes
    )

    sets = texts.filter("signature IS NOT NULL")
    families = _find_families(
        sets.limit(0) if count_links else sets, threshold_ratio, group_size
    )
    matrix = TokenGroupMatrix(
        sets.join(families, "text_id", "left"), threshold_ratio, group_size
    )
    links = matrix.links(matrix.candidate_pairs())
    components = connected_components(links.select("text_id", "root").union(families))

    texts = materialize(
        with_component(texts.drop("tokens", "signature"), "text_id", components)
    )
    representative = F.min(
        F.struct(F.isnull("first_id").alias("no_id"), "first_id", "text_id")
    )
    texts = join_lookup(
        texts,
        texts.groupBy("component").agg(representative.alias("leader")),
        ["component"],
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, leader.first_id) AS component_id",
        "size = 0 OR text_id = leader.text_id AND doc_id <=> leader.first_id AS kept",
        "document_key",
    ]
    if count_links:
        texts = texts.join(
            links.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        )
        columns.append("if(size = 0, 0, copies - 1 + zeroifnull(links)) AS n_links")
    return join_lookup(digests, texts, ["digest"]).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per ``jaccard_join`` cluster, choosing the smallest id and preserving all columns."""
    clusters = jaccard_join(docs, threshold, shingle_words, count_links=False)
    return select_documents_by_key(docs, clusters.filter("kept").select("document_key"))

"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. An empty input passes through all stages and produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from clinicatlas.llm import exact_dedup, jaccard, jobs, language, mixing
from clinicatlas.llm.frames import stage_bulk
from clinicatlas.sources.scratch import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop null, letterless and low-confidence texts."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest ID even if rows repeat."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster; null IDs sort last."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Copies keep the original ID."""
    return mixing.resample_documents(docs, jobs.compute_source_rates(docs), number=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest of the segments in each packed sequence. Copies of a document are packed independently."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_bulk(stage(spark, docs, sf_dir))
    return docs

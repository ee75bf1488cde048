"""Jobs that run the corpus operators on full tables with production settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.llm import language, mixing, packing, sharding, warc
from clinicatlas.llm.exact_dedup import DigestIndex
from clinicatlas.llm.frames import stage_bulk
from clinicatlas.llm.inner_products import top_inner_products
from clinicatlas.llm.jaccard import jaccard_join
from clinicatlas.sources.scratch import resolve_output_folder, materialize
from clinicatlas.sources.tables import table_path

NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION = 256
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    quantised = F.expr(
        f"transform(embedding, x -> if(abs(x) < double('inf'), floor({QUANTISATION} * double(x)), NULL))"
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    clusters = jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def _stage_word_counts(docs: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    return materialize(
        docs.select(
            row_id.alias("row"), "doc_id", "source", mixing.word_count().alias("size")
        )
    )


def _rates_from_sizes(doc_sizes: DataFrame) -> DataFrame:
    weighted_sources = mixing.with_cycled_weights(
        mixing.source_sizes(doc_sizes, F.col("size")), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(
        mixing.compute_mixing_rates(weighted_sources), doc_sizes
    )


def compute_source_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source targets, sampling rates and seeds that apply ``SOURCE_WEIGHTS`` and preserve corpus size."""
    return _rates_from_sizes(_stage_word_counts(docs))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and the number of words it contributes after resampling."""
    doc_sizes = _stage_word_counts(read_corpus_table(spark, data_dir, "documents"))
    rates = _rates_from_sizes(doc_sizes)
    sampled_totals = (
        mixing.resample_documents(doc_sizes, rates)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"), F.count("*").alias("copies"))
    )
    targets = rates.selectExpr("source AS rated", "source_size", "target")
    report = doc_sizes.join(sampled_totals, "row", "left").join(
        targets, F.expr("source <=> rated")
    )
    return report.fillna(0, ["taken", "copies"]).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in a new ``warc`` folder, then read back and return each page's record metadata."""
    folder = f"{resolve_output_folder(spark, output_dir)}/warc"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder, datetime.now(UTC)
    )
    records = warc.scan_archives(spark, folder).filter("damage IS NULL")
    columns = ["page_id", "record_type", "record_id", "refers_to", "payload_digest"]
    records = stage_bulk(
        records.selectExpr(*columns, "bigint(length(payload)) AS payload_bytes")
    )
    return warc.resolve_revisits(records, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into a new ``shards`` folder and return each document's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        docs, f"{resolve_output_folder(spark, output_dir)}/shards", SHARDS
    )
    return sharded.select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% of documents flagged ``held_out``."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(0)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(
        docs.filter("doc_id IS NOT NULL AND NOT held_out")
    )
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum instead of its token ids."""
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path)
    return packing.pack_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all documents into the ``digest_index`` table and report which copy of each document's text is kept."""
    index = DigestIndex(
        spark, f"{resolve_output_folder(spark, output_dir)}/digest_index"
    )
    return index.add(read_corpus_table(spark, data_dir, "documents")).drop(
        "document_key"
    )

"""Shared transformations for captured pages, and extraction for pages from other sites."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.markup import (
    TEXT,
    Extractor,
    attribute,
    select_all,
    first,
    extract_html,
    struct_of,
)
from clinicatlas.functions.text import coalesce_na, strip
from clinicatlas.functions.times import utc_date
from clinicatlas.layouts import WEB_LAYOUT, WebLayout
from clinicatlas.schemas import PLACE_KEY
from clinicatlas.sources import files


def _has_too_few_splits(pages: DataFrame, num_cores: int) -> bool:
    """Check whether the input splits would use at most half the cores. Spark's minimum split size is the open cost."""
    spark = pages.sparkSession
    paths = pages.inputFiles()
    if not 0 < len(paths) <= 2 * num_cores:
        return False
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        2 * sum(files.size(spark, unquote(path)) for path in paths)
        <= num_cores * min_split_bytes
    )


def repartition_if_small(pages: DataFrame) -> DataFrame:
    """Repartition a batch input whose few splits would leave most cores idle. Return other inputs unchanged."""
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(num_cores, "page_id")
        if not pages.isStreaming and _has_too_few_splits(pages, num_cores)
        else pages
    )


def with_parts(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``parts`` column, extracted from each page's ``html`` in the scan stage."""
    return repartition_if_small(pages).withColumn(
        "parts", extract_html("html", extractor)
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``. Call this after extraction to avoid shuffling HTML."""
    return pages.dropDuplicates(["page_id"])


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, item_col: str = "item"
) -> DataFrame:
    """Explode ``array_col`` into ``item_col``, with each element's 1-based position in ``position_col``."""
    exploded = df.select("*", F.posexplode(array_col).alias("_index", item_col))
    return exploded.withColumn(position_col, F.expr("_index + 1")).drop(
        array_col, "_index"
    )


def extract_page_fields(pages: DataFrame, layout: WebLayout = WEB_LAYOUT) -> DataFrame:
    """Extract the layout's text fields and script values from each page, using ``N/A`` for missing values."""
    text_extractor = struct_of(
        **{name: first(selector, TEXT) for name, selector in layout.texts.items()}
    )
    return with_parts(pages, text_extractor).select(
        "page_id",
        *(coalesce_na(F.col("parts")[name]).alias(name) for name in layout.texts),
        *(
            coalesce_na(
                F.when(
                    F.col("html").rlike(pattern), F.regexp_extract("html", pattern, 1)
                )
            ).alias(name)
            for name, pattern in layout.script_values.items()
        ),
    )


def extract_page_links(pages: DataFrame, layout: WebLayout = WEB_LAYOUT) -> DataFrame:
    """Extract the links from each page's first link container, numbered in page order."""
    link_extractor = first(
        layout.link_container,
        select_all(layout.link, struct_of(text=TEXT, href=attribute("href"))),
    )
    return explode_with_position(
        with_parts(pages, link_extractor), "parts", "link_no"
    ).select("page_id", "link_no", "item.*")


def validate_captures(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Union search and detail captures, keeping their HTML and adding ``source`` and a validation ``verdict``."""
    pages = search_pages.withColumn("source", F.lit("search")).unionByName(
        detail_pages.withColumn("source", F.lit("detail")), allowMissingColumns=True
    )
    missing_place = F.array_contains(
        F.array(*(strip(column) for column in PLACE_KEY)), ""
    )
    missing_html = F.expr("html IS NULL OR html = ''")
    return pages.withColumns(
        {
            "capture_day": utc_date("captured_at"),
            "late": F.expr("loaded_at > captured_at + INTERVAL 1 HOUR"),
            "html_bytes": F.octet_length("html").cast("bigint"),
            "verdict": F.when(missing_place, "no_place")
            .when(missing_html, "no_html")
            .otherwise("stored"),
        }
    )

"""Judge URLs by a few rules and by a blocklist of any size. All native.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) keeps all bits of a URL in one block of 512, so a probe is a
single equi-join. Most rows are cleared by it where they are scanned. Only possible hits go on to the exact hash join
with the list, which removes the false ones.
"""

import math
import operator
import string
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.llm.frames import row_struct
from clinicatlas.operators.joins import BROADCAST_BYTES
from clinicatlas.sources.scratch import materialize

# About one unlisted URL in a thousand gets past a filter of this density.
BITS_PER_URL = 16
_BLOCK_WORDS = 8
# A block with its key, as an entry of a hash table.
_BLOCK_BYTES = 128

_URL_COMPONENTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track a visitor and do not select content.
_TRACKING_PARAM = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """Fits the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _url_component(url: Column | str, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_COMPONENTS, number)


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; empty if nothing does."""
    return F.translate(
        _url_component(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _url_component(url, 2)


def canonical_url(url: Column | str) -> Column:
    """One spelling for the URLs of a page; null without a host.

    It has no scheme, user, ``www.``, default port, closing dot or slash, tracking parameters or fragment, and its
    other parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        F.split(_url_component(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    whole = F.rtrim(
        F.concat(host, F.rtrim(url_path(url), F.lit("/")), F.lit("?"), query),
        F.lit("?"),
    )
    return F.when(_url_component(url, 1) != "", whole)


def _bloom_bit(word: int) -> Column:
    """The bit that the URL with the hash ``bits`` has in one word of its block."""
    return F.expr(f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word}) & 63))")


class Blocklist:
    """The canonical forms of a column ``url``, staged together with their Bloom filter.

    The filter's size follows from the number of URLs. It is broadcast up to ``broadcast_bytes``, and joined by a
    shuffle beyond that. Null, repeated and hostless URLs add nothing.
    """

    def __init__(
        self,
        listed: DataFrame,
        bits_per_url: float = BITS_PER_URL,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self.urls = materialize(
            listed.select(canonical_url("url").alias("canonical")).distinct()
        ).dropna()
        self.blocks = max(
            1, math.ceil(self.urls.count() * bits_per_url / (64 * _BLOCK_WORDS))
        )
        words = F.array(*(F.bit_or(_bloom_bit(word)) for word in range(_BLOCK_WORDS)))
        blocks = materialize(
            self._hashed(self.urls).groupBy("block").agg(words.alias("words"))
        )
        self._filter = (
            F.broadcast(blocks)
            if self.blocks * _BLOCK_BYTES <= broadcast_bytes
            else blocks
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("canonical"), F.lit(self.blocks))
        return rows.withColumns(
            {"block": block, "bits": F.xxhash64(F.lit(1), "canonical")}
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Each ``row`` as a struct, with the ``canonical`` form of its ``url`` and whether it is a ``possible`` hit."""
        keyed = rows.select(
            canonical_url("url").alias("canonical"),
            row_struct(rows, "listed").alias("row"),
        )
        present = [
            F.col("words")[word].bitwiseAND(_bloom_bit(word)) != 0
            for word in range(_BLOCK_WORDS)
        ]
        possible = (
            F.isnotnull("canonical")
            & F.isnotnull("words")
            & reduce(operator.and_, present)
        )
        probed = self._hashed(keyed).join(self._filter, "block", "left")
        return probed.select("row", "canonical", possible.alias("possible"))

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``listed``, which is exact."""
        probed = self.probe(rows)
        urls = self.urls.withColumn("found", F.lit(True)).hint("shuffle_hash")
        checked = probed.filter("possible").join(urls, "canonical", "left")
        cleared = probed.filter("NOT possible").select(
            "row.*", F.lit(False).alias("listed")
        )
        return cleared.union(
            checked.select("row.*", F.isnotnull("found").alias("listed"))
        )


def classify_urls(
    rows: DataFrame, rules: Sequence[UrlRule], blocklist: Blocklist
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the deciding ``rule``, ``listed`` and the ``verdict``.

    The longest fitting rule decides, and of equally long ones a blocking one. Where no rule fits, a listed URL is
    blocked and any other allowed. A URL that is null or lacks ``://`` has an empty host and path, and is allowed.
    Every row is judged by its whole URL, repeated ones too. Columns that bear one of the five names are replaced, all
    others stay, and an empty input gives no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    host, path = F.col("host"), F.col("path")
    names, verdicts = [], []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        names.append(F.when(fits, rule.host + rule.path))
        verdicts.append(F.when(fits, rule.verdict))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    split = blocklist.mark(rows).withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    return split.withColumns(
        {
            "rule": F.coalesce(*names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*verdicts, by_list),
        }
    )

"""The token-group matrix: an exact index for set similarity (Li, Yu and Koudas, "LES3", 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens. A
set's overlap with that union is an upper bound on its overlap with any member, so members are compared only with sets
that pass this bound.

The token-by-group matrix is far too wide to scan for every set. It is joined on token instead, using prefix filtering:
a token is a join key only if it can be the rarest one that two similar sets share (Xiao et al., "PPJoin", 2008).
Boilerplate is therefore never looked up, unless a text consists of little else.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinicatlas.llm.batches import batch_rows, iter_rows
from clinicatlas.llm.frames import stage_bulk
from clinicatlas.operators.components import find_component_roots
from clinicatlas.operators.joins import join_lookup, tiled_join
from clinicatlas.operators.sequences import top_n_per_key

_TOKENS_PER_BATCH = 8192
_HUBS_PER_GROUP = 2

_INT64_LIST = pa.list_(pa.int64())
# ``bitmap`` has a row for each token of ``union``, with a bit for each member.
_CONTENT_FIELDS = {
    "members": _INT64_LIST,
    "sizes": _INT64_LIST,
    "copies": _INT64_LIST,
    "union": pa.binary(),
    "bitmap": pa.binary(),
}
# Size bounds per token: the smallest member with it in its prefix, and the largest set that any such member can match.
_CELL_FIELDS = {"token": _INT64_LIST, "smallest": _INT64_LIST, "reach": _INT64_LIST}
_GROUP_SCHEMA = pa.schema(
    {"group": pa.int64(), "family": pa.int64(), **_CONTENT_FIELDS, **_CELL_FIELDS}
)
_LINK_SCHEMA = pa.schema(
    {"text_id": _INT64_LIST, "root": _INT64_LIST, "links": _INT64_LIST}
)


@dataclass(frozen=True)
class GroupLimits:
    """Maximum number of sets and tokens per group. A set that exceeds the token limit gets its own group."""

    sets: int = 256
    tokens: int = 2**18


def _batch_similar_sets(
    sets: Iterable[dict], limits: GroupLimits
) -> Iterator[list[dict]]:
    """Batch consecutive sets that share at least half their tokens with the first set in the batch."""
    batch, token_count = [], 0
    for row in sets:
        tokens = row["tokens"] = np.frombuffer(row["tokens"], np.int64)
        if batch:
            first_tokens = batch[0]["tokens"]
            fits = (
                len(batch) < limits.sets
                and token_count + len(tokens) <= limits.tokens
                and row["family"] == batch[0]["family"]
            )
            if not fits or 2 * len(
                np.intersect1d(first_tokens, tokens, assume_unique=True)
            ) < max(len(first_tokens), len(tokens)):
                yield batch
                batch, token_count = [], 0
        batch.append(row)
        token_count += len(tokens)
    if batch:
        yield batch


def _build_group(batch: list[dict], threshold: Fraction) -> dict:
    numerator, denominator = threshold.as_integer_ratio()
    sizes, lengths = np.array([(row["size"], len(row["tokens"])) for row in batch]).T
    member_idx = np.repeat(np.arange(len(batch)), lengths)
    union, token_idx = np.unique(
        np.concatenate([row["tokens"] for row in batch]), return_inverse=True
    )
    membership = np.zeros((len(union), len(batch)), bool)
    membership[token_idx, member_idx] = True

    # Prefix filter: two sets overlap in at most their rarest shared token and the tokens after it.
    remaining = np.cumsum(lengths)[member_idx] - np.arange(len(member_idx))
    in_prefix = remaining * denominator >= sizes[member_idx] * numerator
    token_idx = token_idx[in_prefix]
    remaining = remaining[in_prefix]
    set_size = sizes[member_idx[in_prefix]]
    min_member_size = np.full(len(union), sizes.max())
    max_match_size = np.zeros(len(union), np.int64)
    np.minimum.at(min_member_size, token_idx, set_size)
    np.maximum.at(
        max_match_size,
        token_idx,
        remaining * (numerator + denominator) // numerator - set_size,
    )
    is_indexed = max_match_size > 0
    return {
        "group": batch[0]["text_id"],
        "family": (
            batch[0]["text_id"] if batch[0]["family"] is None else batch[0]["family"]
        ),
        "members": [row["text_id"] for row in batch],
        "sizes": sizes.tolist(),
        "copies": [row["copies"] for row in batch],
        "union": union.tobytes(),
        "bitmap": np.packbits(membership, axis=1).tobytes(),
        "token": union[is_indexed],
        "smallest": min_member_size[is_indexed],
        "reach": max_match_size[is_indexed],
    }


def _filter_candidates(
    group: dict, shared_idx: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return shared-token bits, ids, sizes and copy counts of members that overlap the other group's union enough."""
    member_stats = np.array([group["members"], group["sizes"], group["copies"]])
    bitmap = np.frombuffer(group["bitmap"], np.uint8).reshape(
        -1, (member_stats.shape[1] + 7) // 8
    )
    membership = np.unpackbits(bitmap[shared_idx], axis=1, count=member_stats.shape[1])
    is_candidate = (
        membership.sum(axis=0, dtype=np.int64) * threshold.denominator
        >= member_stats[1] * threshold.numerator
    )
    return membership[:, is_candidate], *member_stats[:, is_candidate]


def _find_links(left: dict, right: dict | None, threshold: Fraction) -> Iterator[dict]:
    """Find similar pairs between two groups, or within one, and yield per-member link counts and component roots."""
    unions = [
        np.frombuffer(group["union"], np.int64) for group in (left, right or left)
    ]
    _, left_idx, right_idx = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    left_bits, left_ids, left_sizes, left_copies = _filter_candidates(
        left, left_idx, threshold
    )
    if not len(left_ids):
        return
    right_bits, right_ids, right_sizes, right_copies = _filter_candidates(
        right or left, right_idx, threshold
    )

    overlaps = np.zeros((len(left_ids), len(right_ids)), np.int64)
    for start in range(0, len(left_idx), _TOKENS_PER_BATCH):
        a, b = (
            bits[start : start + _TOKENS_PER_BATCH].astype(np.float32)
            for bits in (left_bits, right_bits)
        )
        overlaps += (a.T @ b).astype(np.int64)
    is_similar = (
        overlaps * threshold.denominator
        >= (left_sizes[:, None] + right_sizes - overlaps) * threshold.numerator
    )
    rows, columns = np.nonzero(is_similar if right else np.triu(is_similar, 1))
    if len(rows):
        nodes, roots = find_component_roots(left_ids[rows], right_ids[columns])
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts, nodes.searchsorted(left_ids)[rows], right_copies[columns]
        )
        np.add.at(
            link_counts, nodes.searchsorted(right_ids)[columns], left_copies[rows]
        )
        yield {"text_id": nodes, "root": roots, "links": link_counts}


class TokenGroupMatrix:
    """Groups of rows from ``build_shared_shingle_sets``, staged with their token unions.

    Sets with the same non-null ``family`` (the ``text_id`` of one of them) are known to be connected. They are grouped
    separately from other sets, and their groups are never paired with one another.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, limits: GroupLimits):
        def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = (
                _build_group(members, threshold)
                for members in _batch_similar_sets(iter_rows(batches), limits)
            )
            return batch_rows(
                groups,
                _GROUP_SCHEMA,
                lambda group: 2 * len(group["union"]) + len(group["bitmap"]),
            )

        # Range partitioning by MinHash signature co-locates similar sets and spreads a large cluster over many tasks.
        sort_keys = ["family", "signature", "text_id"]
        sorted_sets = (
            sets.select(*sort_keys, "size", "copies", "tokens")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(sort_keys)
        )
        self.threshold = threshold
        self.groups = stage_bulk(
            sorted_sets.drop("signature").mapInArrow(
                build_groups, from_arrow_schema(_GROUP_SCHEMA)
            )
        )
        self.cells = self.groups.select(
            "group", "family", F.inline(F.arrays_zip(*_CELL_FIELDS))
        )

    def candidate_pairs(self) -> DataFrame:
        """Return every pair of groups from different families that may contain similar sets."""
        family_counts = self.cells.groupBy("token", "family").count()
        largest_family = F.max_by("family", F.struct("count", "family"))
        token_stats = family_counts.groupBy("token").agg(
            largest_family.alias("main"), F.count("*").alias("families")
        )
        cells = stage_bulk(
            join_lookup(
                self.cells,
                token_stats.where("families > 1").drop("families"),
                ["token"],
                "inner",
            )
        )
        # Every pair includes a family other than the token's largest, so the probe side can omit the largest.
        cell = F.struct("group", "family", "smallest", "reach")
        probe_cells = cells.where("family != main").select("token", cell.alias("a"))
        candidates = tiled_join(
            probe_cells, cells.select("token", cell.alias("b")), ["token"]
        )
        candidates = candidates.where(
            "a.family != b.family AND a.smallest <= b.reach AND b.smallest <= a.reach"
        )
        return candidates.selectExpr(
            "least(a.group, b.group) AS a", "greatest(a.group, b.group) AS b"
        ).distinct()

    def likely_pairs(self) -> DataFrame:
        """Pair each group with a few hubs (the lowest group id per token), which tends to connect large clusters."""
        hubs = self.cells.groupBy("token").agg(F.min("group").alias("hub"))
        hub_counts = (
            join_lookup(self.cells, hubs, ["token"])
            .where("group != hub")
            .groupBy("group", "hub")
            .count()
        )
        top_hubs = top_n_per_key(
            hub_counts, ["group"], [F.desc("count"), "hub"], _HUBS_PER_GROUP, "choice"
        )
        return top_hubs.selectExpr("hub AS a", "group AS b")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify similarity within each group and across the group ``pairs``.

        Each comparison produces one row per linked set: its ``text_id``, its component ``root``, and its number of
        ``links`` in that comparison, counting every copy of a matching text.
        """
        threshold = self.threshold

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            link_rows = (
                links
                for row in iter_rows(batches)
                for links in _find_links(row["left"], row["right"], threshold)
            )
            return batch_rows(
                link_rows, _LINK_SCHEMA, lambda links: 3 * links["root"].nbytes
            )

        def select_contents(join_key: str, alias: str) -> DataFrame:
            return self.groups.select(
                F.col("group").alias(join_key), F.struct(*_CONTENT_FIELDS).alias(alias)
            )

        inter_group = (
            pairs.join(select_contents("a", "left"), "a")
            .join(select_contents("b", "right"), "b")
            .select("left", "right")
        )
        intra_group = (
            select_contents("a", "left").where("size(left.members) > 1").select("left")
        )
        verified = inter_group.unionByName(
            intra_group, allowMissingColumns=True
        ).mapInArrow(verify_pairs, from_arrow_schema(_LINK_SCHEMA))
        return stage_bulk(verified.select(F.inline(F.arrays_zip(*_LINK_SCHEMA.names))))

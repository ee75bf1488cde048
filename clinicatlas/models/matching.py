"""Record matching: predict whether two records refer to the same hospital, trained on manually labelled pairs.

All features are symmetric, so the order of the records in a pair does not matter. A field that is
missing from either record produces a neutral feature value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.contacts import (
    normalize_email,
    normalize_phone,
    extract_host,
)
from clinicatlas.functions.geo import (
    haversine_miles,
    has_valid_coordinates,
    parse_decimal,
)
from clinicatlas.functions.text import (
    first_match,
    normalize_alphanumeric,
    distinct_words,
)
from clinicatlas.models.training import (
    ProbabilityModel,
    fit_probability_model,
    split_by_id,
    with_score,
)
from clinicatlas.operators.facilities import deduplicate_records
from clinicatlas.operators.joins import join_lookup
from clinicatlas.schemas import NA_PLACEHOLDER
from clinicatlas.sources.scratch import materialize

_EXACT_MATCH_FIELDS = (
    "name",
    "first_word",
    "house_no",
    "phone",
    "email",
    "host",
    "website",
    "practice",
    "hours",
    "mission",
)
_FUZZY_MATCH_FIELDS = ("name", "first_word", "address")
_OVERLAP_FIELDS = ("name_words", "staff", "species", "social")


def _comparison_profile() -> Column:
    """Build a struct of a record's fields, normalized for comparison. Long values are hashed."""

    def null_if_placeholder(field: str) -> Column:
        return F.expr(f"nullif({field}, '{NA_PLACEHOLDER}')")

    name_words = F.array_remove(distinct_words(null_if_placeholder("name")), "the")
    normalized_fields = {
        "name": normalize_alphanumeric(null_if_placeholder("name")),
        "name_words": name_words,
        "first_word": F.get(name_words, 0),
        "address": normalize_alphanumeric(null_if_placeholder("address")),
        "house_no": first_match("address", "([0-9]+)"),
        "phone": normalize_phone("phone"),
        "email": normalize_email("email"),
        "host": extract_host("website"),
        "website": F.lower(null_if_placeholder("website")),
        "practice": null_if_placeholder("practice"),
        "hours": F.expr("if(size(hospital_hours) > 0, xxhash64(hospital_hours), NULL)"),
        "mission": F.expr(
            f"if(mission != '{NA_PLACEHOLDER}', xxhash64(mission), NULL)"
        ),
        "staff": F.expr(
            "transform(veterinarians, vet -> xxhash64(lower(trim(substring_index(vet, ',', 1)))))"
        ),
        "species": F.expr(
            "transform(species_treated, species -> xxhash64(lower(trim(species))))"
        ),
        "social": F.expr("transform(social_media, link -> xxhash64(link.value))"),
        "lat": parse_decimal("latitude"),
        "lng": parse_decimal("longitude"),
    }
    return F.struct(*(column.alias(name) for name, column in normalized_fields.items()))


def _pair_features() -> list[Column]:
    """Return similarity features for profiles ``a`` and ``b``: positive if similar, 0 if either value is missing."""
    similarity_exprs = [
        *(f"double(a.{name} = b.{name})" for name in _EXACT_MATCH_FIELDS),
        *(
            f"1 - try_divide(levenshtein(a.{name}, b.{name}), greatest(length(a.{name}), length(b.{name})))"
            for name in _FUZZY_MATCH_FIELDS
        ),
        *(
            f"""if(size(a.{name}) > 0 AND size(b.{name}) > 0,
                   size(array_intersect(a.{name}, b.{name})) / size(array_union(a.{name}, b.{name})), NULL)"""
            for name in _OVERLAP_FIELDS
        ),
    ]
    both_geocoded = has_valid_coordinates("a.lat", "a.lng") & has_valid_coordinates(
        "b.lat", "b.lng"
    )
    miles = F.when(both_geocoded, haversine_miles("a.lat", "a.lng", "b.lat", "b.lng"))
    proximity_scores = [F.exp(-miles / scale) for scale in (0.02, 10.0)]
    return [
        F.coalesce(similarity - 0.5, F.lit(0.0))
        for similarity in (*map(F.expr, similarity_exprs), *proximity_scores)
    ]


def build_pair_examples(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Build examples with ``same_facility``, ``split`` and ``evidence`` for pairs where both records exist."""
    record_ids = pairs.selectExpr(
        "explode(array(record_id_a, record_id_b)) AS record_id"
    ).distinct()
    profiles = join_lookup(records, record_ids, ["record_id"], "left_semi").select(
        "record_id", _comparison_profile().alias("profile")
    )
    profiles = materialize(deduplicate_records(profiles))
    for side in "ab":
        pairs = join_lookup(
            pairs,
            profiles.toDF(f"record_id_{side}", side),
            [f"record_id_{side}"],
            "inner",
        )
    return pairs.select(
        "pair_id",
        "same_facility",
        split_by_id("pair_id", "same_facility IS NULL", test_every=5).alias("split"),
        F.array(*_pair_features()).alias("evidence"),
    )


def fit(examples: DataFrame) -> ProbabilityModel:
    """Fit the matching model on the train split from ``build_pair_examples``."""
    return fit_probability_model(examples, "same_facility", len(_pair_features()))


def score_pairs(model: ProbabilityModel, examples: DataFrame) -> DataFrame:
    """Add the match probability as ``score`` and the boolean ``predicted`` label."""
    return with_score(model, examples).withColumn("predicted", F.col("score") >= 0.5)


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with precision, recall and accuracy on the test split."""
    return scored.filter("split = 'test'").selectExpr(
        "count(*) AS test_pairs",
        "try_divide(count_if(predicted AND same_facility), count_if(predicted)) AS precision",
        "try_divide(count_if(predicted AND same_facility), count_if(same_facility)) AS recall",
        "avg(int(predicted = same_facility)) AS accuracy",
    )

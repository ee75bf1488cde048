"""Classify a facility's practice type from its name, species, staff, hours and mission."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.text import (
    normalize_text,
    collapse_whitespace,
    distinct_words,
)
from clinicatlas.models.training import PROBABILITY_DECIMALS, split_by_id
from clinicatlas.schemas import NA_PLACEHOLDER

_HASHED_FEATURES = 2**12
# Approximate class limit: fitting a logistic regression holds many copies of its coefficients in memory.
_LOGISTIC_TYPES = 2000


def _feature_tokens() -> Column:
    """Represent a facility as distinct prefixed tokens, such as ``name:emergency`` and ``staff:3``."""

    def capped_count_token(items: Column | str) -> Column:
        return F.array(
            F.least(F.coalesce(F.array_size(items), F.lit(0)), F.lit(10)).cast("string")
        )

    species = F.array_distinct(F.transform("species_treated", normalize_text))
    tokens_by_prefix = {
        "name": distinct_words("name"),
        "species": species,
        "kinds": capped_count_token(species),
        "staff": capped_count_token("veterinarians"),
        "degree": distinct_words(
            F.expr(
                "concat_ws(' ', transform(veterinarians, vet -> regexp_extract(vet, '(?s),(.*)')))"
            )
        ),
        "hours": F.transform(
            "hospital_hours.value",
            lambda hours: F.lower(collapse_whitespace(hours, "")),
        ),
        "mission": distinct_words("mission"),
    }

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return F.coalesce(
            F.transform(tokens, lambda token: F.concat_ws(":", F.lit(prefix), token)),
            F.array(),
        )

    return F.array_distinct(
        F.concat(
            *(add_prefix(prefix, tokens) for prefix, tokens in tokens_by_prefix.items())
        )
    )


def build_facility_examples(facilities: DataFrame) -> DataFrame:
    """Build one example per facility with its ``practice`` label, ``split`` and feature tokens (``clues``)."""
    split = split_by_id(
        "record_id", f"nvl(practice, '') IN ('', '{NA_PLACEHOLDER}')", test_every=5
    )
    return facilities.select(
        "record_id", "practice", split.alias("split"), _feature_tokens().alias("clues")
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on hashed tokens. Return None if the train split is empty.

    Raises ``ValueError`` if there are too many practice types for one model; types are never dropped.
    """
    train = examples.filter("split = 'train'")
    practice_types = sorted(
        row.practice
        for row in train.select("practice").distinct().take(_LOGISTIC_TYPES + 1)
    )
    if len(practice_types) > _LOGISTIC_TYPES:
        raise ValueError(
            f"There are more than {_LOGISTIC_TYPES} practice types; map them to fewer before learning."
        )
    if not practice_types:
        return None
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    labelled = train.withColumn(
        "label", F.array_position(F.lit(practice_types), F.col("practice")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.003, standardization=False, maxIter=15
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=practice_types
    )
    return PipelineModel(
        [hashing_tf, estimator.fit(hashing_tf.transform(labelled)), label_converter]
    )


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` practice type and its ``confidence``. Both are null if ``model`` is None."""
    passthrough_columns = ["record_id", "practice", "split"]
    if model is None:
        return examples.selectExpr(
            *passthrough_columns,
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )
    confidence = F.round(
        F.array_max(vector_to_array("probability")), PROBABILITY_DECIMALS
    ).alias("confidence")
    return model.transform(examples).select(
        *passthrough_columns, "predicted", confidence
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on the test split."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_facilities", "avg(int(predicted = practice)) AS accuracy"
    )

"""Word-level language identification, with span labels for code-switched text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clinicatlas.llm.batches import slice_by_bytes, split_words
from clinicatlas.llm.crf import LanguageCrf, fit_crf
from clinicatlas.llm.frames import ASCII_WHITESPACE, sanitize_text, row_struct
from clinicatlas.operators.sequences import top_n_per_key

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 400
WORDS_PER_DOC = 100
# A document in which no language reaches this share is rejected. An even mix of two languages still passes.
MIN_SCORE = 0.4

_MAX_LANGUAGES = 500
_TRAINING_WORD_CHARS = 100
# Divided by the number of languages to get the bytes of text per inference batch.
_LABEL_BYTES = 20 * 2**20

_SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "words": pa.int64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_spans": pa.list_(_SPAN_TYPE),
    }
)


def train_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    words_per_doc: int = WORDS_PER_DOC,
    seed: int = 0,
) -> LanguageCrf:
    """Fit the model on a bounded, stratified sample of the ``text`` and ``lang`` columns.

    Up to ``docs_per_language`` distinct texts per language are sampled by hash. Each contributes up to
    ``words_per_doc`` words, evenly spaced across the text. Rows with no language label or no letters do not contribute
    to training. An implausibly high number of languages suggests the wrong column was used and raises ``ValueError``.
    """
    labelled_docs = labelled_docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    hashed = labelled_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1) / float(2**63)
    )
    lang_counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values.")
    if not lang_counts:
        return fit_crf([])

    # Pre-filter during the scan to roughly twice the required sample size.
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in lang_counts
            for x in (lang, 2 * docs_per_language / max(count, 1))
        )
    )
    words = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[^{ASCII_WHITESPACE}]{{1,{_TRAINING_WORD_CHARS}}}"), 0
    )
    candidates = hashed.where(F.col("draw") <= fractions[F.col("lang")]).select(
        "lang", "draw", words.alias("words")
    )
    stride = f"int(ceil(size(words) / {words_per_doc}))"
    candidates = candidates.withColumn(
        "words", F.expr(f"filter(words, (word, place) -> place % {stride} = 0)")
    )
    sample = top_n_per_key(
        candidates.dropDuplicates(["lang", "draw"]),
        ["lang"],
        ["draw"],
        docs_per_language,
        "number",
    )
    rows = (
        sample.toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
        .to_pylist()
    )
    return fit_crf([(row["lang"], row["words"]) for row in rows], seed)


def _predict_languages(texts: pa.Array, model: LanguageCrf) -> pa.Array:
    words = split_words(texts)
    if not model.languages or not len(words.ids):
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    marginals, has_letter = model.label(words)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    prob_mass = np.stack(
        [
            np.bincount(text_idx, probs * has_letter, len(texts))
            for probs in marginals.T
        ],
        axis=1,
    )
    total_mass = prob_mass.sum(axis=1)
    is_determined = total_mass > 0
    text_labels = np.where(
        is_determined, prob_mass.argmax(axis=1), len(model.languages)
    )

    word_labels = np.where(
        is_determined[text_idx], marginals.argmax(axis=1), len(model.languages)
    )
    span_starts = np.flatnonzero(
        np.append(
            True,
            (word_labels[1:] != word_labels[:-1]) | (text_idx[1:] != text_idx[:-1]),
        )
    )
    columns = [
        lang_names.take(word_labels[span_starts]),
        span_starts - words.offsets[text_idx[span_starts]],
        np.diff(span_starts, append=len(word_labels)),
    ]
    spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    spans = pa.ListArray.from_arrays(
        span_starts.searchsorted(words.offsets).astype(np.int32), spans
    )
    score = prob_mass.max(axis=1) / np.where(is_determined, total_mass, 1)
    return pa.StructArray.from_arrays(
        [lang_names.take(text_labels), score, spans], fields=list(_PREDICTION_TYPE)
    )


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, predicted solely from each row's full ``text``.

    ``score`` is the expected fraction of words in ``lang_pred``, counting only words that contain a letter. Ties are
    broken by language name, ascending. ``lang_spans`` lists runs of words with the same most likely language, as
    ``lang``, ``first_word`` (zero-based) and ``words``. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Rows are labelled independently without a shuffle, so duplicates get
    the same result. Existing columns with these three names are replaced; all others are preserved. Empty input returns
    no rows.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_udf(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, _LABEL_BYTES // max(len(model.languages), 4))
        return pa.concat_arrays(
            [
                pa.array([], _PREDICTION_TYPE),
                *(_predict_languages(texts[row_slice], model) for row_slice in slices),
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and label texts twice.
    prediction = predict_udf.asNondeterministic()(sanitize_text())
    scored_docs = docs.select(
        row_struct(docs, *_PREDICTION_TYPE.names).alias("row"),
        prediction.alias("verdict"),
    )
    return scored_docs.select("row.*", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only rows with no letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_docs = identify_languages(
        docs.select("text", row_struct(docs).alias("document")), model
    )
    return scored_docs.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")

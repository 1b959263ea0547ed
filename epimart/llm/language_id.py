"""Language identification by kernel ridge regression on a string kernel.

A one-vs-rest regression is fitted for each language. The Nyström method restricts them to the
span of a few landmark texts, so fitting reduces to summing small matrices across partitions. The
landmarks are then combined into one weight matrix, and scoring is a map-side matrix product per
batch, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from epimart.functions.frames import lookup
from epimart.llm.frames import as_bytes, limit_arrow_batch_size
from epimart.llm.tasks.string_kernel import (
    CharNgramHasher,
    compute_normal_equations,
    predict,
    unpack_unit_columns,
)
from epimart.runtime import materialize


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of hashed n-gram weights per language."""

    spectrum: CharNgramHasher
    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 3000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    hasher: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns of ``docs``.

    About ``texts_per_language`` texts per language are sampled by hash, then deduplicated.
    Landmarks are split evenly across languages, with at least one each. Rows with no label or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(col("lang").isNotNull())
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    fractions = {lang: texts_per_language / n for lang, n in lang_counts.items()}
    uniform_hash = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sample = materialize(
        labelled.filter((uniform_hash < lookup(fractions, col("lang"))) & _has_letter())
        .select("lang", as_bytes(col("text")).alias("text"))
        .distinct()
    )
    landmark_rows = _select_landmarks(
        sample, max(1, n_landmarks // max(1, len(lang_counts))), hasher
    )
    if not landmark_rows:
        return LanguageModel(
            hasher, [], np.zeros((1 << hasher.hash_bits, 0), np.float32)
        )

    languages = sorted({lang for lang, _ in landmark_rows})
    landmarks = [bits for _, bits in landmark_rows]
    sums = _sum_normal_equations(sample, hasher, landmarks, languages)
    gram, targets = np.hsplit(sums, [len(landmarks)])
    landmark_matrix = unpack_unit_columns(landmarks)
    # Use least squares because near-duplicate landmarks can make the system singular.
    dual_coef = np.linalg.lstsq(
        gram + ridge * (landmark_matrix.T @ landmark_matrix), targets, rcond=1e-10
    )[0]
    return LanguageModel(
        hasher, languages, landmark_matrix @ dual_coef.astype(np.float32)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its normalized ``score``, from 0 to 1.

    Only ``text`` is read. The result is ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages. Ties are broken alphabetically. Long texts are not truncated,
    and duplicate rows get the same score. Existing columns with the output names are replaced.
    Empty input returns no rows.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_pair_score: float = 0.75,
    min_chars_to_score: int = 200,
) -> DataFrame:
    """Keep documents that contain letters and are written in one or two of the model's languages.

    The top language must reach ``min_score``, or the top two combined ``min_pair_score``, so that
    texts with long foreign quotations are kept. The check is skipped for lack of evidence if a text
    has fewer than ``min_chars_to_score`` code points or the model has no languages. Texts that are
    null or have no letters are always dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    prediction = _predict_language(docs, model)
    is_confident = (prediction["score"] >= min_score) | (
        prediction["pair_score"] >= min_pair_score
    )
    return docs_with_letters.filter(
        is_confident | (length("text") < min_chars_to_score)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    hasher = model.spectrum
    languages = model.languages
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    predict_udf = arrow_udf(
        lambda texts: predict(texts, hasher, weights_bc.value, languages),
        "lang_pred string, score double, pair_score double",
    )
    return predict_udf(as_bytes(col("text")))


def _select_landmarks(
    sample: DataFrame, per_language: int, hasher: CharNgramHasher
) -> list[tuple[str, bytes]]:
    """Select landmarks and return the language and fixed-size packed presence vector of each."""
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    )
    pack_udf = arrow_udf(lambda texts: hasher.packed(texts), "binary")
    landmarks = sample.withColumn("place", row_number).filter(
        col("place") <= per_language
    )
    rows = landmarks.select("lang", pack_udf("text")).collect()
    return sorted((lang, bytes(bits)) for lang, bits in rows)


def _sum_normal_equations(
    sample: DataFrame,
    hasher: CharNgramHasher,
    landmarks: list[bytes],
    languages: list[str],
) -> np.ndarray:
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(landmarks)
    partial_sums = sample.coalesce(4 * len(languages)).mapInArrow(
        lambda batches: compute_normal_equations(
            batches, hasher, landmarks_bc.value, languages
        ),
        "landmark long, sums array<double>",
    )
    cells = (
        partial_sums.select("landmark", posexplode("sums").alias("column", "share"))
        .groupBy("landmark", "column")
        .agg(F.sum("share").alias("total"))
        .toArrow()
    )
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    sums[cells["landmark"].to_numpy(), cells["column"].to_numpy()] = cells[
        "total"
    ].to_numpy()
    return sums

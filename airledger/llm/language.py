"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams. A prediction is rejected if
the distance to the nearest centroid is an outlier relative to training texts of the same language
and similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, struct

from airledger.llm.corpus import sample_per_group, texts, sanitize_text
from airledger.llm.kernels import arrays, profiles
from airledger.session import limit_arrow_batch_size

UNDETERMINED = "und"

# All centroids are shipped to every task, at 128 kB each.
MAX_CENTROIDS = 1024

# Texts are bucketed into power-of-two length bands: 1, 2-3, 4-7 letters, and so on.
_N_BANDS = 32
_MIN_TEXTS_PER_BAND = 8

# A band's threshold is Tukey's lower outer fence, clipped to these fractions of its median cosine.
_OUTLIER_FENCE_FACTOR = 3.0
_THRESHOLD_RATIO_BOUNDS = (0.1, 0.6)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    For each row of ``centroids``, ``languages`` holds its label and ``floors`` holds its minimum
    accepted cosine similarity per length band.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def _nearest(self, text: Column) -> Column:
        idf, centroids = self.idf, self.centroids

        @arrow_udf("centroid bigint, cosine double, n_letters bigint")
        def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return profiles.find_nearest_centroids(batches, idf, centroids)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return find_nearest_centroid.asNondeterministic()(text)

    def _measured(self, docs: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        scored = docs.select(
            struct("*").alias("document"), self._nearest(sanitize_text()).alias("n")
        )
        return scored.select(
            "document",
            "n.*",
            lit(self.languages)[col("n.centroid")].alias("nearest"),
            expr("length(bin(n.n_letters)) - 1 AS band"),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language using only its ``text``.

        Returns ``doc_id``, ``lang_pred``, the cosine similarity as ``score``, a ``rejected`` flag,
        and the input row as the struct ``document``. Rejected texts are still labelled with the
        nearest language, and ties are broken alphabetically. Texts that are null or contain no
        letters are labelled ``und``, score 0 and are rejected.
        """
        threshold = lit(self.floors.ravel())[col("centroid") * _N_BANDS + col("band")]
        return self._measured(docs).select(
            col("document.doc_id").cast("long").alias("doc_id"),
            expr(f"if(n_letters > 0, nearest, '{UNDETERMINED}') AS lang_pred"),
            expr("least(round(cosine, 5), 1D) AS score"),
            ((col("n_letters") == 0) | (col("cosine") < threshold)).alias("rejected"),
            "document",
        )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    partial_counts = examples.select("text").mapInArrow(
        profiles.document_frequencies, "feature bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    counts = np.zeros(profiles.N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(
    examples: DataFrame, idf: np.ndarray, n_clusters: int, sample_size: int
) -> pa.Table:
    sample = sample_per_group(examples, "lang", ["doc_id", "text"], sample_size)
    vectors = sample.select("lang", "draw", "text").mapInArrow(
        partial(profiles.vectorise, idf=idf),
        "lang string, draw double, features array<int>, weights array<float>",
    )
    centroids = vectors.groupBy("lang").applyInArrow(
        lambda group: profiles.cluster(group, n_clusters),
        "lang string, centroid array<float>",
    )
    return centroids.toArrow().sort_by("lang")


def _fill_band_thresholds(band_stats: list) -> np.ndarray:
    """Compute a rejection threshold for every length band.

    Sparse bands use the threshold of the nearest well-sampled band, halved for each band they lie
    below it.
    """
    min_texts = min(_MIN_TEXTS_PER_BAND, max(band.n_texts for band in band_stats))
    fitted_thresholds = {}
    for band in band_stats:
        q1, median, q3 = band.quartiles
        if band.n_texts >= min_texts:
            fitted_thresholds[band.band] = np.clip(
                q1 - _OUTLIER_FENCE_FACTOR * (q3 - q1),
                *np.dot(_THRESHOLD_RATIO_BOUNDS, median),
            )
    thresholds = np.zeros(_N_BANDS)
    for band in range(_N_BANDS):
        _, nearest_band = min(
            (abs(band - fitted_band), fitted_band) for fitted_band in fitted_thresholds
        )
        thresholds[band] = fitted_thresholds[nearest_band] / 2 ** max(
            nearest_band - band, 0
        )
    # Relax thresholds for small samples, which lie closer to their centroid than unseen texts will.
    return thresholds * min_texts / _MIN_TEXTS_PER_BAND


def _fit_cosine_thresholds(model: LanguageModel, examples: DataFrame) -> np.ndarray:
    """Fit rejection thresholds by language and length band, returning one row per centroid.

    Rounding the cosines limits the exact percentile's state to about 1,000 counters per band.
    """
    quartiles = expr(
        "percentile(round(cosine, 3), array(0.25, 0.5, 0.75)) AS quartiles"
    )
    grouped_scores = model._measured(examples.select("text")).groupBy("nearest", "band")
    stats_by_language: dict[str, list] = {}
    for band in grouped_scores.agg(count("*").alias("n_texts"), quartiles).collect():
        stats_by_language.setdefault(band.nearest, []).append(band)
    thresholds = {
        language: _fill_band_thresholds(band_stats)
        for language, band_stats in stats_by_language.items()
    }
    return np.array(
        [thresholds.get(language, np.zeros(_N_BANDS)) for language in model.languages]
    )


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Centroids are fitted on at most ``sample_per_language`` texts per language. N-gram document
    frequencies and rejection thresholds use all training texts, including duplicate rows. With no
    training data, the model predicts ``und`` for every text and rejects only those without
    letters. Raises `ValueError` if more than `MAX_CENTROIDS` centroids would be required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = texts(docs, col("lang").cast("string"))
    examples = examples.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    n_languages = docs.select("lang").dropna().distinct().count()
    if n_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages would need over {MAX_CENTROIDS} centroids"
        )
    idf = _compute_idf(examples)
    centroid_table = _fit_centroids(
        examples, idf, centroids_per_language, sample_per_language
    )
    if not len(centroid_table):
        zero_centroid = np.zeros((1, profiles.N_FEATURES), np.float32)
        return LanguageModel(
            idf, zero_centroid, [UNDETERMINED], np.zeros((1, _N_BANDS))
        )
    centroids = arrays.flatten(centroid_table["centroid"]).reshape(
        len(centroid_table), -1
    )
    model = LanguageModel(
        idf, centroids, centroid_table["lang"].to_pylist(), np.zeros((0, _N_BANDS))
    )
    return replace(model, floors=_fit_cosine_thresholds(model, examples))

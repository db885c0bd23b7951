"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs over hashed byte n-grams of the full text. A
within-family classifier is trained only on its two languages, so its weights focus on the features
that distinguish them. Each classifier is trained in a single task, on a bounded sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, floor, log

from fraudprep.errors import InputError
from fraudprep.functions.draws import random_fraction
from fraudprep.llm.texts import (
    WorkerSingleton,
    apply_per_row,
    sanitized_text,
    with_struct_fields,
)
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.dedup import top_n_per_key
from fraudprep.sources.tables import create_small_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

FEATURE_BITS = 13
# At 32 KiB of weights per classifier, this caps the model size at 64 MiB.
MAX_CLASSIFIERS = 2048
SVM_COST = 10.0
MAX_EPOCHS = 100
TOLERANCE = 0.01
# Chosen so that a text exactly on the SVM margin gets a confidence of 0.95.
CONFIDENCE_SLOPE = 3.0

_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_NGRAM_BATCH_SIZE = 1 << 14
_SAMPLING_BIN_RATIO = 1.1
_CLASSIFIER_KEY_SCHEMA = "family string, first string, second string"


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family, and the weights of each pairwise classifier.

    ``machines`` is keyed by ``(family, first, second)``, where ``family`` is None for classifiers
    that separate two families. A positive margin predicts ``first``, which sorts before ``second``.
    """

    families: dict[str, list[str]]
    machines: dict[tuple[str | None, str, str], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_texts: int = 1000,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        At most ``sample_texts`` distinct texts are sampled per language and per family. Sampling
        uses a hash of the text, so duplicates and row order do not affect the result.
        """
        spark = docs.sparkSession
        labelled = docs.select("lang", sanitized_text().alias("text"))
        labelled = labelled.filter(col("lang").isNotNull() & _has_letter(col("text")))
        labelled = labelled.withColumn(
            "draw", random_fraction("text", 0, "language sample")
        )
        thresholds = dict(
            _compute_sampling_thresholds(labelled, sample_texts).take(
                MAX_CLASSIFIERS + 2
            )
        )

        family_by_lang = {
            lang: family for family, langs in families.items() for lang in langs
        }
        langs_by_family = {}
        for lang in sorted(thresholds):
            langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
        label_sets = {None: sorted(langs_by_family), **langs_by_family}
        pairs = [
            (key, *pair)
            for key, labels in label_sets.items()
            for pair in combinations(labels, 2)
        ]
        if len(pairs) > MAX_CLASSIFIERS:
            raise InputError(
                f"over {MAX_CLASSIFIERS} machines needed; group languages into families"
            )

        lang_lookup = (
            (lang, family_by_lang.get(lang, lang), threshold)
            for lang, threshold in thresholds.items()
        )
        lang_lookup = create_small_df(
            spark, lang_lookup, "lang string, family string, last_draw double"
        )
        candidates = labelled.join(broadcast(lang_lookup), "lang").filter(
            "draw <= last_draw"
        )
        candidates = candidates.dropDuplicates(["lang", "draw"])
        sample = checkpoint(top_n_per_key(candidates, ["lang"], ["draw"], sample_texts))
        class_samples = _select_class_samples(sample, sample_texts)
        return cls(
            langs_by_family,
            _collect_classifier_weights(
                _fit_pairwise_classifiers(class_samples, pairs)
            ),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``family_pred`` and ``score`` columns, using only ``text``.

        The score ranges from 0 to 1 and increases with the predicted class's smallest margin in
        each stage; it is not a calibrated probability. Ties are broken by the larger sum of
        margins, then alphabetically. Null texts and texts without letters get ``und`` with score 0,
        as does every text if the model is empty.
        """
        classifiers = WorkerSingleton(
            docs.sparkSession, _build_family_classifiers, (self.families, self.machines)
        )

        def predict_language(text: str, has_letter: bool) -> tuple[str, str, float]:
            if not has_letter or not classifiers.get()[None].sides:
                return UNDETERMINED, UNDETERMINED, 0.0
            features = extract_ngram_features(text)
            family, family_confidence = classifiers.get()[None].vote(features)
            lang, lang_confidence = classifiers.get()[family].vote(features)
            return lang, family, family_confidence * lang_confidence

        schema = "lang_pred string, family_pred string, score double"
        text = sanitized_text()
        return with_struct_fields(
            docs, apply_per_row(predict_language, schema, text, _has_letter(text))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        families = create_small_df(
            spark, self.families.items(), "family string, langs array<string>"
        )
        families.write.parquet(f"{path}/families")
        rows = ((*key, weights.tobytes()) for key, weights in self.machines.items())
        create_small_df(
            spark, rows, f"{_CLASSIFIER_KEY_SCHEMA}, weights binary"
        ).write.parquet(f"{path}/machines")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        families = dict(spark.read.parquet(f"{path}/families").collect())
        return cls(
            families,
            _collect_classifier_weights(spark.read.parquet(f"{path}/machines")),
        )


def extract_ngram_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed byte 1- to 4-gram frequencies, as a unit vector."""
    data = f" {text.lower()} \0\0\0".encode()
    ngrams = np.ndarray(len(data) - 3, "<u4", data, 0, (1,))
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        hashes = (
            ngrams[start : start + _NGRAM_BATCH_SIZE].copy() & _NGRAM_MASKS
        ) * _NGRAM_HASH_MULTIPLIERS
        counts += np.bincount(
            hashes.ravel() >> (32 - FEATURE_BITS), minlength=len(counts)
        )
    return np.sqrt(counts.astype(np.float32) / (len(ngrams) * len(_NGRAM_MASKS)))


def fit_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit SVM weights with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(features)
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    hessian_diag = (np.einsum("ij,ij->i", features, features) + ridge).tolist()
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(features)):
            label = int(labels[row])
            gradient = label * float(features[row] @ weights) - 1 + ridge * duals[row]
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights += step * label * features[row]
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights


class _OneVsOneClassifier:
    """Multiclass classifier that votes among the linear SVMs for all pairs of ``labels``."""

    def __init__(self, family: str | None, labels: list[str], weights_by_pair: Mapping):
        self.sides = labels
        self._pairs = np.triu_indices(len(labels), 1)
        weights = [
            weights_by_pair[family, first, second]
            for first, second in combinations(labels, 2)
        ]
        self._weights = np.array(weights, np.float32).reshape(-1, 1 << FEATURE_BITS)

    def vote(self, features: np.ndarray) -> tuple[str, float]:
        margins = np.zeros((len(self.sides), len(self.sides)))
        margins[self._pairs] = self._weights @ features
        margins = margins - margins.T
        winner = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        margins[winner, winner] = np.inf
        return self.sides[winner], 1 / (
            1 + np.exp(-CONFIDENCE_SLOPE * margins[winner].min())
        )


def _build_family_classifiers(
    model: tuple[dict, dict],
) -> dict[str | None, _OneVsOneClassifier]:
    families, weights_by_pair = model
    label_sets = {None: sorted(families), **families}
    return {
        family: _OneVsOneClassifier(family, labels, weights_by_pair)
        for family, labels in label_sets.items()
    }


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_sampling_thresholds(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``draw`` threshold per ``lang`` that selects ``sample_size`` distinct texts.

    The threshold may select about 10% extra. Draws are counted in geometric bins, so even the
    largest language aggregates to a few hundred rows.
    """
    draws = labelled.select("lang", "draw").distinct()
    bins = draws.groupBy("lang", floor(log(_SAMPLING_BIN_RATIO, "draw")))
    bins = bins.agg(count("*").alias("texts"), F.max("draw").alias("draw"))
    preceding_count = expr("sum(texts) OVER (PARTITION BY lang ORDER BY draw) - texts")
    return (
        bins.withColumn("lower", preceding_count)
        .filter(col("lower") < sample_size)
        .groupBy("lang")
        .max("draw")
    )


def _select_class_samples(sample: DataFrame, max_per_family: int) -> DataFrame:
    """Select training texts per language and per family, sampling round-robin within a family."""
    ranked = sample.withColumn(
        "turn", expr("rank() OVER (PARTITION BY lang ORDER BY draw)")
    )
    family_samples = top_n_per_key(ranked, ["family"], ["turn", "lang"], max_per_family)
    return sample.selectExpr(
        "false AS is_family", "lang AS side", "draw", "text"
    ).union(family_samples.selectExpr("true", "family", "draw", "text"))


def _fit_pairwise_classifiers(
    class_samples: DataFrame, pairs: list[tuple]
) -> DataFrame:
    def fit_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
        vectors = (extract_ngram_features(text.as_py()) for text in examples["text"])
        features = np.fromiter(vectors, (np.float32, 1 << FEATURE_BITS), len(examples))
        weights = fit_linear_svm(features, examples["sign"].to_numpy()).tobytes()
        classifier_key = examples.select(["family", "first", "second"])[:1]
        return classifier_key.append_column("weights", [[weights]])

    pair_labels = create_small_df(
        class_samples.sparkSession, pairs, _CLASSIFIER_KEY_SCHEMA
    ).selectExpr(
        "*",
        "family IS NULL AS is_family",
        "stack(2, first, 1, second, -1) AS (side, sign)",
    )
    examples = class_samples.join(broadcast(pair_labels), ["is_family", "side"])
    by_classifier = examples.groupBy("family", "first", "second")
    return by_classifier.applyInArrow(
        fit_classifier, f"{_CLASSIFIER_KEY_SCHEMA}, weights binary"
    )


def _collect_classifier_weights(classifiers: DataFrame) -> dict[tuple, np.ndarray]:
    return {
        tuple(key): np.frombuffer(weights, np.float32)
        for *key, weights in classifiers.collect()
    }

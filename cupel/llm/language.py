"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one voting among linear support vector machines (SVMs) over hashed
character n-grams. The SVM for two related languages is trained on only those two, so its weights
focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.rows import map_rows, pack_columns, sanitize_utf8, unpack_columns
from cupel.operators.ranking import deduplicate
from cupel.sources.literals import literal_rows
from cupel.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels form one additional family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv ms su tl".split(),
}

_MAX_LANGUAGES = 256
_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_PASS = 1 << 18
_MARGIN_SCALE = 4.0
"""Scale for converting margins to confidence scores: a text exactly on an SVM's margin gets 0.98."""


def extract_ngram_features(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the indices and values of a full text's sparse unit vector, or ``None`` if no letters.

    Each run of non-letters is collapsed to one space. Values are the square roots of relative
    n-gram frequencies.
    """
    characters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    if not is_letter.any():
        return None
    code_points = np.where(is_letter, characters.view(np.uint32), np.uint32(32))
    code_points = code_points[is_letter | np.concatenate(([True], is_letter[:-1]))]

    counts = 0
    for start in range(0, len(code_points), _CHARS_PER_PASS):
        chunk = code_points[start : start + _CHARS_PER_PASS + _MAX_NGRAM_LENGTH - 1]
        hashes = [chunk * np.uint32(0x9E3779B1)]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ chunk[offset:]) * np.uint32(0x85EBCA6B))
        features = (
            np.concatenate([h[:_CHARS_PER_PASS] for h in hashes]) >> 32 - _FEATURE_BITS
        )
        counts = counts + np.bincount(features, minlength=1 << _FEATURE_BITS)
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(
        nonzero_counts / nonzero_counts.sum(), dtype=np.float32
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-versus-one voting classifier whose binary SVMs are numbered from ``first_machine``."""

    classes: Sequence[Sequence[str]]
    """The languages in each class."""
    first_machine: int

    def duels(self) -> Iterator[tuple[int, tuple[int, int]]]:
        return enumerate(combinations(range(len(self.classes)), 2), self.first_machine)

    @property
    def machines(self) -> slice:
        num_svms = len(self.classes) * (len(self.classes) - 1) // 2
        return slice(self.first_machine, self.first_machine + num_svms)

    def decide(self, margins: np.ndarray) -> tuple[int, float]:
        """Return the index of the class with the most votes, and its confidence.

        Ties go to the largest minimum pairwise margin, which also determines the confidence.
        """
        margins_by_class = [[] for _ in self.classes]
        for (_, (first, second)), margin in zip(self.duels(), margins.tolist()):
            margins_by_class[first].append(margin)
            margins_by_class[second].append(-margin)
        scores = [
            (sum(m > 0 for m in row), min(row, default=np.inf))
            for row in margins_by_class
        ]
        best = max(scores)
        return scores.index(best), (1 + np.tanh(_MARGIN_SCALE / 2 * best[1])) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, one language classifier per family, and one weight column per SVM."""

    families: OneVsOneClassifier
    members: Sequence[OneVsOneClassifier]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.members or (features := extract_ngram_features(text)) is None:
            return UNDETERMINED, 0.0
        indices, values = features
        family, family_score = self.families.decide(
            values @ self.weights[indices, self.families.machines]
        )
        classifier = self.members[family]
        language, language_score = classifier.decide(
            values @ self.weights[indices, classifier.machines]
        )
        return classifier.classes[language][0], float(family_score * language_score)


def fit_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 1.0,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on at most ``texts_per_language`` distinct full texts per label.

    Each label's texts are hashed into that many buckets and the smallest hash in each is sampled,
    so the model is independent of ids, partitioning and duplicate rows. Rows with a null label or
    no letters are ignored; if none remain, the model predicts ``und`` for every text. Each SVM is
    fitted in a single task. More than 256 labels raise ``ValueError``, to bound the broadcast size.
    """
    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"),
        F.xxhash64(text_column).alias("hash"),
        F.col(text_column).alias("text"),
    ).filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    buckets = labelled.groupBy("label", F.pmod("hash", texts_per_language))
    sample_keys = materialize(
        buckets.agg(F.min("hash").alias("hash")).select("label", "hash")
    )
    labels = [
        label
        for (label,) in sample_keys.select("label").distinct().take(_MAX_LANGUAGES + 1)
    ]
    if len(labels) > _MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {_MAX_LANGUAGES} languages")

    family_classifier, *language_classifiers = classifiers = _build_classifiers(
        sorted(labels), families
    )
    weights = np.zeros((1 << _FEATURE_BITS, classifiers[-1].machines.stop), np.float32)
    if weights.size:
        sampled = labelled.join(
            F.broadcast(sample_keys), ["label", "hash"], "left_semi"
        )
        examples = _build_training_examples(
            deduplicate(sampled, ["label", "hash"], ["text"]), classifiers
        )
        for svm_id, weight_bytes in _fit_binary_svms(examples, cost).collect():
            weights[:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(family_classifier, language_classifiers, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full text.

    Existing columns with those names are replaced. Null texts and texts without letters get ``und``
    and 0. Ties are broken alphabetically by language, and identical texts get identical results.
    """
    predictions = pack_columns(docs, verdict=_predict_language(model, text_column))
    return unpack_columns(
        predictions, lang_pred=F.col("verdict.language"), score=F.col("verdict.score")
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    Chance-level predictions at both stages score 0.25, so the default drops only texts with little
    evidence of a trained language. A model with no languages drops only texts without letters.
    """
    if not model.members:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    predictions = pack_columns(docs, verdict=_predict_language(model, text_column))
    score = F.col("verdict.score")
    return unpack_columns(predictions.filter((score > 0) & (score >= min_score)))


def fit_svm(
    examples: Sequence[tuple], cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a linear SVM to ``(sign, indices, values)`` unit vectors by dual coordinate descent.

    See Hsieh et al., 2008. Class weights are balanced, so both classes have the same total cost.
    """
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = [0.0] * len(examples)
    signs = [sign for sign, _, _ in examples]
    bounds = {sign: cost * len(signs) / (2 * signs.count(sign)) for sign in set(signs)}
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > tolerance:
        largest_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            sign, indices, values = examples[i]
            unclipped_dual = duals[i] + 1 - sign * float(weights.take(indices) @ values)
            if step := min(max(unclipped_dual, 0.0), bounds[sign]) - duals[i]:
                duals[i] += step
                weights[indices] += step * sign * values
                largest_step = max(largest_step, abs(step))
    return weights.astype(np.float32)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return predict(sanitize_utf8(text_column))


def _build_classifiers(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[OneVsOneClassifier]:
    """Return the family classifier for these labels, then one language classifier per family."""
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    labels_by_family = {}
    for label in labels:
        labels_by_family.setdefault(family_by_language.get(label), []).append(label)
    classifiers = [OneVsOneClassifier(list(labels_by_family.values()), 0)]
    for languages in labels_by_family.values():
        classifiers.append(
            OneVsOneClassifier(
                [[language] for language in languages], classifiers[-1].machines.stop
            )
        )
    return classifiers


def _build_training_examples(
    sampled: DataFrame, classifiers: Sequence[OneVsOneClassifier]
) -> DataFrame:
    """Replicate each sampled text for every SVM (``machine``) it trains, with its target ``sign``."""
    assignments = [
        {"label": label, "machine": svm_id, "sign": sign}
        for classifier in classifiers
        for svm_id, class_pair in classifier.duels()
        for class_index, sign in zip(class_pair, (1, -1))
        for label in classifier.classes[class_index]
    ]
    lookup = literal_rows(
        sampled.sparkSession, assignments, "label string, machine int, sign int"
    )
    return sampled.join(F.broadcast(lookup), "label")


def _fit_binary_svms(examples: DataFrame, cost: float) -> DataFrame:
    def fit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for svm_id, svm_rows in groupby(rows, itemgetter(0)):
            vectors = [
                (sign, *features)
                for _, sign, text in svm_rows
                if (features := extract_ngram_features(text))
            ]
            yield svm_id, fit_svm(vectors, cost).tobytes()

    sorted_examples = examples.repartition("machine").sortWithinPartitions(
        "machine", "hash", "label"
    )
    texts = sorted_examples.select(
        "machine", "sign", sanitize_utf8("text").alias("text")
    )
    return map_rows(texts, fit_partition, "machine int, weights binary")

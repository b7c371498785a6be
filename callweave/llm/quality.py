"""A document quality classifier that is co-trained on two views.

The content view uses only text features: characters, words, repetition and layout. The metadata view
uses only the specified columns, such as a page's source, URL and size. Each is first trained on the
labelled sample. In every round both score the remaining documents, and each is then retrained with the
other's high-confidence pseudo-labels (Blum and Mitchell, "Combining Labeled and Unlabeled Data
with Co-Training", 1998). Finally each view is calibrated on out-of-fold predictions for the true labels,
and a logistic regression combines the two calibrated outputs into one score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    rint,
    signum,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from callweave.llm.tasks import append_columns
from callweave.llm.training import (
    LinearModel,
    binary_labels,
    stratified_hash_sample,
    fit_logistic,
    sample_labelled_rows,
    sigmoid,
)
from callweave.llm.words import Chunk, chunk_texts
from callweave.storage.scratch import Measured, materialize

SAMPLE_PER_CLASS = 2_000
ROUNDS = 3
PSEUDO_LABELS_PER_ROUND = 200
CONFIDENCE = 0.95
VIEWS = ("content", "metadata")
METADATA = ("source", "lang", "n_chars")

_CHARACTER_BUCKETS = 160
_WORD_BUCKETS = 64
_TAG_BUCKETS = 256
# Numeric values are binned on a log2 scale at each of these resolutions.
_STEPS_PER_DOUBLING = (0.5, 1, 2)
_USUAL_CHARS = 1_000
_USUAL_FIELDS_PER_LINE = 40
_USUAL_CHARS_PER_FIELD = 6
_FRAME_BYTES = 10
# Features with high variance among good pages are scaled down so they are regularized more strongly.
_WEAK_SCALE = 0.25
_PENALTIES = {"content": 0.01, "metadata": 0.1}
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model that combines them, and per-view pseudo-label counts.

    ``metadata`` lists the input columns of the metadata view.
    """

    views: dict[str, LinearModel]
    combination: LinearModel
    pseudo_labels: dict[str, int]
    metadata: tuple[str, ...]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] | None = None,
    sample_per_class: int = SAMPLE_PER_CLASS,
    rounds: int = ROUNDS,
    pseudo_labels_per_round: int = PSEUDO_LABELS_PER_ROUND,
    confidence: float = CONFIDENCE,
) -> QualityModel | None:
    """Co-train on ``docs`` (``doc_id``, ``text`` and the ``metadata`` columns) and their ``labels``.

    ``metadata`` defaults to the ``METADATA`` columns present in ``docs``. Numbers are binned by magnitude.
    Other values are hashed both whole and word by word, so URLs with the same host share features.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored. At
    most ``sample_per_class`` labelled documents per class are used for fitting. All others can receive a
    pseudo-label: each round, each view labels up to ``pseudo_labels_per_round`` documents per class whose
    probability reaches ``confidence``. Returns ``None`` unless both classes have an example with a word.
    """
    if metadata is None:
        metadata = [name for name in METADATA if name in map(str.lower, docs.columns)]
    if "text" in map(str.lower, metadata):
        raise ValueError("the text belongs to the content view and cannot be metadata")
    schema = "has_words boolean, " + ", ".join(f"{view} binary" for view in VIEWS)
    tagged_df = docs.select(
        "doc_id", "text", _hash_metadata_tags(docs, metadata).alias("tags")
    )
    features_df = append_columns(
        tagged_df, ["text", "tags"], _pack_view_features, schema, consume=True
    )
    features_df = materialize(features_df.filter("has_words").drop("has_words"))
    sample_df = sample_labelled_rows(
        features_df, binary_labels(labels, "quality"), sample_per_class
    )
    sample = _collect_unique_rows(sample_df, "doc_id")
    class_sizes = dict(
        zip(sample["label"].to_pylist(), sample["class_size"].to_pylist())
    )
    if len(class_sizes) < 2:
        return None
    learners = {
        view: _ViewLearner(view, sample, class_sizes[1] / sum(class_sizes.values()))
        for view in VIEWS
    }
    used_ids = sample["doc_id"].to_numpy()
    for _ in range(rounds):
        models = {view: learner.fit() for view, learner in learners.items()}
        pseudo_labelled = _generate_pseudo_labels(
            features_df, models, used_ids, pseudo_labels_per_round, confidence
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            learners[student].add(
                pseudo_labelled.filter(pseudo_labelled["teacher"].to_numpy() == teacher)
            )
        used_ids = np.append(used_ids, pseudo_labelled["doc_id"].to_numpy())
    calibrated_models, oof_logits = zip(
        *(learner.calibrated() for learner in learners.values())
    )
    true_labels, weights = learners[VIEWS[0]].truth()
    return QualityModel(
        dict(zip(VIEWS, calibrated_models)),
        fit_logistic(np.column_stack(oof_logits), true_labels, 1.0, weights),
        {view: learner.pseudo_labels for view, learner in learners.items()},
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Append ``content_score``, ``metadata_score``, the combined ``score``, and ``keep``.

    Scores are probabilities of good quality, and ``keep`` is ``score >= threshold``. A text with no
    words, including null or empty text, scores 0. Without a model, all other texts score 0.5.
    Full texts are scored row by row, without a shuffle. ``docs`` must have the model's metadata columns,
    where null is treated as a regular value. Duplicate rows are preserved, and existing columns with
    any of the four output names are overwritten.
    """
    # Store the tags under an output column name to avoid overwriting any other input column.
    return _append_scores(
        docs.withColumn(
            "score", _hash_metadata_tags(docs, model.metadata if model else ())
        ),
        model,
        threshold,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` flags as ``keep``, leaving all columns unchanged."""
    tags = _hash_metadata_tags(docs, model.metadata if model else ())
    wrapped_df = docs.select("text", tags.alias("score"), struct("*").alias("row"))
    return _append_scores(wrapped_df, model, threshold).filter("keep").select("row.*")


def _append_scores(
    tagged_df: DataFrame, model: QualityModel | None, threshold: float
) -> DataFrame:
    def score_batch(texts: pa.Array, tags: pa.Array) -> list[np.ndarray]:
        has_words, *features = _extract_view_features(texts, tags)
        logits = np.zeros((len(VIEWS) + 1, len(texts)))
        if model:
            logits[:-1] = [
                model.views[view](view_features)
                for view, view_features in zip(VIEWS, features)
            ]
            logits[-1] = model.combination(logits[:-1].T)
        scores = sigmoid(logits) * has_words
        return [*scores, scores[-1] >= threshold]

    schema = "content_score double, metadata_score double, score double, keep boolean"
    return append_columns(tagged_df, ["text", "score"], score_batch, schema)


class _ViewLearner:
    """Trainer for one view. Stores the ground-truth rows first, then the other view's pseudo-labelled rows."""

    def __init__(self, view: str, sample: pa.Table, positive_rate: float):
        self._view = view
        self._share_good = positive_rate
        self._true = len(sample)
        self._features = _unpack_features(sample[view])
        self._labels = sample["label"].to_numpy()

    @property
    def pseudo_labels(self) -> int:
        return len(self._labels) - self._true

    def add(self, pseudo_labelled: pa.Table) -> None:
        if len(pseudo_labelled):
            self._features = np.vstack(
                [self._features, _unpack_features(pseudo_labelled[self._view])]
            )
            self._labels = np.append(self._labels, pseudo_labelled["label"].to_numpy())

    def fit(self, rows=slice(None)) -> LinearModel:
        labels = self._labels[rows]
        return fit_logistic(
            self._features[rows], labels, _PENALTIES[self._view], self._weights(labels)
        )

    def truth(self) -> tuple[np.ndarray, np.ndarray]:
        return self._labels[: self._true], self._weights(self._labels[: self._true])

    def calibrated(self) -> tuple[LinearModel, np.ndarray]:
        """Return the Platt-scaled classifier and its out-of-fold logits for the ground-truth rows."""
        folds = np.full(len(self._labels), -1)
        margins = np.zeros((self._true, 1))
        indices_by_class = np.argsort(self._labels[: self._true], kind="stable")
        folds[indices_by_class] = np.arange(self._true) % _CALIBRATION_FOLDS
        for fold in range(_CALIBRATION_FOLDS):
            margins[folds[: self._true] == fold, 0] = self.fit(folds != fold)(
                self._features[folds == fold]
            )
        true_labels, weights = self.truth()
        platt = fit_logistic(margins, true_labels, 1.0, weights)
        full_model = self.fit()
        return LinearModel(
            full_model.weights * platt.weights[0], platt(np.array([full_model.bias]))
        ), platt(margins)

    def _weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that restore the class priors of the full labelled set."""
        priors = np.array([1 - self._share_good, self._share_good])
        return priors[labels] * len(labels) / np.bincount(labels, minlength=2)[labels]


def _generate_pseudo_labels(
    features_df: DataFrame,
    models: dict[str, LinearModel],
    used_ids: np.ndarray,
    per_class: int,
    confidence: float,
) -> pa.Table:
    """Score unused documents and sample each ``teacher`` view's confident predictions as ``label``."""

    def compute_votes(
        content: pa.Array, metadata: pa.Array, ids: pa.Array
    ) -> list[np.ndarray]:
        margins = np.array(
            [
                models[view](_unpack_features(packed))
                for view, packed in zip(VIEWS, (content, metadata))
            ]
        )
        # When the views disagree, only the more confident one may assign a pseudo-label.
        is_eligible = (sigmoid(abs(margins)) >= confidence) & (
            margins * margins.sum(axis=0) > 0
        )
        votes = (
            np.sign(margins).astype(int)
            * is_eligible
            * ~np.isin(ids.to_numpy(zero_copy_only=False), used_ids)
        )
        return [ids, *votes]

    schema = f"doc_id {features_df.dtypes[0][1]}, " + ", ".join(
        f"{view} long" for view in VIEWS
    )
    size_aggs = {
        f"{view}{vote}": approx_count_distinct(when(col(view) == vote, col("doc_id")))
        for view, vote in product(VIEWS, (-1, 1))
    }
    votes = Measured(
        append_columns(features_df.dropna(), [*VIEWS, "doc_id"], compute_votes, schema),
        **size_aggs,
    )
    size_map = create_map(
        *(lit(item) for name in size_aggs for item in (name, votes.measures[name]))
    )
    confident_df = votes.rows.unpivot("doc_id", list(VIEWS), "teacher", "vote").filter(
        col("vote") != 0
    )
    candidates_df = confident_df.withColumn(
        "class_size", size_map[concat("teacher", "vote")]
    )
    # Sample by hash rather than by confidence, so one large group of duplicates cannot fill the sample.
    sample_df = stratified_hash_sample(
        candidates_df, ["teacher", "vote"], per_class, xxhash64("teacher", "doc_id")
    )
    labels_df = sample_df.select(
        "doc_id", "teacher", (col("vote") > 0).cast("int").alias("label")
    )
    return _collect_unique_rows(
        features_df.join(broadcast(labels_df), "doc_id"), "doc_id", "teacher"
    )


def _collect_unique_rows(df: DataFrame, *key_cols: str) -> pa.Table:
    """Collect one row per key, sorted by key, so duplicate ids cannot inflate the result."""
    deduplicated_df = (
        df.groupBy(*key_cols).agg(F.max(struct("*")).alias("row")).select("row.*")
    )
    return deduplicated_df.toArrow().sort_by([(name, "ascending") for name in key_cols])


def _hash_metadata_tags(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return the distinct hash buckets of each row's metadata tags."""
    buckets = [
        array().cast("array<int>"),
        *(_hash_column_tags(docs, name) for name in metadata),
    ]
    return array_distinct(concat(*buckets))


def _hash_column_tags(docs: DataFrame, name: str) -> Column:
    value = col("`" + name.replace("`", "``") + "`")
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        signed_log2 = signum(value) * log2(F.abs(value.cast("double")) + 1)
        bins = (
            concat_ws(":", lit(steps), rint(signed_log2 * steps))
            for steps in _STEPS_PER_DOUBLING
        )
        tags = array(*bins)
    else:
        normalized = lower(value.cast("string"))
        words = regexp_extract_all(coalesce(normalized, lit("")), lit(r"\p{L}+"), 0)
        tags = concat(array(normalized), words)
    return transform(
        tags, lambda tag: pmod(F.hash(lit(name.lower()), tag), _TAG_BUCKETS)
    )


def _pack_view_features(texts: pa.Array, tags: pa.Array) -> list:
    has_words, *views = _extract_view_features(texts, tags)
    return [has_words, *([row.tobytes() for row in features] for features in views)]


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float16).reshape(
        len(packed), -1
    )


def _extract_view_features(
    texts: pa.Array, tags: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the texts that contain a word, the content features and the metadata features."""
    counts = np.zeros((len(texts), _CHARACTER_BUCKETS + _WORD_BUCKETS + 2))
    for chunk in chunk_texts(texts.to_pylist()):
        np.add.at(counts, chunk.rows, _count(chunk))
    char_counts, word_counts, repeat_counts = np.hsplit(
        counts, [_CHARACTER_BUCKETS, _CHARACTER_BUCKETS + _WORD_BUCKETS]
    )
    layout = _WEAK_SCALE * _layout_features(texts, char_counts, word_counts.sum(axis=1))
    content = np.hstack(
        [_frequency_features(char_counts, word_counts, repeat_counts), layout]
    )
    return word_counts.any(axis=1), content.astype(np.float16), _tag_features(tags)


def _frequency_features(
    char_counts: np.ndarray, word_counts: np.ndarray, repeat_counts: np.ndarray
) -> np.ndarray:
    """Return square roots of relative frequencies, so a rare symbol can matter as much as a letter."""
    n_chars, n_words = (
        np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in (char_counts, word_counts)
    )
    return np.sqrt(
        np.hstack(
            [
                char_counts / n_chars,
                _WEAK_SCALE * word_counts / n_words,
                repeat_counts / n_words,
            ]
        )
    )


def _layout_features(
    texts: pa.Array, char_counts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return log-scaled page size and ratios, normalized by typical values, and their pairwise products."""
    compressor = zstandard.ZstdCompressor(level=1)
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    compression_ratios = [
        len(compressor.compress(text)) / (len(text) + _FRAME_BYTES) for text in encoded
    ]
    n_chars = char_counts.sum(axis=1)
    n_lines = char_counts[:, ord("\n")]
    n_fields = n_lines + char_counts[:, ord(" ")]
    log_sizes = _WEAK_SCALE * np.log(
        [n_chars / _USUAL_CHARS, n_fields / n_lines / _USUAL_FIELDS_PER_LINE]
    )
    log_ratios = np.log(
        [
            n_chars / n_fields / _USUAL_CHARS_PER_FIELD,
            (n_words + 1) / (n_fields + 1),
            compression_ratios,
        ]
    )
    features = np.column_stack([*log_sizes, *log_ratios])
    i, j = np.triu_indices(features.shape[1])
    return np.hstack([features, features[:, i] * features[:, j]])


def _tag_features(tags: pa.Array) -> np.ndarray:
    features = np.zeros((len(tags), _TAG_BUCKETS), np.float16)
    rows = np.repeat(np.arange(len(tags)), pc.list_value_length(tags).to_numpy())
    features[rows, tags.flatten().to_numpy()] = _WEAK_SCALE
    return features


def _count(chunk: Chunk) -> np.ndarray:
    """Count, per text fragment, characters and words by bucket, and word repeats at lags 1 and 2."""
    words, word_counts = chunk.words()
    fragment_ids = np.arange(len(chunk.rows))

    def build_histogram(
        group_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            group_ids * n_bins + values, minlength=len(fragment_ids) * n_bins
        ).reshape(-1, n_bins)

    char_buckets = np.minimum(
        chunk.codes, 128 + chunk.codes % (_CHARACTER_BUCKETS - 128)
    )
    word_fragment_ids = np.repeat(fragment_ids, word_counts)
    repeat_masks = (
        (words[lag:] == words[:-lag])
        & (word_fragment_ids[lag:] == word_fragment_ids[:-lag])
        for lag in (1, 2)
    )
    return np.hstack(
        [
            build_histogram(
                np.repeat(fragment_ids, np.diff(chunk.bounds)),
                char_buckets,
                _CHARACTER_BUCKETS,
            ),
            build_histogram(
                word_fragment_ids,
                (words % np.uint64(_WORD_BUCKETS)).view(np.int64),
                _WORD_BUCKETS,
            ),
            *(
                build_histogram(word_fragment_ids[: len(mask)][mask], 0, 1)
                for mask in repeat_masks
            ),
        ]
    )

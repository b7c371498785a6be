"""Toxicity scoring with a string-kernel support vector machine (SVM) over sentences.

The SVM is trained on labelled sentences, in the Nyström feature space of a few hundred landmark
words (see ``string_kernel``). Document-level labels are propagated to sentences as in
multiple-instance learning: all sentences of a clean document are clean, and a toxic document is
represented by the sentences that best explain its label. A logistic link maps a document's maximum
sentence margin to its score, so adding clean text cannot lower it.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callweave.llm.arrays import positions_within_runs, runs
from callweave.llm.string_kernel import (
    MAX_GAPS,
    Landmarks,
    Sentences,
    Strings,
    insert_gaps,
)
from callweave.llm.tasks import append_columns
from callweave.llm.training import (
    LinearModel,
    binary_labels,
    fit_logistic,
    fit_svm,
    sample_labelled_rows,
    sigmoid,
    limit_to_budget,
)
from callweave.llm.words import chunk_texts, mix_hash, ngrams, word_hashes

SAMPLE_PER_CLASS = 2_000
SAMPLE_CHARS_PER_CLASS = 5_000_000
LANDMARKS = 384

_CUES_PER_TEXT = 3
_CUE_NGRAM_LENGTHS = (5, 7)
_CUE_HASH_BITS = 22
_STRONG_CUE_THRESHOLD = 0.5
_CLEAN_SENTENCES_PER_PASS = 3_000
_PASSES = 3
_PENALTY_PER_CUE_SENTENCE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The SVM's kernel expansion and bias, and the ``link`` that calibrates sentence margins into scores."""

    expansion: np.ndarray
    bias: float
    link: LinearModel

    def assess(
        self, texts: list[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, sentence count and toxic sentence count."""
        scores, (n_sentences, n_toxic) = np.zeros(len(texts)), np.zeros(
            (2, len(texts)), np.int64
        )
        for batch in map(Sentences.split, chunk_texts(texts)):
            probs = sigmoid(
                self.link(
                    batch.evaluate_without_echoes(self.expansion)[:, None] + self.bias
                )
            )
            np.maximum.at(scores, batch.rows, probs)
            n_sentences += np.bincount(batch.rows, minlength=len(texts))
            n_toxic += np.bincount(batch.rows[probs >= 0.5], minlength=len(texts))
        return scores, n_sentences, n_toxic


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = SAMPLE_PER_CLASS,
    sample_chars_per_class: int = SAMPLE_CHARS_PER_CLASS,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``), which may be sentences or documents, and their ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are ignored). Whole texts are sampled
    from each class, up to ``sample_per_class`` texts or ``sample_chars_per_class`` characters.
    If either class has no text containing a letter, the model scores everything zero.
    """
    sample_df = sample_labelled_rows(
        docs.select("doc_id", "text"), binary_labels(labels, "toxic"), sample_per_class
    )
    sample_df = (
        sample_df.filter(F.length("text") <= sample_chars_per_class)
        .select("label", "draw", "text")
        .distinct()
    )
    sample = limit_to_budget(
        sample_df, col("draw"), "text", F.length("text"), sample_chars_per_class
    ).toArrow()
    sample = sample.sort_by(
        [("draw", "ascending"), ("label", "ascending"), ("filled", "ascending")]
    )
    return fit_toxicity(
        sample["text"].to_pylist(), sample["label"].to_pylist(), landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1), ``predicted`` (1 if >= 0.5), ``n_sentences`` and ``n_toxic_sentences``.

    Every sentence is scored, row by row and without a shuffle, and a text of any length gets its maximum
    sentence score. Texts without letters, including null and empty ones, score zero. Duplicate rows
    are preserved, and input columns with these names are replaced. The broadcast model has a fixed size
    of about 10 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores, n_sentences, n_toxic = broadcast_model.value.assess(texts.to_pylist())
        return [scores, (scores >= 0.5).astype(np.int32), n_sentences, n_toxic]

    schema = "score double, predicted int, n_sentences long, n_toxic_sentences long"
    return append_columns(docs, ["text"], score_batch, schema)


def fit_toxicity(
    texts: list[str], labels: list[int], landmarks: int = LANDMARKS
) -> ToxicityModel:
    """Fit the model to an in-memory sample."""
    examples = _drop_near_duplicates(texts, labels)
    texts_by_class = [
        [text for text, label in examples if label == target] for target in (0, 1)
    ]
    clean, toxic = (
        [*map(Sentences.split, chunk_texts(class_texts))]
        for class_texts in texts_by_class
    )
    if not all(
        any(len(batch.rows) for batch in class_texts) for class_texts in (clean, toxic)
    ):
        return ToxicityModel(
            np.zeros(1, np.float32), -1.0, LinearModel(np.zeros(1), -np.inf)
        )
    cue_counts, positives = _extract_toxic_cues(clean, toxic)
    feature_map = Landmarks(_select_landmark_words(cue_counts, clean, landmarks))
    features = feature_map.features(positives)
    expansion, seen = feature_map.expand(features.mean(axis=0)), set()
    # Hard negative mining: too many clean sentences to fit at once, so each pass adds the top-scoring ones.
    for _ in range(_PASSES):
        negatives = [
            text
            for text in _top_scoring_strings(
                clean, expansion, _CLEAN_SENTENCES_PER_PASS
            )
            if text not in seen
        ]
        seen.update(negatives)
        features = np.vstack([features, feature_map.features(negatives)])
        is_toxic = np.arange(len(features)) < len(positives)
        svm = fit_svm(features, is_toxic, _PENALTY_PER_CUE_SENTENCE * len(positives))
        expansion = feature_map.expand(svm.weights)
    max_margins = [np.full(len(class_texts), -np.inf) for class_texts in texts_by_class]
    for margins, batches in zip(max_margins, (clean, toxic)):
        for batch in batches:
            np.maximum.at(
                margins, batch.rows, batch.evaluate_without_echoes(expansion) + svm.bias
            )
    return ToxicityModel(expansion, svm.bias, _fit_calibration(*max_margins))


def _fit_calibration(
    clean_margins: np.ndarray, toxic_margins: np.ndarray
) -> LinearModel:
    """Fit a non-decreasing logistic link to the maximum sentence margin of each text.

    Margins are clipped to [-1, 1], since the SVM also treats margins beyond one alike. Otherwise blatant
    examples would raise the threshold above the margin of an obfuscated insult.
    """
    labels = np.repeat([0, 1], [len(clean_margins), len(toxic_margins)])
    link = fit_logistic(
        np.append(clean_margins, toxic_margins).clip(-1, 1)[:, None], labels, 1.0
    )
    return LinearModel(link.weights.clip(min=0), link.bias)


def _drop_near_duplicates(texts: list[str], labels: list[int]) -> list[tuple[str, int]]:
    """Keep one text per label and word-trigram MinHash; duplicates would make their words look predictive."""
    examples = {}
    for words, text, label in zip(word_hashes(texts), texts, labels):
        signature = (
            mix_hash(ngrams(words, min(len(words), 3))).min() if len(words) else None
        )
        examples[signature, label] = text, label
    return list(examples.values())


def _extract_toxic_cues(
    clean: list[Sentences], toxic: list[Sentences]
) -> tuple[Counter, list[str]]:
    """Return counts of the toxic texts' top-scoring words (cues), and their sentences with gapped variants.

    A word is scored by its character n-gram that is most strongly associated with toxic texts.
    """
    doc_freqs = np.zeros((2, 1 << _CUE_HASH_BITS), np.float32)
    for counts, batches in zip(doc_freqs, (clean, toxic)):
        for batch in batches:
            row_ids = np.repeat(
                batch.rows, np.diff(batch.starts, append=len(batch.codes))
            )
            for _, hashes in _hash_char_ngrams(batch):
                pairs = np.sort(row_ids[: len(hashes)] << _CUE_HASH_BITS | hashes)
                np.add.at(
                    counts,
                    pairs[runs(pairs)[0]] & ((1 << _CUE_HASH_BITS) - 1),
                    np.float32(1),
                )
    sizes = [sum(len(batch.codes) for batch in batches) for batches in (clean, toxic)]
    cue_counts, cue_by_sentence = Counter(), {}
    for batch in toxic:
        char_scores = np.full(len(batch.codes), -np.inf)
        for length, hashes in _hash_char_ngrams(batch):
            centered = char_scores[length // 2 :][: len(hashes)]
            np.maximum(
                centered,
                _toxic_association_scores(*doc_freqs[:, hashes], sizes[1] / sum(sizes)),
                out=centered,
            )
        char_scores[batch.codes <= ord(" ")] = -np.inf
        word_scores = np.maximum.reduceat(char_scores, batch.word_starts)
        sentence_ids = np.searchsorted(batch.starts, batch.word_starts) - 1
        top_word_ids = _top_per_row(
            batch.rows[sentence_ids], word_scores, _CUES_PER_TEXT
        )
        is_top_ranked = (
            positions_within_runs(batch.rows[sentence_ids[top_word_ids]]) == 0
        )
        words = batch.words
        for word_id in top_word_ids[
            is_top_ranked | (word_scores[top_word_ids] > _STRONG_CUE_THRESHOLD)
        ]:
            cue_counts[words.text(word_id)] += 1
            cue_by_sentence[batch.text(sentence_ids[word_id])] = words.text(word_id)
    return cue_counts, [*cue_by_sentence, *_augment_with_gaps(cue_by_sentence)]


def _augment_with_gaps(cue_by_sentence: dict[str, str]) -> Iterator[str]:
    """Yield each sentence with gaps in its cue word, to upweight subsequences robust to insertions."""
    rng = Random(0)
    for index, (sentence, cue) in enumerate(cue_by_sentence.items()):
        gapped = cue
        for _ in range(1 + index % MAX_GAPS):
            gapped = insert_gaps(gapped, rng.randint(1, max(len(gapped) - 1, 1)))
        yield sentence.replace(cue, gapped)


def _hash_char_ngrams(batch: Sentences) -> Iterator[tuple[int, np.ndarray]]:
    for length in _CUE_NGRAM_LENGTHS:
        hashes = mix_hash(ngrams(batch.codes.astype(np.uint64), length))
        yield length, (hashes >> np.uint64(64 - _CUE_HASH_BITS)).view(np.int64)


def _toxic_association_scores(
    n_clean: np.ndarray, n_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return each n-gram's share of toxic texts in excess of the prior, shrunk towards zero if it is rare."""
    return (
        (n_toxic - toxic_prior * (n_clean + n_toxic))
        / (1 - toxic_prior)
        / (n_clean + n_toxic + 4)
    )


def _select_landmark_words(
    cue_counts: Counter, clean: list[Sentences], count: int
) -> list[str]:
    """Select the most frequent cue words, gapped variants of them, and the most similar clean words.

    The SVM's weights lie in the span of the landmarks, so it needs gapped landmarks to favour
    subsequences that are robust to insertions.
    """
    top_cues = [word for word, _ in cue_counts.most_common(count // 2)]
    feature_map = Landmarks(top_cues)
    occurrences = [word for word in top_cues for _ in range(cue_counts[word])]
    centroid_expansion = feature_map.expand(
        feature_map.features(occurrences).mean(axis=0)
    )
    confusable = _top_scoring_strings(
        [batch.words for batch in clean], centroid_expansion, 8 * count
    )
    gapped = [
        insert_gaps(word, len(word) // 2, MAX_GAPS) for word in top_cues[: count // 4]
    ]
    return list(dict.fromkeys(top_cues + gapped + confusable))[:count]


def _top_scoring_strings(
    batches: list[Strings], expansion: np.ndarray, count: int
) -> list[str]:
    """Return the distinct strings among the top ``count`` by score, most frequent first."""
    scores = [batch.evaluate(expansion) for batch in batches]
    batch_ids = np.repeat(np.arange(len(batches)), list(map(len, scores)))
    top = np.argsort(-np.concatenate(scores), kind="stable")[:count]
    text_counts = Counter(
        batches[batch_id].text(i)
        for batch_id, i in zip(batch_ids[top], positions_within_runs(batch_ids)[top])
    )
    return [text for text, _ in text_counts.most_common()]


def _top_per_row(row_ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    order = np.lexsort((-scores, row_ids))
    return order[positions_within_runs(row_ids[order]) < count]

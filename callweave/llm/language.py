"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output, unless the margin
over the runner-up is too small. Only lowercased letters are compared, so case, digits and markup are
ignored. The score is the probability that the prediction is correct, calibrated on labelled texts held
out from dictionary training.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from callweave.llm.arrays import offsets
from callweave.llm.tasks import append_columns
from callweave.llm.training import sample_labelled_rows, limit_to_budget
from callweave.llm.words import chunk_texts, lower_case_table

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1_000
DICTIONARY_BYTES = 1 << 16
MIN_MARGIN = 0.02
CALIBRATION_DOCUMENTS = 500

# Compress long texts in blocks so that matches within the text do not outweigh the dictionary.
_BLOCK_BYTES = 1 << 13
# Zstandard does not search for matches at the very ends of its input, and stores a block uncompressed
# unless it shrinks by several bytes. This padding ensures that even a single word is compressed.
_BLOCK_START = b"\0" * 8 + b" "
_BLOCK_END = b"\0" * 64
_DICTIONARY_END = b"\1" * 8
_LONGEST_WORD_BYTES = 256
# Compressed sizes are whole bytes, so a one-byte difference may be due to rounding.
_MIN_MARGIN_BYTES = 2
# Words of equal frequency are hashed into this many buckets and added to a dictionary in bucket order.
_WORD_BUCKETS = 256
_CALIBRATION_SPLIT_MODULUS = 8


@dataclass(frozen=True)
class Calibration:
    """Parameters for converting compressed sizes to language probabilities.

    A language whose size exceeds the smallest by ``gap`` is ``(1 + gap / scale) ** -power`` times as likely.
    Random variation grows with the square root of the compressed size, so gaps are normalized by that root.
    """

    scale: float = 1.0
    power: float = 8.0

    def chances(self, sizes: np.ndarray) -> np.ndarray:
        """Convert each row of compressed sizes to probabilities."""
        min_sizes = sizes.min(axis=1, keepdims=True)
        odds = (
            1 + (sizes - min_sizes) / np.sqrt(np.maximum(min_sizes, 1)) / self.scale
        ) ** -self.power
        return odds / odds.sum(axis=1, keepdims=True)


_CALIBRATION_GRID = [
    Calibration(2.0**-a, 2 ** (b / 4)) for a, b in product(range(-1, 7), range(-4, 17))
]


def train_dictionaries(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` in ``docs`` from at most ``sample_documents`` full texts.

    Each dictionary holds the words with the highest document frequency, up to ``dictionary_bytes``. The
    most frequent come last, where back-references are cheapest. Rows without an id, a language or any
    letters are ignored, and empty input produces no dictionaries.
    """
    sample = _sample_per_language(docs, sample_documents)
    words = append_columns(
        sample, ["text"], _distinct_words, "words array<binary>", consume=True
    )
    doc_frequencies = (
        words.select("label", explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    most_frequent_first = (
        pmod(xxhash64("word"), _WORD_BUCKETS) - col("count") * _WORD_BUCKETS
    )
    selected_words = limit_to_budget(
        doc_frequencies,
        most_frequent_first,
        "word",
        length("word") + 1,
        dictionary_bytes,
    )
    least_frequent_first = sort_array(
        collect_list(struct("filled", "word")), asc=False
    )["word"]
    vocabularies = selected_words.groupBy("label").agg(least_frequent_first).collect()
    return {
        language: b" ".join([b"", *words, b""])
        for language, words in sorted(vocabularies)
    }


def is_calibration_row() -> Column:
    """Return whether a row's ``doc_id`` is in the one-eighth split held out from training for calibration."""
    return pmod(xxhash64(lit("calibration"), "doc_id"), _CALIBRATION_SPLIT_MODULUS) == 0


def calibrate(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    sample_documents: int = CALIBRATION_DOCUMENTS,
) -> Calibration:
    """Grid-search for the calibration that minimizes log loss on the ``lang`` labels of held-out ``docs``.

    Uses at most ``sample_documents`` full texts per language. Rows without an id, any letters or a
    dictionary for their language are ignored. Returns the default calibration if no rows remain or there
    are fewer than two dictionaries.
    """
    if len(dictionaries) < 2:
        return Calibration()
    languages = sorted(dictionaries)
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(
        _LanguageIdentifier(dictionaries)
    )
    # A sample of size n cannot rule out error rates below 1/n, so smooth the labels by about that much.
    smoothing = 1 / (sample_documents * len(languages) + 2)

    def compute_losses(texts: pa.Array, labels: pa.Array) -> list[list]:
        sizes = broadcast_identifier.value.sizes(texts)
        targets = (1 - smoothing) * np.equal.outer(
            labels.to_pylist(), languages
        ) + smoothing / len(languages)
        candidate_losses = [
            -(targets * np.log(candidate.chances(sizes))).sum(axis=1)
            for candidate in _CALIBRATION_GRID
        ]
        return [list(np.column_stack(candidate_losses))]

    sample = _sample_per_language(
        docs.filter(col("lang").isin(languages)), sample_documents
    )
    doc_losses = append_columns(
        sample, ["text", "label"], compute_losses, "losses array<double>", consume=True
    )
    # Decimal sums are order-independent, so reruns select the same candidate.
    total_losses = (
        doc_losses.select(posexplode("losses"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(20,9)")))
    )
    ranked = sorted((loss, grid_index) for grid_index, loss in total_losses.collect())
    return (
        _CALIBRATION_GRID[ranked[0][1]]
        if ranked and ranked[0][0] < ranked[-1][0]
        else Calibration()
    )


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Append language predictions based on each row's full ``text``, without a shuffle.

    ``best_language`` has the smallest compressed size, with ties broken by name. ``margin`` is the fraction
    of bytes saved relative to the runner-up, and ``score``, from 0 to 1, is the probability under
    ``calibration``. ``language`` equals ``best_language``, or ``und`` if the margin is below ``min_margin``
    or within rounding error. If the text is null or has no letters, or there are no dictionaries, both
    language columns are ``und`` and the margin and score are zero. Rows are scored independently, so
    duplicates are preserved. Input columns with these four names are overwritten.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(
        _LanguageIdentifier(dictionaries)
    )
    schema = "language string, best_language string, margin double, score double"
    return append_columns(
        docs,
        ["text"],
        lambda texts: broadcast_identifier.value.decide(texts, min_margin, calibration),
        schema,
    )


def _sample_per_language(docs: DataFrame, docs_per_language: int) -> DataFrame:
    labels = docs.select("doc_id", col("lang").alias("label"))
    return sample_labelled_rows(
        docs.select("doc_id", "text"), labels, docs_per_language
    ).select("label", "text")


class _LanguageIdentifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = dict(sorted(dictionaries.items()))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            min_match=4,
            search_log=3,
            window_log=20,
            hash_log=16,
            chain_log=17,
        )
        contents = (
            content + _DICTIONARY_END for content in self._dictionaries.values()
        )
        zstd_dicts = (
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in contents
        )
        return [
            zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
            for zstd_dict in zstd_dicts
        ]

    def sizes(self, texts: pa.Array) -> np.ndarray:
        sizes = np.zeros((len(texts), max(len(self._dictionaries), 1)))
        for row, normalized in _iter_normalized_chunks(texts):
            starts = range(0, len(normalized), _BLOCK_BYTES)
            blocks = [
                _BLOCK_START + normalized[start : start + _BLOCK_BYTES] + _BLOCK_END
                for start in starts
            ]
            for column, compressor in enumerate(self._compressors):
                sizes[row, column] += sum(
                    len(compressor.compress(block)) for block in blocks
                )
        return sizes

    def decide(
        self, texts: pa.Array, min_margin: float, calibration: Calibration
    ) -> list:
        languages = np.array([*self._dictionaries, UNDETERMINED], object)
        sizes = self.sizes(texts)
        min_sizes = sizes.min(axis=1)
        has_letters = sizes.any(axis=1)
        runner_up_sizes = (
            np.partition(sizes, 1, axis=1)[:, 1] if sizes.shape[1] > 1 else np.inf
        )
        margins = has_letters * (1 - min_sizes / np.maximum(runner_up_sizes, 1))
        scores = has_letters * calibration.chances(sizes).max(axis=1)
        best_indices = np.where(has_letters, sizes.argmin(axis=1), -1)
        is_confident = (margins >= min_margin) & (
            runner_up_sizes - min_sizes >= _MIN_MARGIN_BYTES
        )
        return [
            languages[np.where(is_confident, best_indices, -1)],
            languages[best_indices],
            margins,
            scores,
        ]


def _iter_normalized_chunks(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Yield each text chunk's row index and its lowercase words as UTF-8, with one space after each word."""
    for chunk in chunk_texts(texts.to_pylist()):
        lowercase_codes = lower_case_table(digits=False).take(chunk.codes)
        is_letter = lowercase_codes != 0
        keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        normalized = (
            np.maximum(lowercase_codes[keep_indices], ord(" "))
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = offsets(chunk.count_per_piece(keep_indices))
        for row, start, end in zip(chunk.rows, bounds, bounds[1:]):
            yield row, normalized[start:end].encode()


def _distinct_words(texts: pa.Array) -> list[list]:
    """Return each text's distinct words, splitting overlong ones, as found in scripts without spaces."""
    vocabularies = []
    for _, chunks in groupby(_iter_normalized_chunks(texts), itemgetter(0)):
        words = {word for _, normalized in chunks for word in normalized.split()}
        split_points = (
            (word, start)
            for word in words
            for start in range(0, len(word), _LONGEST_WORD_BYTES)
        )
        vocabularies.append(
            list(
                {
                    word[start : start + _LONGEST_WORD_BYTES]
                    for word, start in split_points
                }
            )
        )
    return [vocabularies]

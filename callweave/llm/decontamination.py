"""Benchmark contamination detection for training documents.

Benchmark items are stored in a BM25 inverted index of word bigrams (unigrams for single-word items).
Scripts written without spaces are tokenized per character. Each document is split into overlapping
passages, each passage is used as a query, and block-max WAND (see ``wand``) retrieves all items that
score above their threshold. A candidate item is reported as a leak only after verifying that its question
and answer words appear in those passages, in order.

The index is broadcast in size-bounded shards, with one pass per shard, and only matches are retained
between passes. Clean documents are never shuffled.
"""

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from callweave.llm.arrays import offsets
from callweave.llm.sparse_join import sparse_left_join
from callweave.llm.tasks import append_columns
from callweave.llm.wand import BlockMaxIndex
from callweave.llm.words import Chunk, chunk_texts, ngrams, word_hashes
from callweave.operators.joins import hash_bucket, salted_join
from callweave.storage.scratch import Measured, materialize

SHARD_WORDS = 1_000_000
PASSAGE_STRIDE = 64
K1, B = 1.2, 0.75

_CHUNK_OVERLAP_CHARS = 1 << 12
_ROUNDING_TOLERANCE = 1e-9
# Thai, Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_LEAKS_TYPE_TEMPLATE = "array<struct<item_id {}, kind string, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving candidate items and classifying them as leaks.

    A passage retrieves an item if its BM25 score reaches ``score_share`` of the item's self-score, or the
    score of the item's lowest-scoring window of ``side_words`` words. Question and answer overlap are each
    the fraction of that field's words covered by n-grams of length ``gram_words`` that also appear in the
    passages. The leak kinds are:

    - ``both``: the question and the answer each reach ``min_overlap``;
    - ``question`` or ``answer``: only that field does, with at least ``side_words`` matching words;
    - ``excerpt``: neither does, but ``excerpt_words`` consecutive words match.

    Items shorter than ``phrase_words`` words must match in full, since a partial match is inconclusive.
    """

    score_share: float = 0.25
    min_overlap: float = 0.5
    gram_words: int = 4
    side_words: int = 8
    excerpt_words: int = 13
    phrase_words: int = 5


def split_items(benchmark: DataFrame) -> DataFrame:
    """Parse rows of ``item_id`` and ``text`` into ``item_id``, ``question`` and ``answer``.

    The answer follows the last ``Answer:`` or question mark. Text with neither delimiter is treated as a
    completion task, with the first half of its words as the prompt. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    pattern = r"(?is)^(.*(?:[?？]|(?=\banswer:)))\s*+(?:answer:)?+\s*+(\S.*)$"
    words = split(trim(text), r"\s+")
    midpoint = ceil(size(words) / 2).cast("int")
    halves = F.slice(words, 1, midpoint), F.slice(words, midpoint + 1, size(words))
    question, answer = (
        when(text.rlike(pattern), regexp_extract(text, pattern, group)).otherwise(
            array_join(half, " ")
        )
        for group, half in enumerate(halves, start=1)
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Append ``leaks`` and ``contaminated`` to ``docs``; ``items`` has ``item_id``, ``question``, ``answer``.

    ``leaks`` lists every leaked item by id, with its ``kind`` (see ``LeakCriteria``), highest ``bm25``
    score, and question and answer overlap (null for a field with no words). Words are sequences of letters
    and digits, so matching ignores case, spacing, punctuation and Unicode form. Every item with at least
    one word is checked against the full text of every document. ``leaks`` is empty if the text is null or
    empty, or if there are no items. Items are deduplicated; documents are not. Existing ``leaks`` and
    ``contaminated`` columns are overwritten. ``shard_words`` limits the size of each broadcast and does not
    affect the result.
    """
    spark = docs.sparkSession
    leaks_type = _LEAKS_TYPE_TEMPLATE.format(items.select("item_id").dtypes[0][1])
    tokenized = Measured(_tokenize_items(items, criteria), terms=F.sum(size("terms")))
    num_shards = -(-(tokenized.measures["terms"] or 0) // shard_words)
    weighted_items = (
        materialize(_with_bm25_weights(tokenized, criteria)) if num_shards else None
    )

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_items = weighted_items.filter(
            hash_bucket(["item"], lit(num_shards)) == shard_id
        )
        return spark.sparkContext.broadcast(
            _IndexShard(shard_items.toArrow(), criteria)
        )

    empty_leaks = array().cast(leaks_type).alias("leaks")
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    annotated = docs.withColumn("leaks", empty_leaks)
    shard_hits = []
    for shard in map(broadcast_shard, range(1, num_shards)):
        hits = _add_leaks(docs.select("text", empty_leaks), shard, leaks_type).filter(
            size("leaks") > 0
        )
        shard_hits.append(
            materialize(hits.select(digest, "leaks").dropDuplicates(["digest"]))
        )
        shard.destroy()
    if shard_hits:
        hits_by_digest = reduce(DataFrame.union, shard_hits).groupBy("digest")
        prior_leaks = Measured(
            hits_by_digest.agg(flatten(collect_list("leaks")).alias("leaks"))
        )
        joined = sparse_left_join(
            annotated.select(digest, struct("*").alias("row")), prior_leaks, ["digest"]
        )
        row = col("row").withField("leaks", coalesce("leaks", "row.leaks"))
        annotated = joined.select(row.alias("row")).select("row.*")
    if num_shards:
        annotated = _add_leaks(annotated, broadcast_shard(0), leaks_type)
    return annotated.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags as contaminated, preserving the input columns."""
    annotated = find_leaks(
        docs.select("text", struct("*").alias("row")), items, criteria
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def _add_leaks(docs: DataFrame, shard: Broadcast, leaks_type: str) -> DataFrame:
    def append_batch_leaks(texts: pa.Array, prior_leaks: pa.Array) -> list[list]:
        leaks = prior_leaks.to_pylist()
        for row, leak in shard.value.leaks(_normalize_texts(texts)):
            leaks[row].append(leak)
        return [leaks]

    return append_columns(
        docs, ["text", "leaks"], append_batch_leaks, f"leaks {leaks_type}"
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Apply NFKC normalization and pad each character of an unspaced script with spaces."""
    return [
        (
            text
            if text.isascii()
            else _UNSPACED_SCRIPT_PATTERN.sub(
                r" \g<0> ", unicodedata.normalize("NFKC", text)
            )
        )
        for text in texts.fill_null("").to_pylist()
    ]


def _tokenize_items(items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    def tokenize(questions: pa.Array, answers: pa.Array) -> list[list]:
        field_words = word_hashes(_normalize_texts(questions)), word_hashes(
            _normalize_texts(answers)
        )
        words = [np.concatenate(pair) for pair in zip(*field_words)]
        terms = [
            ngrams(item_words, 2) if len(item_words) > 1 else item_words
            for item_words in words
        ]
        return [
            list(map(len, field_words[0])),
            *(
                [hashes.view(np.int64) for hashes in column]
                for column in (words, terms)
            ),
        ]

    distinct_items = items.select("item_id", "question", "answer").distinct()
    keyed_items = distinct_items.withColumn("item", xxhash64(to_json(struct("*"))))
    schema = "question_words int, words array<long>, terms array<long>"
    tokenized = append_columns(
        keyed_items, ["question", "answer"], tokenize, schema, consume=True
    )
    return tokenized.filter(size("words") > 0)


def _with_bm25_weights(tokenized: Measured, criteria: LeakCriteria) -> DataFrame:
    """Add each item's BM25 term ``weights`` and retrieval ``threshold``."""
    items = tokenized.rows
    avg_length = tokenized.measures["terms"] / tokenized.count
    postings = (
        items.select(
            "item",
            size("terms").alias("length"),
            posexplode("terms").alias("position", "term"),
        )
        .groupBy("item", "length", "term")
        .agg(collect_list("position").alias("positions"))
    )
    doc_freqs = (
        items.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log1p((tokenized.count - col("count") + 0.5) / (col("count") + 0.5))
    term_freq = size("positions")
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * col("length") / avg_length))
    )
    # Each term is scored only once, so split its weight evenly across its occurrences.
    occurrences = salted_join(postings, doc_freqs, ["term"], spread_by=["item"]).select(
        "item",
        explode("positions").alias("position"),
        weight.alias("weight"),
        (weight / term_freq).alias("share"),
    )
    window = (
        Window.partitionBy("item")
        .orderBy("position")
        .rowsBetween(2 - criteria.side_words, 0)
    )
    window_score = when(
        col("position") >= criteria.side_words - 2, F.sum("share").over(window)
    )
    item_scores = (
        occurrences.withColumn("stretch", window_score)
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("position", "weight")))["weight"].alias(
                "weights"
            ),
            least(criteria.score_share * F.sum("share"), F.min("stretch")).alias(
                "threshold"
            ),
        )
    )
    return items.join(item_scores, "item")


class _IndexShard:
    """One shard of the BM25 index, with its items' word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        # Items with similar thresholds get similar weights, so sorting keeps the block-max bounds tight.
        items = items.sort_by([("threshold", "ascending"), ("item", "ascending")])
        words, terms, weights = (
            items[name].combine_chunks() for name in ("words", "terms", "weights")
        )
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._word_offsets = words.offsets.to_numpy()
        self._has_single_words = 1 in np.diff(self._word_offsets)
        self._question_words = items["question_words"].to_numpy()
        self._thresholds = items["threshold"].to_numpy()
        item_indices = terms.value_parent_indices().to_numpy()
        term_hashes = terms.flatten().to_numpy()
        first = np.unique(
            np.stack([term_hashes, item_indices]), axis=1, return_index=True
        )[1]
        # Normalize weights by their item's threshold so that a single cutoff applies to all items.
        normalized = weights.flatten().to_numpy() / self._thresholds[item_indices]
        self._index = BlockMaxIndex(
            term_hashes[first].view(np.uint64), item_indices[first], normalized[first]
        )

    def leaks(self, texts: list[str | None]) -> list[tuple[int, dict]]:
        """Return a (text index, leak) pair for each verified leak."""
        passages = defaultdict(list)
        scores = defaultdict(float)
        for chunk in chunk_texts(texts, _CHUNK_OVERLAP_CHARS):
            for row, item, score, words in self._retrieve(chunk):
                passages[row, item].append(words)
                scores[row, item] = max(
                    scores[row, item], score * self._thresholds[item]
                )
        results = (
            (row, item, self._verify(item, matches))
            for (row, item), matches in passages.items()
        )
        return [
            (row, {"item_id": self._ids[item], "bm25": scores[row, item], **result})
            for row, item, result in results
            if result["kind"]
        ]

    def _retrieve(self, chunk: Chunk) -> list[tuple]:
        """Retrieve candidates for each passage, a two-stride sliding window over each text segment."""
        words, word_counts = chunk.words()
        word_offsets = offsets(word_counts)
        passage_counts = np.maximum(-(-word_counts // PASSAGE_STRIDE) - 1, 1)
        passage_offsets = offsets(passage_counts)
        bigrams = ngrams(words, 2)
        term_indices, postings = self._index.lookup(
            np.append(bigrams, words) if self._has_single_words else bigrams
        )
        is_bigram = term_indices < len(bigrams)
        positions = np.where(is_bigram, term_indices, term_indices - len(bigrams))
        segments = np.searchsorted(word_offsets, positions, side="right") - 1
        strides = (positions - word_offsets[segments]) // PASSAGE_STRIDE
        passage_ids = passage_offsets[segments] + np.clip(
            [strides - 1, strides], 0, passage_counts[segments] - 1
        )
        in_bounds = positions + is_bigram < word_offsets[segments + 1]
        hits = self._index.search(
            passage_ids[:, in_bounds].ravel(),
            np.tile(postings[in_bounds], 2),
            1 - _ROUNDING_TOLERANCE,
        )
        candidates = []
        for passage_id, item, score in hits:
            segment = np.searchsorted(passage_offsets, passage_id, side="right") - 1
            start = (
                word_offsets[segment]
                + (passage_id - passage_offsets[segment]) * PASSAGE_STRIDE
            )
            end = min(start + 2 * PASSAGE_STRIDE + 1, word_offsets[segment + 1])
            candidates.append(
                (chunk.rows[segment], item, score, words[start:end].copy())
            )
        return candidates

    def _verify(self, item: int, passages: list[np.ndarray]) -> dict:
        criteria = self._criteria
        words = self._words[self._word_offsets[item] : self._word_offsets[item + 1]]
        fields = dict(
            zip(("question", "answer"), np.split(words, [self._question_words[item]]))
        )
        fields = {name: tokens for name, tokens in fields.items() if len(tokens)}
        overlap_counts = {
            name: _count_overlapping_words(
                tokens, min(len(tokens), criteria.gram_words), passages
            )
            for name, tokens in fields.items()
        }
        leaked = [
            name
            for name, tokens in fields.items()
            if overlap_counts[name] >= criteria.min_overlap * len(tokens)
        ]
        if len(words) < criteria.phrase_words and not _count_overlapping_words(
            words, len(words), passages
        ):
            kind = None
        elif len(leaked) == 2:
            kind = "both"
        elif leaked and overlap_counts[leaked[0]] >= min(
            criteria.side_words, len(words)
        ):
            kind = leaked[0]
        else:
            kind = (
                "excerpt"
                if _count_overlapping_words(words, criteria.excerpt_words, passages)
                else None
            )
        return {"kind": kind} | {
            f"{name}_overlap": overlap_counts[name] / len(tokens)
            for name, tokens in fields.items()
        }


def _count_overlapping_words(
    words: np.ndarray, n: int, passages: list[np.ndarray]
) -> int:
    """Count the words covered by an ``n``-gram that also appears in any of the passages."""
    passage_ngrams = {
        ngram for passage in passages for ngram in ngrams(passage, n).tolist()
    }
    starts = (
        start
        for start, ngram in enumerate(ngrams(words, n).tolist())
        if ngram in passage_ngrams
    )
    return len({start + offset for start in starts for offset in range(n)})

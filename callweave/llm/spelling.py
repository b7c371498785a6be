"""Group spelling variants under their most frequent form.

A vocabulary may be too large for one task, so it is bucketed into cells, each a short sorted list that
``sorted_words`` scans. A cell holds the words ``prefix + middle + suffix`` whose middle has ``width`` or
``width + 1`` characters, and covers the pairs that first differ within that middle. Initially a cell holds
all words of two consecutive lengths. Oversized cells are split: an edit lies in one half of the middle,
so the other half is identical and moves to the prefix or suffix. Each pair belongs to exactly one cell,
so a task can pre-aggregate its pairs per word instead of emitting them.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    zeroifnull,
)

from callweave.llm.sorted_words import SortedWords
from callweave.llm.tasks import map_rows
from callweave.operators.joins import look_up, salted_join, get_shuffle_partitions
from callweave.storage.scratch import Measured, materialize

# Matches sequences of ASCII and Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_FREQUENCY_RATIO = 2
CELL_SIZE = 256

_CELL_KEY = ["prefix", "suffix", "width"]


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each full text, with A-Z lowercased.

    Null or empty texts yield no words, duplicate rows are counted separately, and other columns are ignored.
    """
    matches_df = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    )
    # lower() is much faster than translate(), but it would also change non-ASCII letters.
    lowercased = when(octet_length("run") == F.length("run"), lower("run"))
    word = lowercased.otherwise(translate("run", ascii_uppercase, ascii_lowercase))
    return matches_df.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` (code points) and ``min_count``."""
    counts_df = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts_df.filter(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame,
    dominance: int = MIN_FREQUENCY_RATIO,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the canonical spelling of each ``word`` in ``vocabulary``, using the counts in ``n``.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour (ties broken by code-point order) if that is at least ``dominance``
    times as frequent, and null otherwise. Resolving ``form`` transitively gives the ``root``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Counts of duplicate words are
    summed; null words, non-positive counts and other columns are ignored. Words may have any length,
    and empty input returns no rows. ``cell_size`` does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    valid_df = vocabulary.select("word", "n").filter(isnotnull("word") & (col("n") > 0))
    words_df = materialize(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
    sorted_df = _partition_into_cells(words_df, cell_size).sortWithinPartitions(
        *_CELL_KEY, "middle"
    )
    matches_df = map_rows(
        sorted_df, _scan_cells, "word string, n_near long, rival string, rival_n long"
    )
    top_neighbour = F.min(struct(-col("rival_n"), "rival", "rival_n"))
    neighbours_df = matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), top_neighbour.alias("best")
    )
    form = when(col("best.rival_n") >= dominance * col("n"), col("best"))
    forms_df = materialize(
        words_df.join(neighbours_df, "word", "left").select(
            "word",
            form["rival"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["rival_n"].alias("form_n"),
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _partition_into_cells(words_df: DataFrame, cell_size: int) -> DataFrame:
    """Assign words to cells and partition by cell. Unsplittable cells are bounded by the alphabet size."""
    width = explode(array(F.length("word"), F.length("word") - 1))
    members_df = words_df.select(lit(""), lit(""), width, "word", "n").toDF(
        *_CELL_KEY, "middle", "n"
    )
    needs_split = (col("count") > cell_size) & (col("width") > 1)
    finalized_dfs = []
    while (
        oversized := Measured(
            members_df.groupBy(_CELL_KEY).count().filter(needs_split).select(_CELL_KEY)
        )
    ).count:
        small_df, large_df = (
            salted_join(
                members_df, oversized.rows, _CELL_KEY, how, spread_by=["middle"]
            )
            for how in ("left_anti", "left_semi")
        )
        finalized_dfs.append(small_df)
        members_df = materialize(_split_cells(large_df))
    # Cells are CPU-heavy but small in bytes, so AQE must not coalesce their partitions.
    return reduce(DataFrame.unionByName, finalized_dfs, members_df).repartition(
        get_shuffle_partitions(words_df), *_CELL_KEY
    )


def _split_cells(members_df: DataFrame) -> DataFrame:
    prefix, suffix, width, middle = map(col, [*_CELL_KEY, "middle"])
    left_width = shiftright(width, 1)
    right_width = width - left_width
    length = F.length(middle)
    halves = (
        (
            prefix,
            concat(right(middle, right_width), suffix),
            left_width,
            left(middle, length - right_width),
        ),
        (
            concat(prefix, left(middle, left_width)),
            suffix,
            right_width,
            right(middle, length - left_width),
        ),
    )
    structs = (
        struct(
            *(field.alias(name) for field, name in zip(half, [*_CELL_KEY, "middle"]))
        )
        for half in halves
    )
    return members_df.select(inline(array(*structs)), "n")


def _scan_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each word with neighbours in a cell, its neighbour count, and its top neighbour with frequency."""
    for (prefix, suffix, width), members in groupby(rows, itemgetter(0, 1, 2)):
        *_, middles, counts = zip(*members)
        if len(middles) == 1:
            continue
        word_index, neighbours = SortedWords(middles), defaultdict(set)
        for i, query in enumerate(middles):
            for j in word_index.one_edit_from(query) if len(query) == width else ():
                # A character appended to the middle counts as a difference in the suffix, if there is one.
                if not (suffix and middles[j].startswith(query)):
                    neighbours[i].add(j)
                    neighbours[j].add(i)
        words = {i: prefix + middles[i] + suffix for i in neighbours}
        for i, neighbour_indices in neighbours.items():
            top_index = max(
                sorted(neighbour_indices, key=words.get), key=counts.__getitem__
            )
            yield words[i], len(neighbour_indices), words[top_index], counts[top_index]


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form, using pointer jumping (path doubling)."""
    roots_df = forms_df.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = look_up(
            roots_df, "root", roots_df.toDF("root", "further"), "left", spread_by="word"
        )
        step = Measured(joined_df, moved=count("further"))
        roots_df = step.rows.select("word", coalesce("further", "root").alias("root"))
        if not step.measures["moved"]:
            return roots_df

"""Counts that describe a text, as SQL expressions that work on one row at a time."""

import re
from collections.abc import Callable
from string import digits, punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from segue.llm.documents import WORD

REPEAT_WINDOW = 5

# Java looks listed characters up in a table, whereas it tests ranges one after the other.
_NON_LETTER = f"[{re.escape(digits + punctuation)}]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by at this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    le de la et les des en un une du que est pour qui dans par sur au avec
    el y los del se las por con no una su para es al
""".split()

# Common English insults.
ABUSIVE_WORDS = (
    "clown dumb idiot imbecile loser moron pathetic scum stupid trash worthless".split()
)


def with_measures(rows: DataFrame) -> DataFrame:
    """Replace the non-null column `text` by its measures. Words are split at ASCII white space."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    split = rows.withColumns(
        {
            "words": array_remove(F.split(text, r"\s"), ""),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    measures = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_occurrences(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_abusive_words": size(F.filter(words, lambda word: word.isin(ABUSIVE_WORDS))),
        "n_capitals": _count_occurrences(r"\p{Lu}"),
        "n_non_letters": _count_occurrences(_NON_LETTER),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    counts = [measure.cast("bigint").alias(name) for name, measure in measures.items()]
    return split.select(*rows.drop("text").columns, *counts)


def _count_occurrences(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once instead of at every mention."""
    return transform(array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """The words that lie in a window which the text holds twice or more."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(REPEAT_WINDOW)]

    def placed(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def beside_a_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step).words for step in (-1, 1))
            return entry.words.eqNullSafe(before) | entry.words.eqNullSafe(after)

        return sort_array(F.filter(ordered, has_twin).start)

    def words_covered(repeats: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return least(start - get(repeats, at - 1), lit(REPEAT_WINDOW))

        return aggregate(transform(repeats, added), lit(0), lambda total, n: total + n)

    repeats = _bind_once(sort_array(transform(starts, placed)), beside_a_twin)
    # Most texts repeat nothing, which distinct hashes prove without sorting the windows.
    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    all_differ = size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1
    none = when((size(words) <= REPEAT_WINDOW) | all_differ, 0)
    return none.otherwise(_bind_once(repeats, words_covered))

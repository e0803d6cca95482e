"""Line-first quality rules: clean a text line by line, then judge what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import BLANK_RUN, let, word_array

#: Phrases that mark a short line as boilerplate.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies",
    "enable javascript", "subscribe to our", "sign up for our", "click here to", "licensed under", "released under the",
)


def good_line(line: Column) -> Column:
    """Whether a line reads as prose; a blank line does.

    Navigation: two or more separated labels of 40 characters or less each.
    Punctuation: over one mark of ``!#*$%&|<>`` in 12 characters, or no sentence
    end within more than 600 characters.  Boilerplate: a line under 200
    characters with one of the phrases.
    """
    labels = F.regexp_count(line, F.lit(" [|»›•>] "))
    marks = F.regexp_count(line, F.lit("[!#*$%&|<>]"))
    size = F.length(line)
    return ~(
        ((labels >= 2) & (labels * 40 >= size))
        | ((marks >= 3) & (marks * 12 > size))
        | ((size > 600) & ~line.rlike("[.!?…。]"))
        | ((size < 200) & line.rlike("(?i)" + "|".join(BOILERPLATE)))
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Each window becomes its hash and its position.  Sorted, equal windows are
    neighbours, so the count takes n log n steps in the text's length.
    """

    def hashed(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))

    def covered(windows: Column) -> Column:
        window = lambda i: F.get(windows, i)["window"]
        found = F.filter(windows, lambda w, j: (w["window"] == window(j - 1)) | (w["window"] == window(j + 1)))
        return let(found, lambda again: F.size(F.array_distinct(F.concat(
            *[F.transform(again, lambda w: w["at"] + k) for k in range(3)]))).cast("long"))

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), hashed))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(windows, covered))


def judge(text: Column, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3) -> Column:
    """Struct of the measures, verdict and cleaned text of a text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost_share, clean_text.  ``base_failed``:
    fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows.  ``kept``: not that, and the lines that fail
    :func:`good_line` hold at most ``max_lost`` of the text.  A null text counts
    as empty and is not kept.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n")
    clean = F.array_join(F.filter(lines, good_line), "\n")
    worded = F.filter(lines, lambda line: line.rlike("[^ \\t-\\r]"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeated * m["n_words"])
        lost = F.when(F.length(text) == 0, 0.0).otherwise(1 - F.length(m["clean_text"]) / F.length(text))
        return F.struct(
            m["n_words"].alias("n_words"), F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (lost <= max_lost)).alias("kept"), lost.alias("lost_share"), m["clean_text"].alias("clean_text"),
        )

    measures = let(word_array(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"), clean.alias("clean_text")))
    return let(measures, judged)


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """doc_id and the fields of :func:`judge` for every document.

    Repeated rows give repeated results; other columns are left out.
    """
    return documents.select("doc_id", judge(F.col("text")).alias("m")).select("doc_id", "m.*")

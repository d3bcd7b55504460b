"""Group spelling variants of words by exact neighbours one character apart.

Think of all words in a trie, read forwards, and in another one, read
backwards.  A place in a word is then a pair of nodes: one for what stands
before it, one for what follows.  Two words differ

* by a replaced character if they share a pair around one skipped character,
* by an inserted one if a pair around a skipped character of the longer word
  is a pair without a gap of the shorter one.

So neighbours meet in a join on pairs of numbers.  All words at one pair have
different characters in the gap, which bounds their number by the alphabet,
whatever the vocabulary's size.  A node's number is the hash of its path, so
tasks number nodes alike without asking each other; two pairs are mistaken for
one only if both of their 64-bit numbers collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import field
from retailflow.session import stored

WORDS_PER_TASK = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 7) -> DataFrame:
    """``(id, word)`` for each run of Latin letters with at least ``min_length`` of them.

    Only A-Z are lowered.  Texts without such runs, or null, give no rows;
    repeated rows repeat theirs.
    """
    runs = F.regexp_extract_all(field(docs, text_column), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), 0)
    word = F.col("run")
    plain = F.octet_length(word) == F.length(word)
    return docs.select(field(docs, id_column).alias("id"), F.explode(runs).alias("run")).select(
        "id", F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER)).alias("word")
    )


def _before(place: Column) -> Column:
    return F.xxhash64(F.substring("word", F.lit(1), place))


def _after(place: Column) -> Column:
    return F.xxhash64(F.substring("word", place + 1, F.length("word")))


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word that has a neighbour.

    ``counts`` has distinct words and how often each occurs, ``n``.  ``best``
    is the most frequent neighbour, the first in character order among equals,
    as a struct of minus_n and word.
    """
    place, length = F.col("place"), F.length("word")
    # Each word makes some twenty rows, so the tasks are dealt by words, not by the table's few bytes.
    counts = counts.repartition(counts.count() // WORDS_PER_TASK + 1, "word")
    # Leaving out any of several equal characters in a row gives the same word, so one place stands for all.
    last_of_run = F.substring("word", place + 1, F.lit(1)) != F.substring("word", place + 2, F.lit(1))
    gaps = counts.select("word", "n", F.explode(F.sequence(F.lit(0), length - 1)).alias("place")).select(
        _before(place).alias("prefix"),
        _after(place + 1).alias("suffix"),
        "word",
        "n",
        last_of_run.cast("int").alias("kind"),
    )
    whole = counts.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("place")).select(
        _before(place).alias("prefix"), _after(place).alias("suffix"), "word", "n", F.lit(2).alias("kind")
    )
    met = (
        gaps.union(whole)
        .groupBy("prefix", "suffix")
        .agg(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "kind")).alias("met"))
        .filter("size(met) > 1")
        .select("met", F.explode("met").alias("one"))
    )
    # Gaps meet gaps, and those of kind 1 also words without one (kind 2).
    one = F.col("one")
    others = F.filter("met", lambda o: (o["word"] != one["word"]) & (F.abs(o["kind"] - one["kind"]) < 2))
    near = F.transform(others, lambda o: F.struct(o["minus_n"].alias("minus_n"), o["word"].alias("word")))
    return (
        met.select("one.word", near.alias("near"))
        .filter("size(near) > 0")
        .groupBy("word")
        .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    )


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Each frequent word with the form that it is probably a variant of.

    ``words`` has one row per occurrence in a column ``word``.  Words of at
    least ``min_length`` characters that occur ``min_count`` times or more take
    part.  ``form`` is a word's most frequent neighbour if that occurs ``times``
    times as often, else null; ``root`` is where the forms lead to in the end,
    the word itself if it has none.  Also n, n_near and form_n.
    """
    counts = stored(
        words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count),
        "word-counts",
    )
    near = near_words(counts)
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    judged = stored(
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _follow(judged.filter("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(forms: DataFrame) -> DataFrame:
    """Replace each root by its own root until none has one.

    Each round doubles the steps taken, and frequencies grow along them, so
    few rounds do for any vocabulary.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = stored(
            forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots"
        )

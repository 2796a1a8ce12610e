"""Misspelled product names, joined to the product they mean.

A typing error makes a rare word that is one edit away from a common one. Each word is filed under hashes
of itself and of itself less one character. Words one edit apart always share such a key, and only words
that differ in one place can share one, so no key gathers many words, however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.functions.names import clean_name

#: How many times heavier a word must be than a near one for that to count as its misspelling.
HEAVIER = 10
#: Least number of characters of the longer of two near words.
LEAST_LENGTH = 4


def _without(word: Column, place: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))


def _swapped(a: Column, b: Column) -> Column:
    """True if swapping two neighbouring characters turns one word into the other."""
    def swap(i: Column) -> Column:
        ends = F.substring(a, F.lit(1), i - 1), F.substring(a, i + 2, F.length(a))
        return F.concat(ends[0], F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), ends[1])

    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swap(i) == b)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words (``word``, ``other``) one edit apart, with their weights, in both directions.

    An edit adds, drops or replaces a character, or swaps two neighbours. Words with digits have no near ones.
    """
    word = F.col("word")
    fit = words.where(~word.rlike(r"\p{Nd}") & (F.length(word) >= LEAST_LENGTH - 1))
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.xxhash64(_without(word, i)))
    keyed = fit.select("word", "weight", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(word)), shorter))).alias("key"))
    others = keyed.select("key", F.col("word").alias("other"), F.col("weight").alias("other_weight"))
    # Only a much heavier word can be what was meant, which leaves out most pairs before they are compared.
    pairs = keyed.join(others, "key").where(F.col("other_weight") >= HEAVIER * F.col("weight"))
    edits = F.levenshtein("word", "other", 2)
    near = (edits == 1) | ((edits == 2) & _swapped(word, F.col("other")))
    long_enough = F.greatest(F.length("word"), F.length("other")) >= LEAST_LENGTH
    return pairs.drop("key").distinct().where(long_enough & near)


def meant_words(words: DataFrame) -> DataFrame:
    """For each misspelled word of (``word``, ``weight``), the word it ends at (``meant``).

    A word joins its heaviest near word that is heavy enough; of equal ones, the first by code points. That
    word may join a further one. Weights grow tenfold at each step, so few steps reach every end.
    """
    best = F.min_by("other", F.struct(-F.col("other_weight"), F.col("other")))
    links = near_words(words).groupBy("word").agg(best.alias("meant")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("meant"), F.col("meant").alias("further"))
        if links.join(onward, "meant", "left_semi").isEmpty():
            return links
        links = links.join(onward, "meant", "left").select("word", F.coalesce("further", "meant").alias("meant")).checkpoint()


def spelled_products(facts: DataFrame) -> DataFrame:
    """Each clean spelling among the facts' names with its ``product``, ``rows`` and ``total_value``.

    The product is the spelling with every misspelled word replaced by the one that was meant. NULL names
    take no part.
    """
    raw = facts.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("rows"), F.sum("value").alias("total_value"))
    spellings = raw.groupBy(clean_name("name").alias("spelling")).agg(
        F.sum("rows").alias("rows"), F.sum("total_value").alias("total_value")).checkpoint()
    parts = F.split("spelling", " ")
    words = spellings.select(F.explode(F.array_distinct(parts)).alias("word"), "rows").groupBy("word")
    meant = meant_words(words.agg(F.sum("rows").alias("weight")))
    placed = spellings.select("spelling", F.posexplode(parts).alias("place", "word"))
    # Only spellings with a misspelled word are put together anew.
    wrong = placed.join(meant, "word").select("spelling").distinct()
    mended = placed.join(wrong, "spelling", "left_semi").join(meant, "word", "left").groupBy("spelling").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("meant", "word").alias("word")))).alias("words"))
    mended = mended.select("spelling", F.array_join("words.word", " ").alias("product"))
    return spellings.join(mended, "spelling", "left").select(
        "spelling", F.coalesce("product", "spelling").alias("product"), "rows", "total_value")


def product_totals(spellings: DataFrame) -> DataFrame:
    """Spellings, rows, rows named otherwise and total value of each product."""
    otherwise = F.when(F.col("spelling") != F.col("product"), F.col("rows")).otherwise(0)
    return spellings.groupBy("product").agg(
        F.count("*").alias("spellings"), F.sum("rows").alias("rows"), F.sum(otherwise).alias("joined_rows"),
        F.sum("total_value").alias("total_value"))

"""Counterfactual sentence pairs that differ only in an identity term."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.functions.sql import lookup

# Neutral, lowercase identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("female", "male", "transgender", "nonbinary"),
    ("woman", "man"),
    ("women", "men"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("mexican", "chinese", "indian", "american", "nigerian", "german"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)


def swap_identity_terms(
    texts_df: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct ``sentence`` in ``text`` that contains an identity term with every ``swapped`` variant."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    any_term_pattern = rf"(?iu)\b({'|'.join(map(re.escape, substitutes))})\b"
    sentences_df = texts_df.select(
        F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    matched_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("sentence"), F.lit(any_term_pattern))
    )
    matches_df = (
        sentences_df.filter(F.col("sentence").rlike(any_term_pattern))
        .distinct()
        .withColumn("term", F.explode(matched_terms))
    )
    pairs_df = matches_df.withColumn(
        "stand_in", F.explode(F.expr(lookup("term", substitutes)).cast("array<string>"))
    )
    term_pattern = F.concat(F.lit(r"(?iu)\b\Q"), "term", F.lit(r"\E\b"))
    return pairs_df.select(
        "sentence",
        F.regexp_replace("sentence", term_pattern, F.col("stand_in")).alias("swapped"),
    )

"""Group the spelling variants in a corpus under more frequent forms at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.functions.sql import literal, to_agg_columns
from earlywarn.llm.documents import doc_id, text
from earlywarn.llm.trie_frontier import find_one_edit_pairs
from earlywarn.operators.skew import broadcast_or_salted_join
from earlywarn.sources.storage import materialize

# ASCII letters plus the last quarter of Latin-1 (U+00C0 to U+00FF).
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_WORD_LENGTH = 5
MIN_WORD_COUNT = 3
DOMINANCE_RATIO = 2


def extract_words(
    documents_df: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every run of at least ``min_length`` letters, with A-Z lowercased.

    Null or empty texts yield no words, and duplicate rows are not deduplicated. Each text is split by a single task,
    however long it is. Empty input returns no rows, and other columns are ignored.
    """
    matches = F.explode(
        F.regexp_extract_all(text(), F.lit(f"{letter_pattern}{{{min_length},}}"), 0)
    ).alias("run")
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_expr = (
        f"if(octet_length(run) = length(run), lower(run), {translate_expr})"
    )
    return documents_df.select(doc_id(), matches).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def group_variants(
    occurrences_df: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return a row for each ``word`` with at least ``min_length`` code points and frequency ``n`` >= ``min_count``.

    ``n_near`` counts the words that differ from it by one inserted, deleted or substituted code point. The most
    frequent of these (ties go to the first in code point order) is its ``form`` if that word's frequency ``form_n`` is
    at least ``dominance_ratio * n``; otherwise both are null. ``root`` is the canonical form, found by following
    ``form`` transitively, or the word itself if it has no ``form``.

    ``occurrences_df`` has one row per occurrence, as returned by ``extract_words``. Null words, words containing a
    space and other columns are ignored. Words may be of any length, and empty input returns no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "the dominance must be above 1, or forms could lead in a circle"
        )
    counts_df = (
        occurrences_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words_df = materialize(
        counts_df.filter(f"n >= {min_count} AND NOT contains(word, ' ')"), "words"
    )

    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    candidate_expr = f"if(other_n >= {literal(dominance_ratio)} * n, struct(-other_n AS rarity, other), NULL)"
    neighbours_by_word = (
        find_one_edit_pairs(words_df).selectExpr(symmetric_pairs_expr).groupBy("word")
    )
    best_match_df = neighbours_by_word.agg(
        *to_agg_columns({"n_near": "count(*)", "best": f"min({candidate_expr})"})
    )
    forms_df = words_df.join(best_match_df.hint("merge"), "word", "left").selectExpr(
        "word",
        "best.other AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "-best.rarity AS form_n",
    )
    forms_df = materialize(forms_df, "forms")
    resolved_df = forms_df.join(
        _resolve_canonical_forms(forms_df).hint("merge"), "word", "left"
    )
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_canonical_forms(forms_df: DataFrame) -> DataFrame:
    """Find the root of each word that has a form by pointer jumping, which doubles the path covered per iteration."""
    pointers_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        hops_df = materialize(
            broadcast_or_salted_join(
                pointers_df, pointers_df.toDF("root", "further"), "root"
            ),
            "roots",
        )
        pointers_df = hops_df.selectExpr("word", "coalesce(further, root) AS root")
        if hops_df.filter("further IS NOT NULL").isEmpty():
            return pointers_df

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from earlywarn.llm import jobs
from earlywarn.llm.spelling import group_variants, extract_words
from earlywarn.llm.trie_frontier import find_one_edit_pairs
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    stored,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall(r"[A-Za-zÀ-ÿ]+", ascii_lower(text or ""))


def build_reference_groups(words: list[str]) -> Counter:
    """Return the expected spelling variant groups, comparing only words that share a single-deletion key."""
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3
    }
    deletion_index = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for first, second in {
        pair for group in deletion_index.values() for pair in combinations(group, 2)
    }:
        if is_one_edit_apart(first, second):
            neighbours[first].add(second)
            neighbours[second].add(first)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return Counter(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def test_find_one_edit_pairs_returns_each_pair_once(spark, many_slices):
    rng = random.Random(3)
    short_words = {
        "".join(rng.choices("aab🙂", k=rng.randint(0, 7))) for _ in range(700)
    }
    stem = "é" + "xy" * 40
    long_words = {stem + suffix for suffix in ("", "q", "r", "qq")} | {
        stem[1:],
        stem[:41] + stem[42:],
        "z" + stem[1:],
    }
    counts = {word: n for n, word in enumerate(sorted(short_words | long_words))}
    actual = find_one_edit_pairs(
        create_local_table(spark, counts.items(), "word string, n bigint").repartition(
            3
        )
    ).collect()
    expected = [pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)]
    assert sorted(tuple(sorted((row.word, row.other))) for row in actual) == expected
    assert all(
        (row.n, row.other_n) == (counts[row.word], counts[row.other]) for row in actual
    )


def test_group_variants_handles_ties_chains_and_edge_case_rows(spark):
    word_counts = {
        "colour": 3,
        "COLOR": 6,
        "colon": 12,
        "colin": 24,
        "dolin": 48,
        "molin": 48,
        "colors": 4,
        "rarer": 2,
    }
    word_counts |= {"Élite": 7, "éliTE": 3, "lite": 50, "x" * 3_000: 8, "x" * 2_999: 3}
    rows = [
        *make_edge_case_rows(),
        *enumerate(f"{word},1" * n for word, n in word_counts.items()),
    ]
    groups = collect_multiset(
        group_variants(extract_words(documents(spark, rows))), *COLUMNS
    )
    assert groups == build_reference_groups(
        [word for _, text in rows for word in extract_letter_runs(text)]
    )
    assert {
        ("colour", "color", "dolin", 3, 1, 6),
        ("colors", None, "colors", 4, 1, None),
    } < groups.keys()
    assert ("élite", "Élite", "Élite", 3, 1, 7) in groups


@pytest.mark.parametrize(
    "uses", [[], [None, "two words", "alone"] * 3], ids=["no words", "one word"]
)
def test_group_variants_handles_vocabulary_without_pairs(spark, uses):
    words_df = create_local_table(
        spark, [(word, "clash") for word in uses], "word string, n string"
    )
    assert group_variants(words_df).collect() == [
        ("alone", None, "alone", 3, 0, None)
    ] * bool(uses)


def test_job_matches_reference_grouping(spark, data_folder):
    words = [
        word
        for (text,) in stored(data_folder, "documents", "text")
        for word in extract_letter_runs(text)
    ]
    assert collect_multiset(
        jobs.spelling_variants(spark, data_folder), *COLUMNS
    ) == build_reference_groups(words)

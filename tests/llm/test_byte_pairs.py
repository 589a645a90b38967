import json
import random
import struct
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer
from tokenizers.models import BPE

from earlywarn.llm import jobs
from earlywarn.llm.byte_pairs import BpeDecoder, BpeEncoder, decode_ids, encode_texts
from earlywarn.llm.merge_automaton import MergeAutomaton
from tests.llm.corpus import (
    edge_case_text_strategy,
    collect_multiset,
    documents,
    make_edge_case_rows,
    stored,
)

TOKENIZER_FILES = [jobs.COUNTING_TOKENIZER, jobs.BINARY_TOKENIZER]


def definition(name: str) -> dict:
    return json.loads(Path(jobs.get_tokenizer_path(name)).read_text())


@cache
def codecs(name: str) -> tuple[Tokenizer, BpeEncoder, BpeDecoder]:
    return (
        Tokenizer.from_file(jobs.get_tokenizer_path(name)),
        BpeEncoder(definition(name)),
        BpeDecoder(definition(name)),
    )


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    reference = codecs(name)[0]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_only_canonical_tokenizations_for_random_merges(seed):
    """A two-letter alphabet produces overlapping merges, self-merges and unreachable merges."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    automaton = MergeAutomaton(vocabulary, merges)
    reference = BPE(vocabulary, merges)

    def get_canonical_ids(word: str) -> list[int]:
        return [token.id for token in reference.tokenize(word)]

    for letters in (
        letters for length in range(11) for letters in product("ab", repeat=length)
    ):
        assert automaton.encode(
            [vocabulary[letter] for letter in letters]
        ) == get_canonical_ids("".join(letters))
    for ids in product(range(len(tokens)), repeat=3):
        assert automaton.accepts(ids) == (
            get_canonical_ids("".join(tokens[n] for n in ids)) == list(ids)
        )


def test_rejects_out_of_order_merges_and_dropout():
    with pytest.raises(ValueError, match="precedes one of its parts"):
        MergeAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    dropout_config = definition(TOKENIZER_FILES[0])
    dropout_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeEncoder(dropout_config)


@pytest.mark.parametrize(
    "unknown", [{}, {"unk_token": "?"}], ids=["left out", "replaced"]
)
def test_out_of_vocabulary_characters_match_reference(unknown):
    reference = Tokenizer(
        BPE({"a": 0, "b": 1, "ab": 2, "?": 3}, [("a", "b")], **unknown)
    )
    texts = ["azzb", "z", "abz ab"]
    actual = BpeEncoder(json.loads(reference.to_str())).encode(pa.array(texts))
    assert actual.to_pylist() == [reference.encode(text).ids for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None)
@given(texts=strategies.lists(edge_case_text_strategy | strategies.text(), max_size=6))
def test_round_trip_matches_reference_for_arbitrary_texts(name, texts):
    _, encoder, decoder = codecs(name)
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), decoder.decode(ids).to_pylist())) == [
        reference_round_trip(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_matches_reference_for_arbitrary_ids(name):
    reference, _, decoder = codecs(name)
    rng = random.Random(1)
    rows = [
        list(range(60_000)),
        [],
        *([rng.randrange(300) for _ in range(5)] for _ in range(200)),
    ]
    decoded = decoder.decode(
        pa.array([*rows, None, [None, -4, 70]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in [*rows, [], [70]]
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_handles_edge_case_rows_and_preserves_other_columns(spark, name):
    rows = [*make_edge_case_rows(), (1, "ha" * 50_000 + "=" * 20_001)]
    path = jobs.get_tokenizer_path(name)
    corpus = documents(spark, rows)
    result = decode_ids(encode_texts(corpus, path), path)
    assert result.columns == [*corpus.columns, "decoded"]
    actual = Counter(
        str((row.doc_id, row.token_ids, row.decoded)) for row in result.collect()
    )
    assert actual == Counter(
        str((doc_id, *reference_round_trip(name, text))) for doc_id, text in rows
    )
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []


def test_job_matches_reference_without_shuffle(spark, data_folder):
    expected = Counter()
    for doc_id, text in stored(data_folder, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(TOKENIZER_FILES[0], text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected[
            doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)
        ] += 1
    result = jobs.byte_pair_digests(spark, data_folder)
    assert (
        collect_multiset(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan and plan.count("coalesce(text") == 1

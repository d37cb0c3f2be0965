"""Tests comparing byte-pair encoding with a naive implementation and the tokenizers library."""

import hashlib
import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offermill.llm.bpe import BpeCodec, decode_ids, encode_texts, round_trip_texts
from offermill.llm.prefix_encoder import PrefixEncoder
from offermill.llm.queries import TOKENIZER_FILE, document_tokens
from offermill.session import create_small_dataframe
from tests.llm.corpus import documents, read_table_rows, tokenizer_file
from tests.support import assert_same_rows

EDGE_CASE_STRINGS = [
    *"aZ9 \t\n\r'.<|>\x00\x1c\x7f\x85\xa0 ̸́éİΣßK😀中",
    "'s",
    "'RE",
    "'ll",
    "  ",
]
EDGE_CASE_STRINGS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|endof",
    "text|>",
    "</w>",
    "the",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_file(request.param)
    return BpeCodec(path), Tokenizer.from_file(path)


def assert_matches_reference(codec_and_reference, texts: list[str]) -> None:
    codec, reference = codec_and_reference
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(["x", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_naive_bpe_on_random_merge_tables(seed):
    rng, ranks = random.Random(seed), {}
    while len(ranks) < 12:
        ranks.setdefault(tuple(rng.choices(range(2 + len(ranks)), k=2)), 2 + len(ranks))

    def encode_naively(word: str) -> list[int]:
        tokens = ["ab".index(symbol) for symbol in word]
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(tokens)) if p in ranks
        ]:
            merged, i = min(candidates)
            tokens[i : i + 2] = [merged]
        return tokens

    encoder = PrefixEncoder(
        {"a": 0, "b": 1}, [(*pair, merged) for pair, merged in ranks.items()]
    )
    words = sorted(
        "".join(word) for size in range(9) for word in product("ab", repeat=size)
    )
    assert list(encoder.encode(words)) == list(map(encode_naively, words))


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier ones"):
        PrefixEncoder({"a": 0}, [(0, 1, 2), (0, 0, 1)])


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_codec_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


def test_codec_matches_reference_on_very_long_words(both):
    letters = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    assert_matches_reference(both, ["a" * 100_001, letters, "!" * 50_000, " " * 50_000])


def test_byte_level_vocabulary_round_trips_text(spark):
    codec = BpeCodec(tokenizer_file("byte_bpe_50k.json"))
    texts = [None, "", "  Größe\t😀\n", "twice", "twice", "long text " * 400_000]
    documents_df = documents(spark, texts).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    expected = [(doc_id, text or "") for doc_id, text in enumerate(texts)]
    round_trip_df = decode_ids(encode_texts(documents_df, codec), codec)
    assert_same_rows(round_trip_df.select("doc_id", "decoded"), expected)
    assert round_trip_texts(documents_df.limit(0), codec).count() == 0

    edge_case_ids = [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)]
    decoded_df = decode_ids(
        create_small_dataframe(spark, edge_case_ids, "token_ids array<int>").coalesce(
            1
        ),
        codec,
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "�"]


def test_document_tokens_matches_reference(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(document_tokens(spark, small_dir), expected)

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    Tokenizer,
    Vocabulary,
    read_ranks,
)
from tests.helpers import collect_tuples, get_physical_plan, table
from tests.llm.corpus import make_documents_df, generate_prose

ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))
WHITESPACE_TEXT = st.text("a \n\xa0\u2003\u3000")
BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_texts(vocabulary, *texts):
    return vocabulary.encode(pa.array(["sliced off", *texts])[1:]).to_pylist()


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return Vocabulary(ranks), make_reference_encoder(ranks)


@settings(max_examples=400, deadline=None, database=None)
@given(ANY_TEXT | WHITESPACE_TEXT | st.text("aeinst '0.=\n\x1c\x85é😀"))
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    vocabulary, reference_encode = encoders
    texts = [text, "", f" {text}", text[::-1], text]
    token_ids = encode_texts(vocabulary, *texts)
    assert token_ids == list(map(reference_encode, texts))
    assert vocabulary.decode(pa.array(token_ids)).to_pylist() == list(
        map(str.encode, texts)
    )


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "01", "-=", "日本語の"])
def test_encodes_long_pieces_that_require_backtracking(encoders, letters):
    vocabulary, reference_encode = encoders
    piece = "".join(random.Random(0).choices(letters, k=10_001))
    assert encode_texts(vocabulary, piece) == [reference_encode(piece)]


def test_merge_rank_takes_precedence_over_longest_match():
    vocabulary = Vocabulary(BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258})
    assert encode_texts(vocabulary, "abc", "aaa") == [[ord("a"), 256], [258, ord("a")]]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_vocabulary_rejects_invalid_bpe_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_tokenizer_handles_edge_case_texts_and_token_ids(spark, tmp_path):
    ranks = BYTE_RANKS | {b"ba": 256, b" ba": 257}
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    tokenizer = Tokenizer(spark, str(tmp_path / "ranks"))
    texts = [None, "", "<|endoftext|>\0", "ba ba", "ba ba", generate_prose(0, 60_000)]

    encoded_df = (
        make_documents_df(texts)
        .orderBy("doc_id")
        .select(tokenizer.encode("text").alias("ids"))
    )

    assert collect_tuples(encoded_df.select("ids", tokenizer.decode("ids"))) == [
        (make_reference_encoder(ranks)(text or ""), (text or "").encode())
        for text in texts
    ]
    assert (
        get_physical_plan(encoded_df.select("ids", tokenizer.decode("ids"))).count(
            "encode("
        )
        == 1
    )
    edge_case_df = table(
        "ids array<int>", [(None,), ([97, None],), ([999],), ([257],)]
    ).coalesce(1)
    assert collect_tuples(edge_case_df.select(tokenizer.decode("ids"))) == [
        (b"",),
        (None,),
        (None,),
        (b" ba",),
    ]
    assert make_documents_df([]).select(tokenizer.encode("text")).collect() == []

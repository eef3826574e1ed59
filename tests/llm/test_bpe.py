import random

import numpy as np
import pytest
import tiktoken

from panelcast.llm import bpe
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
)

SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def expected_ids(vocabulary, texts):
    ranks = dict(zip(*vocabulary.tokens.to_pydict().values()))
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, tiny_batches, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    fragments = [
        *"aeé日0٣'!  \n\t\r\x1c\x85\u00a0\u3000\u0301🙂",
        "'s",
        "'LL",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
        *[
            "a" * 301,
            "=" * 50_001,
            " " * 3000 + "x",
            random_text(1, 3000).replace(" ", ""),
            f"{random_text(2, 900)} " * 200,
        ],
    ]
    rows = collect_sorted_rows(
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary)
    )
    assert [row["token_ids"] for row in rows] == expected_ids(vocabulary, texts)
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(spark):
    rng = random.Random(1)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    random_vocab = bpe.Vocabulary.of(
        SINGLE_BYTE_VOCAB | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = [
        *map(bytes.decode, tokens),
        *("".join(rng.choices("abc", k=size)) for size in [*range(60), 2000]),
    ]
    rows = collect_sorted_rows(
        bpe.encode(
            make_documents(spark, texts), random_vocab, packed=True, decode_again=True
        )
    )
    assert [
        np.frombuffer(row["token_ids"], "<u4").tolist() for row in rows
    ] == expected_ids(random_vocab, texts)
    assert [row["decoded"].decode() for row in rows] == texts


def test_unknown_and_null_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [999], [255]]
    df = create_local_frame(
        spark,
        [(*row, 0) for row in enumerate(token_id_lists)],
        "n int, token_ids array<int>, decoded int",
    )
    rows = collect_sorted_rows(bpe.decode(df, bpe.Vocabulary.of(SINGLE_BYTE_VOCAB)))
    assert [row["decoded"] for row in rows] == [b"hi", b"", None, None, None, b"\xff"]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})

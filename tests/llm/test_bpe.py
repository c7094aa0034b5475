import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from coterie.llm.bpe import RankQueue, Vocabulary, decode_tokens, encode, encode_texts
from coterie.llm.pretokens import split_pretokens
from coterie.llm.queries import VOCABULARY_FILE, document_tokens
from tests.folders import to_multiset
from tests.llm.corpora import make_document, make_edge_case_documents

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"'''strevmld   \n\t1٣½.!é中😀\u00a0\u0085\u001c\u0301\u3000\x00",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_random_texts(alphabet, seed=0, n_texts=4000):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(n_texts)]


def test_pretokenization_matches_reference_regex():
    texts = make_random_texts(EDGE_CASE_FRAGMENTS)
    pretokens, offsets = split_pretokens(pa.array(texts))
    actual = pa.LargeListArray.from_arrays(
        offsets, pretokens.cast(pa.string())
    ).to_pylist()
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


def test_encode_matches_tiktoken_on_edge_cases_and_long_pretokens(vocabulary):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        *make_random_texts(EDGE_CASE_FRAGMENTS),
        long_word,
        "a" * 20_001,
        " " * 5001 + "x",
        "=-" * 9000,
    ]
    assert encode(pa.array(texts), vocabulary).to_lists().to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_pretoken_boundaries_match_tiktoken_for_every_code_point():
    """With these merges, token ids reveal whether a character shares a pretoken with the next letter, digit or symbol."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = [
        *byte_tokens,
        *(
            byte_token + suffix
            for byte_token in byte_tokens
            for suffix in (b"a", b"1", b"!")
        ),
    ]
    vocabulary = Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for suffix in "a1!":
        texts = [
            suffix.join(characters[start : start + 50]) + suffix
            for start in range(0, len(characters), 50)
        ]
        actual = encode(pa.array(texts), vocabulary).to_lists().to_pylist()
        assert actual == list(map(make_tiktoken_encoder(vocabulary), texts))


@pytest.mark.parametrize("seed", range(12))
def test_encode_matches_tiktoken_when_merges_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50)
    )
    vocabulary = Vocabulary.of(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([n]) for n in range(256)), *merged_tokens]
            )
        }
    )
    texts = make_random_texts("ab", seed, 500)
    assert encode(pa.array(texts), vocabulary).to_lists().to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 63, 64, 262_144])
    queue.push(ranks, np.arange(len(ranks)))
    for rank in np.unique(ranks):
        popped_rank, positions = queue.pop()
        assert (popped_rank, sorted(positions)) == (
            rank,
            np.flatnonzero(ranks == rank).tolist(),
        )
    assert not queue


def test_document_tokens_match_tiktoken_on_sample_data(
    spark, sample_dir, sample, vocabulary
):
    encode_text = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text, *_ in sample("documents"):
        token_ids = np.array(encode_text(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert to_multiset(document_tokens(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [make_document(1, None)], []],
    ids=["odd", "only null", "empty"],
)
def test_encode_decode_round_trip(table, vocabulary, rows, packed):
    decoded = decode_tokens(
        encode_texts(table(rows), vocabulary, packed), vocabulary
    ).collect()
    assert to_multiset(
        (row.doc_id, bytes(row.decoded)) for row in decoded
    ) == to_multiset((r[0], (r[1] or "").encode()) for r in rows)


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    assert (
        decode_tokens(
            spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS token_ids"), vocabulary
        )
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_tokens(
            spark.sql("SELECT array(1, -1) AS token_ids"), vocabulary
        ).collect()

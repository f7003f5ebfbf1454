"""Token ids against tiktoken, token counts against the tokenizers library."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from tracemill.llm import byte_bpe, token_counts
from tracemill.llm.queries import ranks_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [" ", "  ", "\n", " ", " ", "　", "\x85", "\x1c", "a", "'s", " '", "don't", "été", "日本", "🙂", "١٢", "42", "!?", "the", "token"]


def odd_texts(n, seed=4):
    rng = random.Random(seed)
    return [None, "", " ", "x" * 200_000, *("".join(rng.choices(ODD, k=rng.randint(0, 14))) for _ in range(n))]


@pytest.fixture(scope="module")
def reference():
    with open(ranks_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_spans_match_the_rank_file(documents, reference):
    texts = odd_texts(3000)
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents(texts), ranks_path()), ranks_path()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == reference.encode_ordinary(text)
        assert r.restored and bytes(r.decoded) == text.encode()
        for i, a, b in zip(r.token_ids, r.token_starts, r.token_ends, strict=True):
            assert reference.decode_single_token_bytes(i) in text[a:b].encode()


def test_lists_that_split_characters_decode_to_their_bytes(spark, reference):
    ids = reference.encode_ordinary("🙂日")
    rows = spark.createDataFrame([(ids[:1],), (None,), ([],)], "token_ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode_tokens(rows, ranks_path()).collect()] == [reference.decode_bytes(ids[:1]), b"", b""]


def test_counts_match_the_library(documents):
    vocabulary = token_counts.zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [*odd_texts(2000, 5), "漢字かな交じり文" * 20_000, "🙂x" * 30_000, "The committee's (unanimous) decision ▁ was▁final"]
    rows = token_counts.count_tokens(documents(texts), vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", range(20))
def test_equal_scores_follow_the_library(seed):
    """Few letters and few distinct scores, so that many splits tie."""
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)}
    vocabulary = [("<unk>", 0.0), *((p, -float(rng.randint(1, 3))) for p in sorted(pieces))]
    library, counter = Tokenizer(models.Unigram(vocabulary, unk_id=0)), token_counts.UnigramCounter(vocabulary)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 20))) for _ in range(300)]
    assert [counter.tokens(w) for w in words] == [len(library.encode(w).ids) for w in words]

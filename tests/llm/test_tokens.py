"""Token ids and counts against the libraries that define them."""

from __future__ import annotations

import random

import numpy as np
import tiktoken

from marketflow.llm.merge_replay import SPLIT_PATTERN, encode_documents, load_ranks
from marketflow.llm.pretokens import splitter
from marketflow.llm.tables import vocabulary_bytes
from marketflow.llm.token_counts import count_tokens, load_counter

RANKS, WORDS = vocabulary_bytes("byte_bpe_multi_50k.tiktoken"), vocabulary_bytes("word_bpe_49k.json")
# Made-up odd text: contractions, spaces of all kinds, case rules, combining marks, special strings.
PARTS = ["'s", "'LL", " ", "  ", "\n", "\x1c", "\xa0", "a", "aaa", "the", "Σ", "İ", "한", "ᄀ", "ᅡ", "é", "é", "٣", "½",
         "😀", "՘", "<|endoftext|>", "-", "_", "\0", "ᲊ", "日本", "ﬁ"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(n)] + ["a" * 5000, "", "ab" * 3000]


def test_ids_match_the_library_and_decode_to_the_text():
    coder, texts = load_ranks(RANKS), odd_texts(3000)
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    ids = coder.encode(texts, splitter(SPLIT_PATTERN))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [own.encode_ordinary(t) for t in texts]
    assert [coder.decode(i) for i in ids] == [t.encode() for t in texts]


def test_counts_match_the_library():
    counter, texts = load_counter(WORDS), odd_texts(3000)
    assert counter.count(texts) == [len(counter.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_missing_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "a cat", "y"), (3, "a cat", "y"), (None, "a cat", "z")],
                               "doc_id long, text string, note string")
    coded = encode_documents(df, RANKS, decode=True).collect()
    assert sorted((len(r.token_ids) // 4, bytes(r.decoded)) for r in coded) == [(0, b""), (0, b""), *[(2, b"a cat")] * 3]
    assert sorted(r.n_tokens for r in count_tokens(df, WORDS).collect()) == [0, 0, 2, 2, 2]
    assert encode_documents(df.limit(0), RANKS).count() == 0

"""Token counts equal the tokenizer's own encoding of each whole text."""

import os
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakekit.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.PieceCounter(path)


def encoded(counter, texts):
    return [len(e) for e in counter.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_whole_table(spark, small_dir, counter):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = token_counts.document_tokens(spark, small_dir).collect()
    want = dict(zip(texts, encoded(counter, texts.values())))
    assert {r.doc_id: r.n_tokens for r in got} == want and len(got) == len(texts)
    assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 1024) for r in got)


def test_odd_rows(spark, path, counter):
    texts = [None, "", "  \n\n x", "a<|endoftext|>b<|endoftext|>", "don't  we'll'''s", "x" * 20000, "\x1c\x1d a\x85b c​", "ⅷ٣ 漢字 😀👩‍🚀 \U0001e900 ᲀ"]
    docs = spark.createDataFrame([(i % 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i % 5, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, encoded(counter, texts))))


def test_every_character_between_blanks(counter):
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}1 {c}{c} {c} !" for c in characters[i : i + 64]) for i in range(0, len(characters), 64)]
    assert counter.count(texts) == encoded(counter, texts)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(), max_size=4))
def test_any_text(counter, texts):
    assert counter.count(texts) == encoded(counter, texts)

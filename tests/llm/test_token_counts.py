import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm.queries import documents_by_token_count
from clicktrail.llm.token_counts import TokenCounter, default_tokenizer, token_count, whole_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def encoded(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_whole_table(spark, sf001, sample_rows, tokenizer):
    found = {r.doc_id: r for r in documents_by_token_count(spark, sf001).collect()}
    for row in sample_rows("documents"):
        n = encoded(tokenizer, row.text)
        assert found[row.doc_id] == (row.doc_id, len((row.text or "").encode()), n, n > 1024)


def test_made_up_texts(tokenizer):
    # Pieces chosen to meet every rule of the word pattern, special tokens,
    # and characters that only newer versions of Unicode know.
    draw = random.Random(0)
    pieces = [*"aA1 '\n\t!s—é漢٣\x85​՘꟎", "'s", "'re", "   ", "<|endoftext|>", "<|end"]
    counter = TokenCounter(tokenizer, whole_tokens(tokenizer))
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert counter.count(text) == encoded(tokenizer, text), text


def test_whole_tokens_encode_alone(tokenizer):
    whole = whole_tokens(tokenizer)
    assert len(whole) > 49_000 and " the" in whole and "<|endoftext|>" not in whole
    assert all(encoded(tokenizer, s) == 1 for s in whole)


def test_odd_rows(documents, tokenizer):
    texts = [None, "", "x" * 100_000, "word " * 50_000, "same", "same"]
    docs = documents(*texts).withColumn("n_tokens", F.lit("clash"))
    rows = docs.select("doc_id", token_count(F.col("text"), default_tokenizer()).alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {i: encoded(tokenizer, t) for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_count(F.col("text"), default_tokenizer())).count() == 0

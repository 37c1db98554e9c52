"""Exact round trips through the token files, and optimal code lengths."""

import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.session import scratch_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_code_lengths_are_optimal_where_the_limit_does_not_bind():
    counts = np.random.default_rng(1).integers(1, 50, 300)
    lengths = token_files.code_lengths(counts)
    assert (lengths * counts).sum() == huffman_cost(counts.tolist())


def test_code_lengths_keep_the_limit():
    lengths = token_files.code_lengths(2 ** np.arange(40), 7)
    assert lengths.max() == 7 and (0.5**lengths).sum() == 1


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 5000])
def test_bits_round_trip(n):
    rng = np.random.default_rng(n)
    lengths = token_files.code_lengths(rng.integers(1, 10**6, 700) ** 2)
    codes = token_files.canonical_codes(lengths)
    wanted = np.minimum(rng.geometric(0.02, n), 699)
    order = np.argsort(lengths, kind="stable")
    width = np.left_shift(1, 16 - lengths[order])
    bits, marks = token_files.pack(lengths[wanted], codes[wanted])
    got = token_files.unpack(bits, marks, n, np.repeat(order, width), np.repeat(lengths[order], width))
    assert (got == wanted).all()


def test_more_ids_than_codes_of_16_bits(spark):
    ids = np.random.default_rng(6).permutation(100_000).astype("<u4")
    df = spark.createDataFrame([(1, ids[:70_000].tobytes()), (0, ids[60_000:].tobytes())], "doc_id long, ids binary")
    path = scratch_dir(spark, "test-token-files")
    token_files.write_files(df, path)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4") for r in token_files.read_files(spark, path).collect()}
    assert (got[1] == ids[:70_000]).all() and (got[0] == ids[60_000:]).all()


@pytest.mark.parametrize("width", [2, 4])
def test_files_hold_the_library_ids_in_order(spark, width):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["It's", "the", "Élan", "x1y22", "<|endoftext|>", "a|b", "İx", "ǅ", "ﬁn", "ª", "ʰx", "a\tb", "ça va", "日本語", "!!", "İI", "ΟΔΟΣ", "é"]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n ", "word " * 3000, "́ a", "🙂🙂 x"]
    docs = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ids string").repartition(5)
    path = scratch_dir(spark, "test-token-files")
    token_files.write_files(token_files.encode(df, VOCABULARY, 2, width), path, width)
    found = token_files.with_starts(spark, path, token_files.read_files(spark, path)).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for (doc_id, text), row in zip(sorted(docs), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    path = scratch_dir(spark, "test-token-files")
    token_files.write_files(token_files.encode(df, VOCABULARY, 2), path)
    assert token_files.read_files(spark, path).count() == 0

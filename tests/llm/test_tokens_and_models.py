"""Tokenizers against their own libraries, and trained models on pages and texts held out."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from buzzboard.llm import byte_bpe, main_text, token_files
from buzzboard.llm.labelled_pages import labelled_pages

PARTS = ["a", "The", "'s", "'", "19", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "ß", "漢字", "!",
         "é", "\x00", "😀", "ing", "Σ", "<|endoftext|>"]


def _made_up(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15))) for _ in range(count)]


def test_byte_bpe_gives_the_ids_of_the_rank_library():
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, byte_bpe.VOCABULARY))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    texts = _made_up(3000, 1) + ["word " * 5000, "x" * 3000]
    for text, ids in zip(texts, byte_bpe.coder(folder).encode_all(texts)):
        assert ids.tolist() == other.encode_ordinary(text)
        assert byte_bpe.coder(folder).decode(ids.tolist()) == text.encode()


def test_byte_bpe_forgets_words_that_came_once():
    # Words made up for the test: in each text 200 new ones between two that come again.
    texts = [" ".join(["often", *(f"w{200 * i + j}" for j in range(200)), "again"])
             for i in range(2500)]
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)))
    tracemalloc.start()
    try:
        for text, ids in zip(texts, coder.encode_all(texts)):
            assert coder.decode(ids.tolist()) == text.encode()
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 40e6  # all 500,000 words would take 64 MB


def test_encoded_documents_round_trip(spark):
    texts = [None, "", *_made_up(30, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    coded = byte_bpe.encoded_documents(docs)
    back = coded.select("doc_id", byte_bpe.decoded_text(coded["token_ids"]).alias("raw"))
    assert {r["doc_id"]: bytes(r["raw"]).decode() for r in back.collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.round_trip_digests(docs.limit(0)).count() == 0
    assert byte_bpe.encoded_documents(docs.limit(0)).count() == 0


def test_token_files_hold_the_ids_in_order(spark, scratch):
    texts = [None, "", *_made_up(80, 3), "long text " * 4000]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    folder = os.path.join(scratch, "token-files")
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string").repartition(5)
    token_files.write_token_files(docs, folder, shards=4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 token_files.VOCABULARY))
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.document_checksums(spark, folder).collect())) == want


def test_remembered_words_keep_the_ids_of_the_library():
    # Texts made up for the test: marks after letters of all kinds, contractions, special tokens.
    rng = random.Random(1)
    letters = "abIÀé.,;:!?'\u2019s tdll09-\u0301\u00a0\n<|>\u0130ßﬁ中ǅʰ\u0958"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    texts += ["it's, don't. x<|endoftext|>. a.. b,. c.,", None]
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, token_files.VOCABULARY))
    library.encode_special_tokens = True
    for text, ids in zip(texts, token_files.encoder().encode_all(texts, 1)):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u2").tolist() == expected, text


def test_token_files_of_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "no-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder)
    assert token_files.document_checksums(spark, folder).count() == 0


def test_main_text_of_pages_held_out():
    model = main_text.train(labelled_pages(200))
    right = total = 0
    for page in labelled_pages(100, seed=77):
        blocks = main_text.leaf_blocks(page)
        chosen = set(map(id, model.main_blocks(blocks)))
        right += sum((id(b) in chosen) == b.main for b in blocks)
        total += len(blocks)
    assert right >= 0.98 * total
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li>"
            "<a href=/>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First  line<br>goes"
            "\n on.<p>Second <b>one.</article><div class=comments><p>I like this.</p></div>"
            "<footer>&copy; us</footer>")
    assert model.text(page) == "A & B\n\nFirst line goes on.\n\nSecond one."
    assert [model.text(p) for p in (None, "", "<", "<!--", "<script>x", "<p></p>")] == [""] * 6

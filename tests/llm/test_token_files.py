"""Token files against the tokenizers library, whole and in parts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm import token_files
from rentscope.llm.token_files import compress, expand, read_token_files, stored_grammar, token_blocks, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_texts():
    """Made-up texts with repeats, odd characters and deliberately broken white space."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    texts += ["Don't STOP 12:30!!  \n\n <|endoftext|> it's 日本語 😀 é x ΣΑΣ ΟΔΟΣ.", "a" * 3000, None, "", " \n ", texts[0]]
    return texts + [" ".join(draw.choices(words, k=9000))]


@pytest.mark.parametrize("block", [token_files.BLOCK_IDS, 50])
def test_files_hold_what_the_library_gives(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    monkeypatch.setattr(token_files, "TASK_BYTES", 20_000)
    texts = made_texts()
    rows = [(number * 7 % 1000, text, "own") for number, text in enumerate(texts)]
    path = os.path.join(scratch_dir, "files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4), VOCABULARY, path)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    start, want, stream = 0, {}, []
    for number, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[number] = (start, ids)
        start += len(ids)
        stream += ids
    got = read_token_files(spark, path).collect()
    assert {row.doc_id: (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in got} == want
    assert len(got) == len(rows)
    for row in token_blocks(spark, path).orderBy(F.rand(4)).limit(5).collect():
        part = expand(stored_grammar(row.asDict()), 11, 29).tolist()
        assert part == stream[row.start : row.start + row.n_ids][11:29]


def test_rows_without_an_id_and_repeated_ids_are_kept(spark, scratch_dir):
    rows = [(None, "one two"), (5, "three"), (None, "one two"), (5, None), (1, "four")]
    path = os.path.join(scratch_dir, "files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), VOCABULARY, path)
    got = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in got] == [None, None, 1, 5, 5]
    ends = np.cumsum([len(row.ids) // 4 for row in got])
    assert [row.start for row in got] == [0, *ends[:-1]]


def test_no_documents_give_no_ids(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, path)
    assert read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("kind", ["empty", "one", "same", "random", "repeats", "large"])
def test_grammar_round_trip(kind):
    draw = np.random.default_rng(1)
    ids = {
        "empty": [],
        "one": [7],
        "same": [3] * 1001,
        "random": draw.integers(0, 50_000, 5000),
        "repeats": np.tile(draw.integers(0, 90, 300), 40),
        "large": [2**31 - 1, 5] * 300,
    }[kind]
    ids = np.array(ids, dtype=np.uint32)
    grammar = compress(ids)
    assert np.array_equal(expand(grammar), ids)
    for start, stop in ((0, 1), (3, 17), (len(ids) - 2, len(ids)), (len(ids), len(ids) + 4)):
        start = max(start, 0)
        assert np.array_equal(expand(grammar, start, stop), ids[start:stop])
    if kind in ("same", "repeats", "large"):
        assert len(grammar.symbols) + 3 * len(grammar.left) < len(ids) / 2

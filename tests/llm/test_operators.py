"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentscope.llm import language_model, repeated_spans
from rentscope.llm.decontaminate import contamination, drop_contaminated
from rentscope.llm.exact_dedup import build_index, find_copies
from rentscope.llm.language_model import score_documents
from rentscope.llm.main_text import extract_main_text
from rentscope.llm.mixing import mix_documents, plan_copies, word_count
from rentscope.llm.near_dedup import near_copy_groups
from rentscope.llm.quality import score_quality
from rentscope.llm.sharding import assign_shards, permute
from rentscope.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def made_texts():
    """Made-up prose with exact and near copies, shared passages, repeats and odd characters."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(count):
        return " ".join(draw.choices(words, k=count))

    passage = prose(30)
    texts = [prose(draw.randint(1, 160)) for _ in range(40)]
    texts += [f"{prose(20)} {passage}\n{prose(9)}" for _ in range(6)]
    long_text = prose(400).split(" ")
    for place in range(0, 320, 40):
        copy = list(long_text)
        copy[place] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3], texts[50], None, None, "", " \n\t ", "one", "two words", "Und " * 90, "x" * 300]
    texts += ["Don't stop 'til 12:30!!  \n\n <|endoftext|> it's 日本語 😀", prose(4000)]
    return texts, passage


TEXTS, PASSAGE = made_texts()


@pytest.fixture(scope="module")
def rows():
    return [(number * 3, text, [None, "a", "b"][number % 3], "own", "own") for number, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_permutation_hits_every_place_once():
    import numpy as np

    for total in (1, 2, 3, 17, 64, 1000):
        assert sorted(permute(np.arange(total), total)) == list(range(total))


def test_shards_are_even_gapless_and_repeatable(documents, nothing):
    def places(frame):
        found = assign_shards(frame, [F.col("doc_id")], 7)
        assert set(found.columns) == set(SCHEMA.replace(",", "").split()[::2]) | {"slot"}
        return {row["doc_id"]: (row["shard"], row["slot"]) for row in found.collect()}

    found = places(documents)
    assert found == places(documents.repartition(5))
    slots = [sorted(slot for shard, slot in found.values() if shard == number) for number in range(7)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert assign_shards(nothing, [F.col("doc_id")], 7).count() == 0


def test_exact_copies_keep_the_largest_id(documents, rows, nothing):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for capacity in (1 << 20, 4):
        found = {row["doc_id"]: row for row in find_copies(documents, capacity=capacity).collect()}
        for doc_id, text, *_ in rows:
            row, group = found[doc_id], groups[text or ""]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), doc_id == max(group))
            assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert find_copies(nothing).count() == 0


def test_bucket_owners_choose_among_chained_texts(spark):
    # Two made-up texts with one key, and one key in each of 40 other places.
    rows = [(n, 7, 3, "x" if n % 3 else "y") for n in range(900)]
    rows += [(1000 + n, (n - 20) << 58, 1, "z") for n in range(40) if n != 20]
    entries = spark.createDataFrame(rows, "doc_id long, text_key long, text_bytes int, text_sha256 string")
    for capacity in (1, 1 << 20):
        index = build_index(entries, capacity).toPandas()
        chained = index[index["text_key"] == 7].set_index("text_sha256")
        assert chained["bucket"].nunique() == 1
        assert chained["keep_id"].to_dict() == {"x": 899, "y": 897}
        assert chained["group_size"].to_dict() == {"x": 600, "y": 300}
        assert len(index) == 2 + len({row[1] for row in rows[900:]})


def test_mix_reaches_targets_within_the_repeat_limit(spark, nothing):
    rows = [(n, "w " * (5 + n % 7), ["a", "b", "c", None][n % 4] if n > 600 else "a") for n in range(3000)]
    frame = spark.createDataFrame([*rows, (5000, None, "empty")], "doc_id long, text string, source string")
    plan = plan_copies(frame, word_count(F.col("text"))).withColumn("row", F.col("row.source")).toPandas()
    total = plan["size"].sum()
    targets = plan.drop_duplicates("row")
    assert math.isclose(targets["target"].sum(), 1.5 * total)
    assert (targets["target"] <= 2 * targets["source_size"] + 1e-6).all()
    for _, own in plan.groupby("row", dropna=False):
        taken = (own["size"] * own["copies"]).sum()
        assert abs(taken - own["target"].iloc[0]) <= 0.1 * own["target"].iloc[0]
    assert plan["copies"].max() <= 2
    mixed = mix_documents(frame, word_count(F.col("text")))
    assert mixed.columns == frame.columns and mixed.count() == plan["copies"].sum()
    assert mix_documents(nothing, word_count(F.col("text"))).count() == 0


def test_benchmark_windows_match_a_plain_search(spark, documents, rows, nothing):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items = [("p", PASSAGE.upper()), ("q", PASSAGE), ("short", "two words"), ("one", "ONE"), ("none", None), ("dots", "...")]
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(len(own), 10)
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {row["doc_id"]: row for row in contamination(documents, benchmark).collect()}
    hit_ids = set()
    for doc_id, text, *_ in rows:
        own, hit, seen = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    seen |= windows[tuple(own[at : at + size])]
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(seen))
        hit_ids |= {doc_id} if hit else set()
    left = drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert {row["doc_id"] for row in left.collect()} == {row[0] for row in rows} - hit_ids
    assert contamination(nothing, benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_passages_count_without_an_id(spark):
    frame = spark.createDataFrame([(None, f"so {PASSAGE} it"), (1, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("p", PASSAGE)], "item_id string, text string")
    found = {row["doc_id"]: (row["n_hit"], row["items"]) for row in contamination(frame, benchmark).collect()}
    assert found == {None: (30, ["p"]), 1: (0, [])}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(documents, rows, nothing, length, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        own = spaced(text)
        grams = {tuple(own[at : at + length]) for at in range(len(own) - length + 1)}
        sets[doc_id] = grams or {tuple(own)} - {()}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if root == high else root for doc_id, root in group.items()}
    groups = near_copy_groups(documents, words=length, percent=percent).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups}
    assert found == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}
    assert near_copy_groups(nothing).count() == 0


def test_near_copies_with_missing_and_repeated_ids(spark):
    one, other = (" ".join(f"{name}{n}" for n in range(100)) for name in "ab")
    rows = [(None, one), (5, f"{one} more"), (7, other), (7, "something else"), (9, f"{other} more")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row["n_shingles"], row["component_id"]) for row in near_copy_groups(frame).collect())
    assert found == [(1, 7), (98, 5), (98, 7), (99, 5), (99, 7)]


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_repeated_spans_match_a_plain_search(documents, rows, nothing, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", block_bytes)
    first, expected = {}, {}
    for doc_id, text, *_ in rows:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 49):
            if first.setdefault(body[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for at in range(len(body)) if gone[at] and (at == 0 or not gone[at - 1]))
        expected[doc_id] = (len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone) if not g))
    found = repeated_spans.remove_repeated_spans(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert repeated_spans.remove_repeated_spans(nothing).count() == 0


def test_token_counts_match_the_library(documents, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in count_tokens(documents, path).collect()}
    for doc_id, text, *_ in rows:
        tokens = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id] == (len((text or "").encode()), len(tokens))
    assert count_tokens(nothing, path).count() == 0


def test_word_scores_match_counts_and_the_model_learns(documents, rows, nothing):
    learned = F.col("doc_id") % 4 != 0
    found = {row["doc_id"]: row for row in score_documents(documents, learned).collect()}
    tokens = {doc_id: [*spaced(text), None] for doc_id, text, *_ in rows}
    counts = Counter(word for doc_id, own in tokens.items() if doc_id % 4 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, own in tokens.items():
        row = found[doc_id]
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in own)
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(word in counts for word in own)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0
    assert sum(row["score"] for row in found.values()) > sum(row["base_score"] for row in found.values())
    assert score_documents(nothing, learned).count() == 0


def test_word_scores_learn_from_every_document(spark):
    rows = [(n, f"the house has own{n // 2} rooms and a garden") for n in range(8000)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).toPandas()
    assert len(found) == 8000 and (found["score"] > found["base_score"]).all()


def test_word_scores_do_not_depend_on_the_table_size(documents, monkeypatch):
    def scores():
        found = score_documents(documents, F.col("doc_id") % 4 != 0).collect()
        return {row["doc_id"]: (row["n_known"], row["base_score"], row["score"]) for row in found}

    whole = scores()
    monkeypatch.setattr(language_model, "TABLE_WORDS", 20)
    for doc_id, row in scores().items():
        assert row == pytest.approx(whole[doc_id], rel=1e-5)


def test_quality_separates_held_out_rows(spark, nothing):
    draw = random.Random(3)
    rows = []
    for number in range(900):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 80))]
        good = number % 3 > 0
        rows.append((number, " ".join(words) + "." if good else " ".join(f"{w.upper()}!!" for w in words), int(good)))
    frame = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, label int")
    scores = score_quality(frame, frame.select("doc_id", "label"), F.col("doc_id") % 4 != 2).toPandas()
    assert scores["score"].between(0, 1).all() and len(scores) == 902
    by_id = dict(zip(scores["doc_id"], scores["score"]))
    held = [(by_id[n] >= 0.7) == bool(good) for n, _, good in rows if n % 4 == 2]
    assert sum(held) >= 0.97 * len(held)
    none = score_quality(frame, frame.select("doc_id", "label").limit(0), F.lit(True))
    assert {row["score"] for row in none.collect()} == {0.5}
    assert score_quality(nothing, frame.select("doc_id", "label"), F.lit(True)).count() == 0


def test_article_text_without_its_surroundings(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<!-- note --><div class='ad'>Buy this now.</div><article><h1>Head &amp; tail {0}</h1><p>First\n  part &lt;b&gt; "
        "<b>bold</b>.<p>Second part {0}, a &#233;.</article><footer>&copy; site</footer>"
    )
    rows = [(number, f"u{number}", page.replace("{0}", str(number))) for number in range(30)]
    frame = spark.createDataFrame([*rows, (90, None, None), (91, "u", "")], "page_id long, url string, html string")
    found = {row["page_id"]: row for row in extract_main_text(frame).collect()}
    for number, *_ in rows:
        text = f"Head & tail {number}\nFirst part <b> bold.\nSecond part {number}, a é."
        assert (found[number]["text"], found[number]["n_chars"]) == (text, len(text))
    assert found[90]["text"] == found[91]["text"] == ""
    assert extract_main_text(frame.limit(0)).count() == 0

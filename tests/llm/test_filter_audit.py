"""The filter audit against plain Python on small made-up texts."""

import random
import re
from itertools import permutations

import numpy as np

from rentscope.llm import filter_audit
from rentscope.llm.filter_audit import audit_filters, row_totals, term_matrix, unpacked


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_documents():
    """Made-up texts that fail every mix of filters, with copies, odd rows and ties at the limits."""
    draw = random.Random(5)
    rows = []
    for number in range(160):
        size = draw.choice([0, 3, 199, 200, 230])
        pool = [f"w{one}" for one in range(draw.choice([99, 100, 400]))]
        words = draw.choices(pool, k=size) if draw.random() < 0.5 else (pool * 3)[:size]
        text = " ".join(words) + draw.choice(["", " $", " ABCDEFGHIJ" * 5, "\n|É"])
        rows.append((number, text, draw.choice(["en", "fr", "", None]), "own"))
    rows += [(500 + number, rows[number % 7][1], "en", "own") for number in range(30)]
    rows += [(600, None, "fr", "own"), (601, None, "en", "own"), (None, rows[3][1], "en", "own"), (602, "A" * 9, "de", "own")]
    return rows


def failures(rows):
    first = {}
    for number, text, *_ in rows:
        if number is not None:
            first[text or ""] = min(first.get(text or "", number), number)
    for number, text, lang, _ in rows:
        text, words = text or "", words_of(text)
        yield number, lang or "", {
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": number is not None and number > first[text],
            }.items()
            if failed
        }


def expected(rows, quality, toxic):
    judged = list(failures(rows))
    out = {}
    for part in {part for _, part, _ in judged}:
        own = [(number, failed) for number, found, failed in judged if found == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [one for one in left if name in one[1]]
                left = [one for one in left if name not in one[1]]
                removals[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in failed for _, failed in own) - len(gone),
                    sum(failed == {name} for _, failed in own),
                    sum(quality.get(number) == 1 for number, _ in gone),
                    sum(toxic.get(number) == 1 for number, _ in gone),
                )
        for key in [key for key in out if key[0] == part]:
            out[key] += (removals[key[1][key[2] - 1]],)
    return out


def test_audit_matches_plain_python(spark):
    rows = made_documents()
    labels = [(number, number % 2, int(number % 5 == 0)) for number in range(0, 520, 3)] + [(601, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(4)
    got = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(row.part, row.filter_order, row.step): tuple(row)[3:] for row in got.collect()}
    quality, toxic = ({number: pair[at] for number, *pair in labels} for at in (0, 1))
    assert found == expected(rows, quality, toxic)


def test_nothing_to_audit(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents, labels).collect() == []


def test_terms_have_one_number_in_all_shards(spark, monkeypatch):
    """Shards of a few words each: equal words agree in their number, others do not."""
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 5)
    texts = ["a b b c", "c b", "", "d a A a", None, "e"]
    frame = spark.createDataFrame(list(enumerate(texts)), "about long, text string").coalesce(2)
    matrix = term_matrix(frame)
    counted = {}
    for row in matrix.collect():
        ids = unpacked(row.term_ids, row.n_entries, np.int64).tolist()
        counts = unpacked(row.counts, row.n_entries, np.uint32).tolist()
        for about, size in zip(row.about, row.row_sizes):
            counted[about] = dict(zip(ids[:size], counts[:size]))
            ids, counts = ids[size:], counts[size:]
    shared = set(counted[0]) & set(counted[1])
    assert len(set(counted[0]) | set(counted[1])) == 3 and len(shared) == 2
    assert len(set(counted[0]) & set(counted[3])) == 1
    assert len(set().union(*counted.values())) == 6
    assert {row.about: (row.n_words, row.n_distinct) for row in row_totals(matrix).collect()} == {
        place: (len(words_of(text)), len(set(words_of(text)))) for place, text in enumerate(texts)
    }


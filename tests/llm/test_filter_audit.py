"""Steps of every filter order against applying the filters one after the other."""

import random
from itertools import permutations

from tillsight.llm import filter_audit


def fails(letter, text, doc_id, all_texts):
    words = text.split()
    if letter == "A":
        return len(words) < 200
    if letter == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if letter == "C":
        return 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)
    if letter == "D":
        return any(c in text for c in "#$%&*|")
    return doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in all_texts)


def by_hand(docs, marks):
    """Apply the filters document by document, in every order."""
    texts = [(i, t or "") for i, t, _ in docs]
    found, sums = {}, {}
    for part in {s or "" for *_, s in docs}:
        own = [(i, {c for c in "ABCDE" if fails(c, t or "", i, texts)}) for i, t, s in docs if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for n, c in enumerate(order, 1):
                gone = [x for x in left if c in x[1]]
                left = [x for x in left if c not in x[1]]
                label = [marks.get(i, (0, 0)) for i, _ in gone]
                redundant = sum(c in f and bool(f & set(order[:n - 1])) for _, f in own)
                found[part, "".join(order), n] = (len(left), len(gone), redundant, sum(f == {c} for _, f in own), sum(x[0] for x in label), sum(x[1] for x in label))
                sums[part, c] = sums.get((part, c), 0) + len(gone)
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [None, "", "", "Short #1", " \t\n", "é ü" * 300, "word " * 30_000]
    texts += [" ".join(random.choices(vocabulary[:random.choice([40, 900])], k=random.choice([50, 260]))) + random.choice(["", " $5", " ABCDEFGHIJ" * 9]) for _ in range(50)]
    docs = [(i, t, random.choice(["a", "b", None])) for i, t in enumerate(texts + random.choices(texts, k=40))]
    docs += [(3, "Short #1", "a"), (3, "Short #1", "a"), (None, "Short #1", "b"), (None, None, "b")]  # repeated rows and rows without an id
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)}
    frame = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, source string, part string, mask int")
    labels = spark.createDataFrame([(i, *x) for i, x in marks.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_cells(frame, labels, filter_audit.text_filters(filter_audit.F.coalesce("text", filter_audit.F.lit(""))))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(cells, "ABCDE").collect()}
    assert got == by_hand(docs, marks)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    cells = filter_audit.failure_cells(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), filter_audit.text_filters(docs.text))
    assert filter_audit.audit_filters(cells, "ABCDE").isEmpty()

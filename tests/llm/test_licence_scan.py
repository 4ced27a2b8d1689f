"""Licence names against a plain search, and notices with small edits."""

import random
import re

from tillsight.llm import licence_scan
from tillsight.llm.licence_texts import NAMES, NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def named(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for name, label in NAMES for i in range(len(words)) if words[i: i + len(name.split())] == name.split())


def test_names_equal_a_plain_search(spark):
    random.seed(4)
    pieces = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "License", "é", "x9", "GNU general-public/license", "CC BY", "MIT License"]
    texts = [" ".join(random.choices(pieces, k=random.choice([3, 20, 60]))) for _ in range(150)] + [None, "", " \n", "Émit license", "CC BY " * 40_000]
    frame = spark.createDataFrame([(i, t, 0, 1.0) for i, t in enumerate([*texts, texts[0]])] + [(None, "mit license", 0, 1.0)],
                                  "doc_id long, text string, n_words int, score double")
    rows = licence_scan.find_licences(frame).collect()
    got = {r.doc_id: (r.n_words, sorted((x.first_word, x.label) for x in r.licences if x.by_name)) for r in rows}
    assert got == {i: named(t) for i, t in enumerate([*texts, texts[0]])} | {None: (2, [(0, "mit")])}
    assert all(r.score == 1 for r in rows if any(x.by_name for x in r.licences))


def test_edited_notices_are_found_and_prose_is_not(spark):
    random.seed(5)
    filler = " ".join(random.choices(["the", "software", "permission", "license", "free", "public", "terms", "tea", "rain"], k=300))
    texts = [filler]
    for _, notice, _ in NOTICES:
        words = notice.split()
        if len(words) > 20:
            words.insert(len(words) - 4, "indeed")  # made-up edit that shifts what follows
        texts.append(f"{filler} {' '.join(words)} {filler}")
    found = {r.doc_id: r for r in licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].licences == [] and found[0].score == 0
    for i, (label, notice, _) in enumerate(NOTICES, 1):
        places = [x for x in found[i].licences if x.label == label and not x.by_name]
        assert len(places) == 1 and abs(places[0].first_word - 300) <= licence_scan.DRIFT, label


def test_no_texts(spark):
    assert licence_scan.find_licences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()

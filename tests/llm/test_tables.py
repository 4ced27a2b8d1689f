"""Archives, embeddings, learned scores and the whole pipeline; empty tables everywhere."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from tillsight.llm import (decontamination, labelled, main_text, packing, quality, secret_scan, tables, text_duplicates, token_files,
                           toxicity, vector_duplicates, web_archives)
from tillsight.llm.token_ids import tokenizer_file
from tillsight.sources.checkpoints import run_dir


def test_archives_hold_each_payload_once(spark):
    long = "<p>é</p>" * 30
    pages = [(5, "u5", long), (3, "u3", long), (9, None, long), (4, "u\r\n4", "short"), (6, "u6", "short"), (7, "u7", None), (8, "u8", "WARC/1.1\r\n\r\n" * 20)]
    path = run_dir(spark, "test-archives")
    web_archives.write_archives(web_archives.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    got = {r.page_id: r for r in web_archives.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
        assert row.payload == (None if page_id in (5, 9) else html or "")


def test_archives_are_closed_by_size(spark):
    pages = spark.range(0, 40, 1, 2).selectExpr("id as page_id", "'u' as url", "repeat(char(97 + id % 26), 100000 + cast(id as int)) as html")
    path = run_dir(spark, "test-archives")
    web_archives.write_archives(web_archives.resolve_revisits(pages), path, file_bytes=450_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) == 10 and max(sizes) < 450_000
    back = web_archives.read_archives(spark, path).select("page_id", "url", "payload")
    assert sorted(back.collect()) == sorted(pages.collect())


def test_only_repeated_payloads_are_shuffled(spark, monkeypatch):
    pages = spark.range(3000).selectExpr("id as page_id", "'u' as url", "repeat(string(if(id % 10 = 0, id % 100, id)), 100) as html")
    broadcast = web_archives.resolve_revisits(pages)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    shuffled = web_archives.resolve_revisits(pages)
    assert sorted(shuffled.select(broadcast.columns).collect()) == sorted(broadcast.collect())
    digests = broadcast.select("payload_digest", "page_id")
    repeated = digests.join(digests.groupBy("payload_digest").count().filter("count > 1"), "payload_digest")
    unique, others = web_archives.split_by_repetition(digests, repeated.select("payload_digest").distinct(), 10)
    assert unique.count() + others.count() == 3000
    assert repeated.count() == 300 <= others.count() < 330 and unique.join(repeated, "payload_digest").isEmpty()


@pytest.mark.parametrize("block", [512, 20])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(12, 16))
    x = centres[random_.integers(0, 12, 300)] + random_.normal(size=(300, 16)) * random_.choice([0, 0.1, 0.35], (300, 1))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), recall=1 - 1e-9).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    root = np.arange(300)
    for _ in range(300):
        root = np.array([root[row].min() for row in links])
    assert [got[i].n_links for i in range(300)] == (links.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_most_pairs_at_the_threshold_are_linked(spark):
    random_ = np.random.default_rng(8)
    x = random_.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = random_.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = random_.uniform(0.9001, 0.91, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * aside]))]
    got = vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.filter("n_links = 1 and component_id = vec_id % 3000").count() >= 0.95 * 6000
    again = vector_duplicates.link_vectors(spark.createDataFrame(rows[:500] + rows[3000:3500] + rows[:2], "vec_id long, embedding array<float>"))
    assert again.filter("vec_id in (0, 1, 3000, 3001) and n_links = 2").count() >= 3  # repeated rows link with each other too
    assert got.filter("n_links > 1 or component_id <> vec_id % 3000 and n_links > 0").isEmpty()


def test_tagger_messages_equal_one_chain_at_a_time():
    random_ = np.random.default_rng(0)
    lengths = [1, 5, 700, 2]
    odds, pairs, first = random_.uniform(0.1, 3, sum(lengths)), random_.uniform(0.1, 2, (2, 2)), random_.uniform(0.5, 1, 2)
    ends = np.cumsum(lengths)
    starts = np.zeros(len(odds), bool)
    starts[ends - lengths] = True
    alpha, beta = toxicity.forward_backward(odds, starts, pairs, first)
    chances = (alpha * beta)[:, 1] / (alpha * beta).sum(1)
    for end, n in zip(ends, lengths):
        psi = np.column_stack([np.ones(n), odds[end - n: end]])
        before, after = [first * psi[0]], [np.ones(2)]
        for t in range(1, n):
            before.append(before[-1] @ pairs * psi[t] / before[-1].sum())
            after.append(pairs @ (psi[n - t] * after[-1]) / after[-1].sum())
        both = np.array(before) * np.array(after[::-1])
        assert np.allclose(chances[end - n: end], both[:, 1] / both.sum(1))


def test_learned_scores_separate_held_out_documents(spark):
    # Made-up texts: toxic ones hold words of one odd stem, poor ones repeat a word.
    random.seed(9)
    vocabulary = ["".join(random.choices("aeioulnrst", k=random.randint(2, 8))) for _ in range(800)]
    docs, labels = [], []
    for i in range(900):
        words, toxic, good = random.choices(vocabulary, k=random.randint(20, 120)), i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(4):
                words[random.randrange(len(words))] = "zzgrk" + random.choice(["a", "es", "on"])
        docs.append((i, " ".join(words) if good else " ".join(w for w in words[:9] for _ in range(9))))
        labels.append((i, int(good), int(toxic and good)))
    docs += [(5000, None), (5001, "")]
    documents, marks = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = {r.doc_id for r in marks.filter(labelled.fold(marks.doc_id) == 0).collect()}
    stats = quality.document_statistics(documents)
    good = quality.score_quality(stats, quality.fit_quality(stats, labelled.training_labels(marks, "quality", 10_000)))
    bad = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labelled.training_labels(marks, "toxic", 10_000)))
    for scores, column in ((good, 1), (bad, 2)):
        found = {r.doc_id: r.score for r in scores.collect()}
        assert len(found) == len(docs) and all(0 <= s <= 1 for s in found.values())
        assert np.mean([(found[i] >= 0.5) == bool(labels[i][column]) for i in held]) > 0.95


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = labelled.training_labels(spark.createDataFrame([], "doc_id long, quality int, toxic int"), "quality", 100)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    stats = quality.document_statistics(docs)
    path, archives = run_dir(spark, "test-empty"), run_dir(spark, "test-empty")
    token_files.write_token_files(docs, path, tokenizer_file(), 2)
    web_archives.write_archives(web_archives.resolve_revisits(pages), archives)
    items = decontamination.benchmark_items(spark.createDataFrame([], "item_id long, text string"))
    for result in (quality.score_quality(stats, quality.fit_quality(stats, labels)), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
                   token_files.read_token_files(spark, path), web_archives.read_archives(spark, archives), packing.pack(docs, tokenizer_file()),
                   secret_scan.find_secrets(docs), main_text.extract_main_text(pages), text_duplicates.link_texts(docs), decontamination.find_leaks(docs, items),
                   vector_duplicates.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns
    assert 0.5 * docs.count() < left.count() < docs.count()
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() == left.count()


def test_stages_keep_columns_of_any_name(spark, small):
    names = ["_row", "row", "_fixed", "_runs", "_secrets", "region", "n", "score"]
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    docs = docs.select("*", *[docs.doc_id.alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns and left.count() > 0
        assert left.filter(" or ".join(f"{n} <> doc_id" for n in names)).isEmpty()
    empty = docs.limit(0)
    assert all(stage(spark, empty, small).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_pipeline_decides_by_row(spark, tmp_path, monkeypatch):
    # Made-up texts; the score stands in for a fitted model, so that one word decides.
    random.seed(12)
    vocabulary = [f"word{i}" for i in range(3000)]
    copied, unnamed, leaked, *clean = (" ".join(random.choices(vocabulary, k=40)) for _ in range(7))
    item = " ".join(random.choices(vocabulary, k=20)) + ". " + " ".join(random.choices(vocabulary, k=6))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, model, id_column="doc_id": docs.selectExpr(
        f"{id_column} as doc_id", "if(text like '%vile%', 1d, 0d) as score"))

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=str)

    stay = [(7, clean[0]), (None, clean[1]), (None, None), (None, None)]
    assert left(corpus_pipeline.drop_toxic, [*stay, (7, "vile"), (None, "vile")]) == sorted(stay, key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks, [*stay, (7, f"{leaked} {item}"), (None, f"{leaked} {item}")]) == sorted(stay, key=str)
    copies = [(9, copied), (4, copied), (4, copied), (None, copied), (7, copied + " more"), (None, unnamed), (None, unnamed)]
    assert left(corpus_pipeline.drop_near_duplicates, [*stay, *copies]) == sorted([*stay, (4, copied), (None, unnamed)], key=str)

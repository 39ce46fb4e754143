"""Passage search, archives, mixing, the quality classifier and the whole pipeline, on made-up rows."""

import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradewatch.llm import decontamination, mixing, rule_ensemble, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return [rng.choice("the of and to in a is that".split()) if rng.random() < 0.4 else f"w{rng.randrange(4000)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """400 documents: prose, copies, benchmark passages, symbol junk, secrets and odd rows."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    items = [(i, " ".join(prose(rng, rng.randrange(12, 60)))) for i in range(20)] + [(20, None), (21, ""), (22, "the of and")]
    docs, labels = [], []
    for i in range(400):
        words = prose(rng, rng.randrange(60, 200))
        if i % 8 == 0:
            words = [w + "###" for w in words]
        if i % 10 == 1:
            words[30:30] = items[i // 10 % 20][1].upper().split()
        if i % 10 == 3:
            words[5:5] = ["password=0a1b2c3d4e5f"]
        text = " ".join(words)
        docs.append((i, text, "en", f"s{i % 4}" if i % 5 else "s0", len(text)))
        labels.append((i, int(i % 8 != 0), 0))
    docs += [(1000 + i, docs[2][1], "en", "s1", 0) for i in range(5)]
    docs += [(2000, None, None, None, None), (2001, "", "en", "s1", 0), (None, "no id here at all", "en", "s2", 1), docs[6]]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels + [(9999, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def with_short_item(docs):
    """Documents with the words of the three-word item in a row."""
    return {r.doc_id for r in docs.collect() if " the of and " in f" {(r.text or '').lower().replace('#', '')} "}


def test_edit_distance_within_matches_plain(spark):

    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [row[0] + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert decontamination.edit_distance_within(np.array(a), np.array(b)) == min(row)


def test_exact_and_edited_passages_are_found():
    rng = random.Random(5)
    items = [(i, " ".join(prose(rng, rng.randrange(10, 60)))) for i in range(60)]
    index = decontamination.PassageIndex(items)
    texts, want = [None, "", "the of and to"], set()
    for i, text in items:
        for edits in (0.0, 0.1, 0.2):
            words = text.split()
            for _ in range(int(edits * len(words))):
                words[rng.randrange(len(words))] = "changed"
            want.add((len(texts), i))
            texts.append(" ".join(prose(rng, 50) + words + prose(rng, 50)))
    found = {(d, index.ids[i]) for d, i in index.search(texts)}
    assert len(want - found) <= 0.05 * len(want)
    exact = {(d, i) for d, i in want if d % 3 == 0}
    assert exact <= found and found <= want


def test_passages_against_every_document_aligned_with_every_item(spark):
    rng = random.Random(8)
    items = [(i, " ".join(prose(rng, rng.randrange(5, 40)))) for i in range(40)]
    docs = [(0, None), (1, ""), (2, " ".join(prose(rng, 30_000)))]
    for i in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(0, 1 + len(words) // 3)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([["changed"], [], ["put", words[at]]])
        docs.append((i + 3, " ".join(prose(rng, rng.randrange(40)) + words + prose(rng, rng.randrange(40)))))
    want = {}
    for i, item in items:
        split = decontamination.words_of(item)
        numbers = {w: n for n, w in enumerate(dict.fromkeys(split), 1)}
        allowed = int(0.2 * len(split)) if len(split) >= decontamination.MIN_WORDS else 0
        for d, text in docs:
            region = np.array([numbers.get(w, 0) for w in decontamination.words_of(text)], np.int64)
            if (edits := decontamination.edit_distance_within(np.array([numbers[w] for w in split]), region)) <= allowed:
                want[d, i] = edits
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert got.items() <= want.items() and len(got) >= decontamination.RECALL * len(want)
    assert {p for p, edits in want.items() if edits == 0} <= got.keys()


def test_parts_of_a_large_benchmark_find_the_same(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, " ".join(prose(rng, 20))) for i in range(30)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items] + [(99, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 300)
    assert len(list(decontamination.indexes(benchmark))) > 1
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()} == {(i, i) for i, _ in items}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [99]


def test_a_full_index_stays_small():
    rng = np.random.default_rng(4)
    items = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 30) % 60_000)) for i in range(decontamination.BLOCK_WORDS // 30)]
    assert len(pickle.dumps(decontamination.PassageIndex(items))) < 100_000_000


def test_short_items_are_found_word_for_word():
    items = [(1, "Who wrote Hamlet?"), (2, "who wrote"), (3, "Hamlet"), (4, "?!"), (5, "who wrote hamlet")]
    index = decontamination.PassageIndex(items)
    texts = ["So, who WROTE hamlet then", "who never wrote hamlet", "they asked who", "wrote hamlet", None, "who wrote"]
    found = {(d, index.ids[i]): edits for (d, i), edits in index.search(texts).items()}
    assert found == dict.fromkeys([(0, 1), (0, 2), (0, 3), (0, 5), (1, 3), (3, 3), (5, 2)], 0)


def test_scripts_without_blanks_are_searched_by_character():
    items = [(1, "水的沸点在标准大气压下是多少摄氏度？"), (2, "日本の首都はどこですか。"), (3, "เมืองหลวงของไทยคืออะไร"), (4, "谁写的？")]
    index = decontamination.PassageIndex(items)
    texts = [f"前面还有别的话，{text}后面也有。" for _, text in items] + ["水的沸点在标准大气压之下是多少摄氏度", "这里什么都没有"]
    assert {(d, index.ids[i]) for d, i in index.search(texts)} == {(0, 1), (1, 2), (2, 3), (3, 4), (4, 1)}


def test_leaks_and_clean_documents(spark, corpus):
    pairs = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, corpus).collect()}
    assert {(i, i // 10 % 20) for i in range(1, 400, 10) if i % 8} <= pairs
    assert {d for d, i in pairs if i != 22} <= set(range(1, 400, 10))
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert {d for d, i in pairs if i == 22} == with_short_item(docs) != set()
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, none).count() == 0
    assert decontamination.drop_contaminated(docs, none).count() == docs.count()


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é😀</p>"), (2, None, "<p>é😀</p>"), (3, "u\r\nX: y", None), (4, "u", ""), (None, "u", "<p>é😀</p>"),
             (5, "u", "WARC/1.1\r\n\r\n\r\n"), (5, "u", "WARC/1.1\r\n\r\n\r\n"), (6, "u", "x" * 3_000_000), (None, "u", "alone")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_warc(frame, f"{tmp_path}/a")
    rows = warc.read_warc(spark, f"file://{tmp_path}/a").collect()
    import base64
    import hashlib

    want = sorted((str(i or ""), len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in pages)
    assert sorted((r.record_id.rpartition(":")[2], r.payload_bytes, r.payload_digest) for r in rows) == want
    kinds = {(r.record_id.rpartition(":")[2], r.payload_bytes): (r.record_type, r.refers_to and r.refers_to.rpartition(":")[2]) for r in rows}
    assert kinds[("1", 13)] == ("revisit", "2") == kinds[("", 13)] and kinds[("2", 13)] == ("response", None)
    assert kinds[("3", 0)] == ("revisit", "4") and kinds[("", 5)] == ("response", None)
    for r in rows:
        if r.record_type == "response":
            assert base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode() == r.payload_digest
        else:
            assert r.payload is None
    revisits = warc.read_warc(spark, f"{tmp_path}/a", payload=False).where("record_type = 'revisit'")
    assert "payload" not in revisits.columns and revisits.count() == 3


def test_a_damaged_payload_shows(spark, tmp_path):
    pages = [(1, "u", "<p>same</p>"), (2, "u", "<p>same</p>"), (3, "u", "<p>other</p>"), (4, "u", None)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    before = {r.page_id: r for r in warc.page_records(spark, f"{tmp_path}/a").collect()}
    assert before.keys() == {1, 2, 3, 4} and before[1].refers_to == 2
    assert warc.damaged_records(spark, f"{tmp_path}/a").count() == 0
    # One letter of a stored page is changed on purpose.
    for file in (tmp_path / "a").glob("part-*"):
        file.write_bytes(file.read_bytes().replace(b"<p>other", b"<p>otter"))
    after = {r.page_id: r for r in warc.page_records(spark, f"{tmp_path}/a").collect()}
    assert {i for i in after if after[i] != before[i]} == {3} and after[3].payload_bytes == before[3].payload_bytes
    found = warc.damaged_records(spark, f"{tmp_path}/a").collect()
    assert [(r.record_id, r.stated_digest, r.payload_digest) for r in found] == [("urn:page:3", before[3].payload_digest, after[3].payload_digest)]


def plain_targets(sizes, weights, most=3):
    """Shares by weight; what is over a source's limit goes to the others, again and again."""
    left, open_, target = sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / total for i in open_}
        over = {i for i in open_ if share[i] > most * sizes[i]}
        for i in over or open_:
            target[i] = most * sizes[i] if over else share[i]
        left -= sum(target[i] for i in over)
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_its_budgets(spark, corpus):
    rows = mixing.mix(spark.read.parquet(f"{corpus}/documents.parquet")).collect()
    sources = sorted({r.source for r in rows if r.source is not None}) + [None]
    sizes = [sum(r.size for r in rows if r.source == s) for s in sources]
    want = plain_targets(sizes, [1 + i % 3 for i in range(len(sources))])
    for s, size, target in zip(sources, sizes, want):
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == round(target)
        assert all(r.taken <= 3 * r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(spark.read.parquet(f"{corpus}/documents.parquet")).collect()))


def test_small_sources_stop_at_three_epochs(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i else "b") for i in range(20)], "doc_id long, text string, source string")
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {"a": 170, "b": 30}


def test_held_out_quality(spark, corpus):
    rows = [r for r in rule_ensemble.document_quality(spark, corpus).collect() if r.doc_id is not None and r.doc_id < 400]
    held = [r for r in rows if r.held_out]
    assert held and sum(r.predicted == int(r.doc_id % 8 != 0) for r in held) >= 0.95 * len(held)


def test_one_kind_of_label_gives_one_score(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    for some, low, high in ((labels.where("quality = 1"), 0.9, 1.0), (labels.where("quality > 1"), 0.5, 0.5)):
        scores = rule_ensemble.score_documents(docs, some, F.col("doc_id"), F.lit(True)).select("score").distinct().collect()
        assert len(scores) == 1 and low <= scores[0].score <= high


def test_pipeline_keeps_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, corpus)
        assert kept.columns == docs.columns, name
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    clean = {i for i in range(400) if i % 8 and i % 10 != 1} - with_short_item(docs)
    assert clean <= set(ids) and len(ids) == len(set(ids))
    assert not {i for i in ids if i is not None and (i < 400 and i not in clean or 1000 <= i < 1005)}
    assert kept.where("text like '%0a1b2c3d4e5f%'").count() == 0
    mixed = corpus_pipeline.run(spark, corpus)
    assert mixed.columns == [*docs.columns, "taken"] and mixed.where("taken <= 0").count() == 0


def test_stages_accept_empty_tables(spark, corpus):
    empty = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus).collect() == [], name

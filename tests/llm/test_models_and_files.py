"""Classifiers on held-out rows; archives and token files by round trip; the pipeline on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib

import numpy as np
import pytest

from gemfeed.llm import quality_neighbours, token_files, toxicity, web_archives
from gemfeed.session import new_work_dir
from texts import frame, made_up, sentence

LABELS = "doc_id bigint, quality int, toxic int"


def labelled(spark):
    """Made-up rows: a third is junk, a fifth holds one of three made-up insults."""
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = sentence(draw, 120)
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 5 == 0:
            words[draw.randrange(120)] = draw.choice(["Zounds,", "varlet", "knave."])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 > 0), int(i % 5 == 0)))
    return frame(spark, [*rows, (1000, None), (1001, "")]), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize("train, score, name", [
    (quality_neighbours.train, quality_neighbours.score_quality, "quality"), (toxicity.train, toxicity.score_toxicity, "toxic")])
def test_held_out_rows_are_told_apart(spark, train, score, name):
    docs, labels = labelled(spark)
    scores = {r.doc_id: r.score for r in score(docs, train(docs, labels, labels["doc_id"] < 400)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    held = [r for r in labels.collect() if r.doc_id >= 400]
    assert np.mean([(scores[r.doc_id] >= 0.4) == r[name] for r in held]) > 0.97
    unlabelled = score(docs, train(docs, labels.limit(0))).collect()
    assert len({r.score for r in unlabelled}) == 1


def test_block_max_search_is_exact():
    draw = np.random.default_rng(7)
    dense = draw.random((500, 60)) * (draw.random((500, 60)) < 0.1)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    owner, word = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(owner, word, dense[owner, word])
    for query in dense[:40]:
        words = np.flatnonzero(query)
        found, cosines = index.nearest(words, query[words], 10)
        best = np.sort(dense @ query)[::-1][:10]
        assert np.allclose(cosines, best[best > 0]) and np.allclose((dense @ query)[found], cosines)


def test_toxicity_is_the_vote_of_the_nearest_examples():
    """Scores equal those from all cosines, and every text that shares a word with an example has a neighbour."""
    draw = np.random.default_rng(8)
    texts = [draw.zipf(1.3, draw.integers(1, 80)).astype(np.uint64) % np.uint64(900) for _ in range(400)]
    labels = np.array([int(5 in t or 7 in t) for t in texts])
    weights = np.where(labels == 1, 1.0, 3.0)
    model = toxicity.ToxicityModel(list(range(400)), labels, weights, texts)
    place = {example: i for i, example in enumerate(model.ids)}

    def dense(text):
        out = np.zeros(len(model.words))
        word, weight = model.vector(*np.unique(text, return_counts=True))
        out[word] = weight
        return out

    examples = np.stack([dense(texts[i]) for i in model.ids])
    for text in [*texts[:60], *(draw.integers(0, 1500, 30).astype(np.uint64) for _ in range(60)), np.array([5000], np.uint64)]:
        cosines = examples @ dense(text)
        score, nearest, cosine = model.score(*np.unique(text, return_counts=True))
        assert (nearest is not None) == bool(np.isin(text, model.words).any())
        if nearest is None:
            assert score == model.prior
            continue
        assert np.isclose(cosine, cosines.max()) and np.isclose(cosines[place[nearest]], cosine)
        order = np.sort(cosines)[::-1]
        if len(order) > toxicity.NEIGHBOURS and np.isclose(order[toxicity.NEIGHBOURS - 1], order[toxicity.NEIGHBOURS]):
            continue  # a tie at the last place leaves the choice open
        top = np.argsort(-cosines)[:toxicity.NEIGHBOURS]
        top = top[cosines[top] > 0]
        votes = cosines[top] / (1.01 - cosines[top]) * model.weights[top]
        assert np.isclose(score, (votes @ model.labels[top] + 0.1 * model.prior) / (votes.sum() + 0.1))


def test_a_quarter_of_the_labels_is_held_out(spark, tmp_path):
    docs, labels = labelled(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for row in toxicity.toxicity_scores(spark, str(tmp_path)).collect():
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == int(row.score >= 0.3)
    for row in quality_neighbours.quality_scores(spark, str(tmp_path)).collect():
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == int(row.score >= 0.5)


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://x/{i} %\n", t) for i, t in made_up()] + [(900, None, "<p>" * 50), (901, "u", "<p>" * 50), (None, "v", "<p>" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = web_archives.read_archives(web_archives.write_archives(pages, new_work_dir(spark, "test"))).collect()
    smallest = {}
    for i, _, t in sorted(r for r in rows if r[0] is not None):
        smallest.setdefault(t or "", i)
    expected = []
    for i, url, t in rows:
        data = (t or "").encode()
        first = smallest[t or ""] if len(data) >= 100 and smallest[t or ""] != i else None
        expected.append((i, url, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first is not None else "response", first,
                         None if first is not None else t or ""))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_token_files_give_back_every_id(spark, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "FILE_IDS", 3000)
    rows = [*made_up(), (5000, "word.word 'it's' a<|endoftext|>b, x|y endoftext|> é. 1,2"), (5001, "end.<|endoftext|>")]
    index = token_files.write_tokens(frame(spark, rows), new_work_dir(spark, "test"), path)
    got = {r.doc_id: r for r in token_files.read_tokens(index).collect()}
    at = 0
    for i, text in sorted(rows):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


@pytest.mark.parametrize("ids", [[5], [7] * 9000, list(range(20_000)) * 2])
def test_blocks_decode_to_the_same_ids(ids):
    symbols, scaled = token_files.frequencies(np.array(ids, np.uint32))
    places = np.searchsorted(symbols, ids)
    data = token_files.encode_block(places, scaled)
    assert (token_files.decode_block(data, len(ids), scaled, np.repeat(np.arange(len(symbols)), scaled)) == places).all()


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_dir):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline
    docs, labels = labelled(spark)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels.write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, docs.where("doc_id = 7").first().text)], "item_id bigint, text string").write.parquet(
        f"{tmp_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_dir)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), tmp_dir).count() == 0
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert {i for i in range(600) if i % 3 and i != 7} <= packed and not packed & {7, 0, 3, 6}


def test_missing_and_repeated_ids_do_not_share_a_fate(spark, tmp_dir):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline
    draw = random.Random(8)
    item, clean, other, copied = (" ".join(sentence(draw, 60)) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    leaky = frame(spark, [(None, item), (None, clean), (5, item), (5, other)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, leaky, tmp_dir)
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == sorted([("None", clean), ("5", other)])
    rows = [(None, clean), (None, copied), (None, copied + " end"), (3, copied), (5, other), (5, other), (5, item), (6, None), (6, None)]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, rows), tmp_dir)
    assert left.columns == leaky.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == sorted(
        [("None", clean), ("3", copied), ("5", other), ("5", item), ("6", "None"), ("6", "None")])


def test_pipeline_stages_leave_other_columns_alone(spark, tmp_dir):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline
    spark.createDataFrame([(1, "a b c d e f g h")], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    names = ["whole_text", "unique_row_key", "row_key", "others", "kept_text", "row"]
    docs = frame(spark, [(1, "two  words"), (2, None), (3, " ")]).drop("kept").selectExpr("*", *[f"'own {n}' as {n}" for n in names])
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_repeats, corpus_pipeline.drop_benchmark_leaks):
        left = stage(spark, docs, tmp_dir)
        assert left.columns == docs.columns
        assert sorted(map(str, left.drop("n_chars").collect())) == sorted(map(str, docs.drop("n_chars").collect()))

"""Jobs over a folder of tables, the pipeline's stages, and further brute-force checks.

All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eddy.llm import jobs, packing, rules, toxicity
from eddy.llm.tokens import share_tokenizer
from eddy.session import stored
from tests.llm.test_corpus_operators import ODD, SCHEMA, corpus, words_of

RARE = ["villainous", "wretched", "loathsome", "despised", "accursed"]


def documents(rows=900, seed=5, copies=0):
    """Texts of two languages; every sixth uses words of ill will, and some are copied."""
    rand, docs, labels = random.Random(seed), corpus(rows, seed)[:rows], []
    for i, (doc_id, text, lang, source, _) in enumerate(docs):
        if i % 6 == 0:
            words = text.split()
            for _ in range(4):
                words.insert(rand.randrange(len(words)), rand.choice(RARE))
            text = " ".join(words)
        docs[i] = (doc_id, text, lang, source, len(text))
        labels.append((doc_id, i % 2, int(i % 6 == 0)))
    for k in range(copies):  # near-copies of one clean and one toxic text
        doc_id, text, lang, source, _ = docs[6 * (k % 2) + 1 - (k % 2)]
        docs.append((10_000 + k, text + f" x{k}", lang, source, len(text)))
        labels.append((10_000 + k, 0, k % 2))
    return docs, labels


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs, labels = documents()
    spark.createDataFrame(docs + ODD, SCHEMA).withColumn("score", F.lit("clash")) \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def crc(doc_id):
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode())


@pytest.mark.parametrize("copies", [0, 400])
def test_toxicity_threshold_holds_on_texts_kept_out(spark, copies):
    docs, labels = documents(1500, 8, copies)
    toxic = {i: t for i, _, t in labels}
    rows = spark.createDataFrame([(i, t, toxic[i]) for i, t, *_ in docs], "doc_id long, text string, label int")
    held = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0) & (F.col("doc_id") < 10_000)
    score = toxicity.toxicity_scorer(spark, toxicity.fit_toxicity(rows.where(~held)))
    found = rows.where(held).select("label", score("text").alias("score")).collect()
    hit = Counter((r["label"], r["score"] >= 0.5) for r in found)
    assert hit[1, True] >= 0.8 * (hit[1, True] + hit[1, False])
    assert hit[0, True] <= 0.03 * (hit[0, True] + hit[0, False])
    blank = spark.createDataFrame([("",), (None,), (" \t",)], "text string").select(score("text").alias("s"))
    assert all(r["s"] < 0.5 for r in blank.collect())  # most texts are clean


@pytest.mark.parametrize(("job", "parts", "left_out"), [
    (jobs.document_languages, 5, 0), (jobs.document_toxicity, 5, 0),
    (jobs.document_quality, 3, 1), (jobs.document_likelihood, 5, 1)])
def test_held_out_documents_follow_their_ids(spark, folder, job, parts, left_out):
    rows = job(spark, folder).select("doc_id", "held_out", "score").collect()
    assert len(rows) == 900 + len(ODD)
    assert all(r["held_out"] == (crc(r["doc_id"]) % parts == left_out) for r in rows)
    assert all(r["score"] is not None for r in rows)


def brute_counts(text):
    words, text = [w for w in re.findall(r"[^\x20\x09-\x0d]+", text or "")], text or ""
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_rules_equal_brute_force(spark):
    rand, texts = random.Random(4), [None, "", "　", "𝒳 é\x0b#", "a b " * 60_000]
    for _ in range(200):
        texts.append("".join(rand.choice(["a", "b", "cd", "é", "#", "|"]) + rand.choice([" ", "\n", "  ", "\t", ""])
                             for _ in range(rand.randint(1, 150))))
    rows = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in rules.apply_rules(rows, worst_host_rate=1.0).collect():
        expected = brute_counts(texts[r["doc_id"]])
        assert tuple(r[n] for n in names) == expected
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert r["base_failed"] == failed and r["kept"] == (not failed)


def test_packed_pieces_hold_the_tokens_of_whole_texts(spark):
    tokenizer = share_tokenizer(spark, "word_bpe_49k.json")
    texts = {i: t for i, t, *_ in corpus(80)} | {7_000: "stone river " * 3_000, 7_001: None, 7_002: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer, 0).withColumn("offset", F.lit("clash"))
    packed = packing.pack(pieces).orderBy("doc_id", "piece").collect()
    whole, by_doc = Tokenizer.from_str(tokenizer.value), {}
    for r in packed:
        by_doc.setdefault(r["doc_id"], []).append(r)
    assert set(by_doc) == set(texts)
    for doc_id, rows in by_doc.items():
        ids = np.array([*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = range(0, len(ids), 2048)
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows] == [
            (k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048])) for k, at in enumerate(cuts)]


def test_every_stage_takes_odd_rows_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.count() > 0, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name


def test_filters_keep_clean_documents_and_drop_toxic_ones(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, folder), "filtered")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = {i for i in range(900) if i % 6} - {i for i, *_ in ODD}
    assert len(clean & ids) >= 0.95 * len(clean)
    assert len({i for i in range(0, 900, 6)} & ids) <= 30


def test_pipeline_ends_with_gapless_sequences(spark, folder):
    ends = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["ids"]) == r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert ends and max(ends.values()) <= 2048


def test_sequences_mix_a_bounded_number_of_pieces_and_cost(spark, folder):
    texts = ["stone"] * 300 + ["stone " * n for n in (1_000, 1_900, 1_950, 2_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = corpus_pipeline.pack_sequences(spark, docs, folder).groupBy("sequence_id").agg(
        F.count("*").alias("pieces"), F.sum(F.col("length") ** 2).alias("cost"), F.sum("length").alias("n")).collect()
    assert max(r["pieces"] for r in found) == corpus_pipeline.SEQUENCE_PIECES
    alone = [r for r in found if r["cost"] > corpus_pipeline.SEQUENCE_ATTENTION]
    assert len(alone) >= 3 and all(r["pieces"] == 1 for r in alone)
    assert sum(r["pieces"] for r in found) == 305 and max(r["n"] for r in found) <= 2048

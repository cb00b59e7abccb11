"""Text-corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests; odd rows are nulls, empty texts, repeated rows,
columns whose names clash with those the operators add, and empty tables."""

import io
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm import (bitpack, language, maxent, mixing, neardup, neighbours, packing, quality, rules,
                      tokenfiles, toxicity)
from eddy.llm.components import connected_components
from eddy.llm.tokens import TextEncoder, share_tokenizer
from eddy.llm.words import word_hashes
from eddy.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"aa": ["river", "stone", "window", "yellow", "thing", "walks", "under"],
         "bb": ["fluss", "steine", "fenster", "gelbe", "dinge", "laufen", "unter"]}
ODD = [(901, None, None, None, None), (902, "", "aa", "s1", 0), (903, "  \n\t ", "aa", "s1", 5),
       (904, "12 !!", None, "s1", 5), (905, "river", "aa", "s1", 5), (905, "river", "aa", "s1", 5),
       (None, "stone river", "aa", "s2", 11)]


def corpus(rows=120, seed=1):
    rand = random.Random(seed)
    docs = []
    for i in range(rows):
        lang = ("aa", "bb")[i % 2]
        words = [rand.choice(WORDS[lang]) + rand.choice(["", "s", "en"]) for _ in range(rand.randint(8, 90))]
        text = " ".join(words)
        docs.append((i, text, lang, "big" if i % 3 else f"s{i % 5}", len(text)))
    for i in range(10):  # copies with one word changed
        words = docs[60 + i][1].split()
        words[len(words) // 2] = "changed"
        docs.append((500 + i, " ".join(words), "aa", "big", 0))
    return docs


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus() + ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_tell_words_apart_in_any_grouping():
    texts = ["Hello  wORLD\n a", "", None, "hello", " é ü hello ", "ab cd " * 400_000]
    seen = {}
    for array in (pa.array(texts), pa.array(texts)[1:]):
        for first, hashes, offsets in word_hashes(array):
            for i in range(len(offsets) - 1):
                found = hashes[offsets[i]:offsets[i + 1]].tolist()
                words = words_of(array[first + i].as_py())
                assert len(words) == len(found)
                assert all(seen.setdefault(w, h) == h for w, h in zip(words, found, strict=True))
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_piece_by_piece_equals_encoding_whole_texts(file):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        content = f.read()
    whole, encoder = Tokenizer.from_str(content), TextEncoder(content)
    for text in ["  a  b\t c\n\n d", "don't  <|endoftext|> x", "a\x1cb \x1f c", "é é ́x", "  x  　y",
                 "ΑΣ ΣΑΣ.", "a" * 200 + " b", "", None] * 2:
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert encoder.ids(text, 7).tolist() == [*expected, 7]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_letters_alone_skip_the_text_rules(file, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        content = f.read()
    whole, encoder = Tokenizer.from_str(content), TextEncoder(content)
    monkeypatch.setattr(encoder, "_tokenizer", None)
    for text in ("Seen rarely", "zu Übergrößen DÉJÀ vu", " Abcxyz" * 3):
        assert encoder.ids(text, 7).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mix_of_letters_signs_and_blanks_is_encoded_as_a_whole_text(file):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        content = f.read()
    whole, encoder, rand = Tokenizer.from_str(content), TextEncoder(content), random.Random(3)
    parts = [*"abAB  \n\n\t'.,-12 éÉßÿ×\u0301İſK’中Σς\x85\xa0", "don't", "'re", "<|endoftext|>", "ﬁ", "\r\n"]
    for _ in range(3000):
        text = "".join(rand.choices(parts, k=rand.randint(0, 25)))
        assert encoder.ids(text, 7).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7], text


@pytest.mark.parametrize("vocabulary", [2, 300, 50_257, 2**20])
def test_packed_files_give_back_every_document(vocabulary):
    rand = np.random.default_rng(vocabulary)
    docs = [rand.integers(0, vocabulary, n).astype(np.uint32) for n in (0, 1, 7, 64, 65, 500, 0, 3)]
    writer = bitpack.Writer(bitpack.width_of(vocabulary), block_ids=64)
    for ids in docs:
        writer.add(ids)
    file = io.BytesIO()
    assert writer.write(file) == sum(map(len, docs))
    file.seek(0)
    reader = bitpack.Reader(file)
    for i in (5, 0, 7, 3, 4, 1, 6, 2):  # any order
        assert (reader.ids(i) == docs[i]).all()


def test_token_files_hold_documents_in_order(spark, docs, empty):
    tokenizer = share_tokenizer(spark, "byte_bpe_50k.json")
    files = tokenfiles.write_token_files(docs, tokenizer, end_id=2, file_ids=500)
    assert files.count() > 1
    found = tokenfiles.read_token_files(files).orderBy("start").collect()
    whole = Tokenizer.from_str(tokenizer.value)
    start, ids = 0, [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    texts = {i: t for i, t, *_ in corpus() + ODD}
    for row in found:
        tokens = np.array([*whole.encode(texts[row["doc_id"]] or "").ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(tokens), zlib.crc32(tokens))
        start += len(tokens)
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(empty, tokenizer, 2)).count() == 0


def test_packing_fills_sequences_without_gaps(spark, docs, empty):
    tokenizer = share_tokenizer(spark, "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, 0, sequence_tokens=64, with_ids=True)
    rows = packing.pack(pieces, 64, group_pieces=50).collect()
    assert len(rows) == pieces.count()
    assert all(len(r["ids"]) == r["length"] <= 64 for r in rows)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = list(itertools.accumulate((n for _, n in sorted(places)), initial=0))
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(by_sequence) <= 1.15 * sum(r["length"] for r in rows) / 64 + 3
    assert packing.pack(packing.token_pieces(empty, tokenizer, 0)).count() == 0


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 60, 400)
    bins, _ = packing.best_fit(lengths, (100, 3, 4000.0), (1, 1, 1))
    for number in range(bins.max() + 1):
        held = lengths[bins == number].astype(float)
        assert held.sum() <= 100 and len(held) <= 3 and (held**2).sum() <= 4000


def test_mixing_reaches_target_shares(spark, docs, empty):
    many = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("abc").alias("text"), F.lit(1).alias("copy"),
        F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    mixed = mixing.mix_sources(many, {"rare": 1.0, "common": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == many.columns
    assert abs(counts["rare"] - 10_000) < 500 and abs(counts["common"] - 10_000) < 500
    repeats = Counter(r["doc_id"] for r in mixed.where("source = 'rare'").collect())
    share = sum(n == 5 for n in repeats.values()) / 2_000  # Poisson(5) gives 5 in 17.5% of cases
    assert abs(share - 0.175) < 0.03
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_rules_count_like_plain_python(spark, docs, empty):
    texts = ["a b c a b c x", "a b c\na b c\n\n \na b c", "# a $b | c", "x " * 60]
    rows = [(i, t, None, "h", 0) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i]["n_repeat_words"] for i in range(4)] == [6, 9, 0, 60]
    assert [found[i]["n_dup_lines"] for i in range(4)] == [0, 2, 0, 0]
    assert [found[i]["n_symbols"] for i in range(4)] == [0, 0, 3, 0]
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in range(4))
    assert rules.apply_rules(docs).count() == docs.count()
    assert rules.apply_rules(empty).count() == 0


def test_a_bad_host_is_dropped_but_a_small_one_is_not(spark):
    judged = [("bad", i % 10 > 0) for i in range(200)] + [("good", i % 10 == 0) for i in range(800)] \
        + [("tiny", True)]
    rates = {r["source"]: r["host_rate"] for r in rules.host_rates(
        spark.createDataFrame(judged, "source string, base_failed boolean")).collect()}
    assert rates["bad"] > 0.85 and rates["good"] < 0.15 and rates["tiny"] < 1.0


def test_language_of_seen_and_unseen_words(spark, docs, empty):
    score = language.language_scorer(spark, language.fit_language(docs))
    texts = ["yellow river", "gelbe fenster", "riverly windowst", "fensterung", None, "", "½ ² ① 12 !!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(score("text").alias("s"))
    assert [r["s"]["lang_pred"] for r in rows.collect()] == ["aa", "bb", "aa", "bb", "und", "und", "und"]
    nothing = language.language_scorer(spark, language.fit_language(empty))
    assert docs.select(nothing("text")["lang_pred"].alias("l")).distinct().collect()[0]["l"] == "und"


def test_letter_runs_share_one_table_of_scores(docs):
    model = language.fit_language(docs)
    rows = [row for runs in model.grams for row in runs.values()]
    assert sorted(rows) == list(range(len(rows)))
    assert model.gram_scores.shape == (len(rows), len(model.languages))


def test_language_model_knows_rare_words(spark):
    words = ["".join(c) for c in itertools.islice(itertools.product("abcdefgh", repeat=5), 30_000)]
    texts = spark.createDataFrame([(" ".join(words[i::100]), "aa") for i in range(100)], "text string, lang string")
    assert set(language.fit_language(texts).words) == set(words)


def labelled(spark, mark):
    rows = [(mark(t) if i % 2 else t, i % 2) for i, (_, t, *_) in enumerate(corpus(600, 3))]
    return spark.createDataFrame(rows, "text string, label int")


@pytest.mark.parametrize(("fit", "scorer", "mark"), [
    (toxicity.fit_toxicity, toxicity.toxicity_scorer, lambda t: t.replace(" ", " villainous ", 4)),
    (quality.fit_quality, quality.quality_scorer, lambda t: t.upper().replace(" ", "!! "))])
def test_scores_tell_held_out_texts_apart(spark, fit, scorer, mark):
    rows = labelled(spark, mark)
    held = F.crc32(F.col("text").cast("binary")) % 4 == 0
    score = scorer(spark, fit(rows.where(~held)))
    found = rows.where(held).select("label", score("text").alias("score")).collect()
    right = sum((r["score"] >= 0.5) == bool(r["label"]) for r in found)
    assert right >= 0.9 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string").select(
        score("text").alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    unfitted = scorer(spark, fit(rows.limit(0)))
    assert all(0 <= r["score"] <= 1 for r in rows.limit(5).select(unfitted("text").alias("score")).collect())


def brute_components(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        if doc_id is not None and words:
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    root = {i: i for i, *_ in rows if i is not None}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in root}


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs).collect()}
    expected = brute_components(corpus() + ODD)
    assert {i: r["component_id"] for i, r in found.items() if i is not None} == expected
    assert found[None]["kept"] and found[902]["n_shingles"] == 0
    rest = neardup.drop_near_duplicates(docs.withColumn("node", F.lit(1)))
    assert rest.count() == len(set(expected.values())) + 1
    assert neardup.near_duplicates(empty).count() == 0


def test_large_buckets_lose_no_link(spark):
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(700):  # more near copies than one block takes
        words = list(base)
        for k in random.Random(i).sample(range(200), 3):
            words[k] = f"x{i}"
        rows.append((i, " ".join(words), None, None, 0))
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert [r["component_id"] for r in found.select("component_id").distinct().collect()] == [0]


def test_many_copies_and_ids_with_several_texts_keep_their_links(spark):
    texts = {c: " ".join(f"{c}{k}" for k in range(30)) for c in "abcdef"}
    rows = [(i, texts["a"]) for i in range(100, 2600)]  # one class holds nearly all rows
    rows += [(50, texts["b"]), (2600, texts["b"]), (2600, texts["a"]),  # an id that joins two classes
             (7, texts["c"]), (8, texts["c"]), (8, texts["d"]), (9, texts["d"]), (3000, texts["e"]), (3001, "")]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    expected = {7: 7, 8: 7, 9: 7, 3000: 3000, 3001: 3001}
    assert all(r["component_id"] == expected.get(r["doc_id"], 50) for r in found)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}} | {
        k: v for k, v in found.items() if k == v}


def test_language_model_counts_and_beats_word_frequencies(spark, docs, empty):
    training = docs.where("doc_id % 4 != 0 or doc_id is null")
    found = maxent.score_texts(docs, training).collect()
    counts = Counter(w for r in training.collect() for w in [*words_of(r["text"]), "\n"])
    n, v = sum(counts.values()), len(counts)
    texts = {i: t for i, t, *_ in corpus() + ODD}
    for r in found:
        tokens = [*words_of(texts[r["doc_id"]]), "\n"]
        base = sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens), sum(t in counts for t in tokens), n)
        assert abs(r["base_score"] - base) < 1e-6
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert maxent.score_texts(docs, empty).count() == docs.count()
    assert maxent.score_texts(empty, docs).count() == 0


def test_language_model_learns_the_context_of_many_words(spark):
    # Each of 60,000 made-up words is always followed by the same one of eight words.
    follower = F.element_at(F.array(*map(F.lit, "ab cd ef gh ij kl mn op".split())),
                            (F.col("id") % 8 + 1).cast("int"))
    pairs = spark.range(60_000).select(F.concat(F.col("id").cast("string"), F.lit("xx ")).alias("word"),
                                       follower.alias("next"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("i"))
    texts = stored(pairs.groupBy(F.pmod(F.xxhash64("word", "i"), F.lit(2000)).alias("doc_id")).agg(
        F.array_join(F.collect_list(F.concat("word", "next")), " ").alias("text")), "pair-texts")
    found = maxent.score_texts(texts, texts).agg(F.sum("score") - F.sum("base_score")).first()[0]
    assert found / (60_000 * 12) > 0.86  # log10(8) = 0.90 is to be learnt for each pair


def test_language_model_tells_frequent_endings_apart(spark):
    # Made-up words with 52 endings follow each other in one fixed order.
    endings = [a + b for a in "abcdefghijklm" for b in "wxyz"]
    texts = spark.createDataFrame([(i, " ".join(endings * 20)) for i in range(100)], "doc_id long, text string")
    found = maxent.score_texts(texts, texts).agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert found > -0.05


def test_language_model_tells_words_of_a_class_apart(spark):
    # Made-up words that all end alike follow each other in one fixed order.
    words = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"]
    texts = spark.createDataFrame([(i, " ".join(words * 20)) for i in range(100)], "doc_id long, text string")
    found = maxent.score_texts(texts, texts).agg(
        (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")).first()[0]
    assert found > 0.9  # log10(30) = 1.48 is to be learnt; words of one group stay alike


def test_tasks_read_the_weights_of_earlier_passes_from_a_file(tmp_path):
    frequencies = [np.zeros((1, 5), np.float32), np.zeros((5, 3), np.float32)]
    levels = maxent.load_weights(None, 2500, frequencies)
    assert not any(level.weights.any() for level in levels)
    for level in levels:
        level.weights[:] = np.random.default_rng(1).random(level.weights.shape)
    maxent.save_weights(levels, f"{tmp_path}/new/weights.bin")
    again = maxent.load_weights(f"{tmp_path}/new/weights.bin", 2500, frequencies)
    assert all((a.weights == b.weights).all() for a, b in zip(levels, again, strict=True))


def test_sums_of_runs_match_plain_sums():
    rand = np.random.default_rng(8)
    lengths = np.array([1, 8, 9, 1, 30, 2, 7, 500])
    values, order = rand.normal(size=(100, 3)), rand.integers(0, 100, lengths.sum())
    begins = np.cumsum(lengths) - lengths
    for until in (1, 3, 8):  # with and without long runs at the end
        used = order[:lengths[:until].sum()]
        expected = [values[run].sum(axis=0) for run in np.split(used, begins[1:until])]
        assert np.allclose(maxent.add_runs(values, used, begins[:until]), expected)


def test_neighbours_match_brute_force(spark):
    rand = np.random.default_rng(4)
    centres = rand.normal(size=(8, 16)) * 2
    points = (centres[rand.integers(0, 8, 3000)] + rand.normal(size=(3000, 16))).astype(np.float32)
    points[10] = points[20] = points[30]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 20).collect()
    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    hits, exact = 0, points.astype(float)
    for q in range(0, 3000, 50):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len(set(best.tolist()) & {near[q, k] for k in range(1, 21)})
    assert hits >= 0.9 * 20 * 60
    few = neighbours.nearest(vectors.where("vec_id < 5"), vectors.where("vec_id = 0"), 20)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2, 3, 4]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rand = np.random.default_rng(5)
    points = [rand.normal(size=16 if i % 3 else (8, 5)[i % 2]) for i in range(600)]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(601, [1.0, 2.0])],
                                    "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 50 = 0 or vec_id = 601").unionByName(
        spark.createDataFrame([(700, [1.0, 2.0, 3.0])], vectors.schema))  # the only one of its length
    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in neighbours.nearest(vectors, asked, 5).collect()}
    assert len(near) == 5 * 12
    for q in range(0, 600, 50):
        same = [i for i in range(600) if i != q and len(points[i]) == len(points[q])]
        best = sorted(same, key=lambda i: -(points[i] @ points[q]))[:5]
        assert [near[q, k] for k in range(1, 6)] == best


def test_searched_parts_suffice_for_vectors_new_to_the_router():
    rand = np.random.default_rng(4)
    centres = rand.normal(size=(40, 128))
    points = centres[rand.integers(0, 40, 6000)] + 0.9 * rand.normal(size=(6000, 128))
    router = neighbours.fit_router(points[:600])
    chances = neighbours.part_chances(router, points[600:])
    near = neighbours.neighbour_graph(points[600:], 20)
    rank = np.argsort(np.argsort(-chances, axis=1), axis=1)
    found = rank[np.arange(len(near))[:, None], chances.argmax(axis=1)[near]] < router.visits
    assert found.mean() >= neighbours.WANTED_RECALL

"""Text operators against brute-force versions on small made-up documents."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from scorecast.llm import (byte_bpe, components, language, line_dedup, mixing, repeated_bytes, sharding, shingle_join,
                           syncmers, toxicity)
from scorecast.llm.frames import passing_steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_common_lines_stay_in_the_last_document(documents):
    out = {r["doc_id"]: r for r in line_dedup.without_common_lines(documents).collect()}
    assert [out[i]["n_dropped"] for i in range(11, 18)] == [1] * 6 + [0]
    assert out[11]["text"].startswith("own line 0") and out[17]["text"].startswith("this line")
    assert out[8]["text"] == "\n\n" and out[8]["n_lines"] == 3 and out[4]["text"] is None


def test_near_duplicates_match_all_pairs(documents):
    def shingles(text):
        words = WORD.findall(text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts_of(documents).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = shingle_join.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("crowd", [2, 64, shingle_join.CROWD])
def test_edited_copies_match_all_pairs(spark, crowd):
    random = np.random.default_rng(1)
    texts = []
    for copies in (1, 3, 30, 60):  # made-up texts with up to six words changed
        base = [f"w{i}" for i in random.integers(0, 5000, 120)]
        for _ in range(copies):
            edits = dict(zip(random.integers(0, 120, random.integers(0, 7)), random.integers(0, 99_999, 7)))
            texts.append(" ".join(f"x{edits[i]}" if i in edits else w for i, w in enumerate(base)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    near = np.array([[100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets])
    a, b = np.nonzero(near)
    expected = components.roots_of(len(texts), a, b).tolist()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shingle_join.near_duplicates(docs, crowd=crowd).collect()
    assert [r["component_id"] for r in sorted(rows)] == expected


@pytest.mark.parametrize("rows, pairs", [(1, 1), (7, 20), (200_000, 2_000_000)])
def test_sets_apart_are_counted_once_for_each_shared_shingle(spark, monkeypatch, rows, pairs):
    monkeypatch.setattr(shingle_join, "BUCKET_ROWS", 3)
    random = np.random.default_rng(2)
    placed = [(shingle, set_id, 90 + set_id % 30, root, root != 0, 5, 12, 9) for shingle in range(6)
              for set_id in random.permutation(20)[:12].tolist() for root in [set_id % 4]]
    columns = "shingle long, set_id long, n long, root long, apart boolean, hub long, size long, n_apart long"
    met = shingle_join.met_apart(spark.createDataFrame(placed, columns), 80)
    expected = defaultdict(int)
    for shingle, a, n_a, root_a, *_ in placed:
        for other, b, n_b, root_b, *_ in placed:
            if shingle == other and a < b and root_a != root_b and 100 * min(n_a, n_b) >= 80 * max(n_a, n_b):
                expected[a, b] += 1
    found = defaultdict(int)
    for row in met.collect():
        found[row["a"], row["b"]] += row["common"]
    assert found == expected
    # The same rows in one task, in batches and pairs of other sizes.
    monkeypatch.setattr(shingle_join, "ROWS_AT_ONCE", rows)
    monkeypatch.setattr(shingle_join, "PAIRS_AT_ONCE", pairs)
    table = pa.table(dict(zip(["shingle", "set_id", "n", "root", "apart"], map(list, zip(*placed))))).append_column("part", pa.array([0] * len(placed)))
    found = defaultdict(int)
    for batch in shingle_join._pairs_apart(80)(table.to_batches(max_chunksize=5)):
        for row in batch.to_pylist():
            found[row["a"], row["b"]] += row["common"]
    assert found == expected


def test_only_sets_that_may_be_similar_are_paired(spark):
    random = np.random.default_rng(3)
    draw = lambda n: random.integers(0, 1 << 63, n).astype(np.uint64)
    base, alike = draw(100), draw(200)
    sets = [np.append(base, draw(100)) for _ in range(40)] + [np.append(alike[:190], draw(10)) for _ in range(2)]  # a third, or nine tenths, in common
    sketches = np.array([np.frombuffer(shingle_join.sketch(s), np.uint64) for s in sets])
    for a, b in ((0, 1), (0, 41), (40, 41)):
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(set(sets[a].tolist()) ^ set(sets[b].tolist()))
    placed = [(shingle, i, 200, i, i != 0, 0, 42, 41, shingle_join.sketch(s)) for i, s in enumerate(sets) for shingle in range(13 if i != 7 else 9)]
    rows = spark.createDataFrame(placed, "shingle long, set_id long, n long, root long, apart boolean, hub long, size long, n_apart long, sketch binary")
    assert {(r["a"], r["b"]) for r in shingle_join.met_apart(rows, 75).collect()} == {(40, 41)}
    # A similar set has 150 shingles at least, so ten of the first ones are shared.
    assert {r["set_id"] for r in shingle_join.enough_in_common(rows, 75).collect()} == {*range(42)} - {7}


def test_repeated_bytes_match_a_scan(documents):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(documents).items()):
        data, gone = text.encode(), set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        expected[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    out = repeated_bytes.without_repeats(documents).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in out} == expected


def test_mix_reaches_targets(documents):
    rows = mixing.mix(documents).collect()
    taken, targets = defaultdict(int), {}
    sizes = {i: len(WORD.findall(t)) for i, t in texts_of(documents).items()}
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
        targets[r["source_size"], r["target"]] = r["target"]
    assert all(abs(taken[k] - targets[k]) <= 1 for k in taken)
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-6


def test_shards_are_gapless_and_even(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "if(id % 3 = 0, 'same text', repeat('x', cast(id % 50 as int))) text")
    rows = sharding.shards(docs).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 2000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def test_fingerprints_follow_edits(spark, documents):
    out = syncmers.with_edited(documents).collect()
    assert len(out) == documents.count()
    by_id, order = texts_of(documents), sorted(texts_of(documents), reverse=True)
    for r in out:
        text, following = by_id[r["doc_id"]], by_id[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        assert r["edited"] == text[:len(text) - len(text) // 3] + following[:len(text) // 3]
    found = {r["doc_id"]: r["found"] for r in out}
    assert found[0] == found[1] and len(set(found[0]) & set(found[2])) > 32 and found[5] == []


def test_near_copies_are_alike_at_every_length(spark):
    words = " ".join(f"word{i * 7919 % 1009}" for i in range(400))
    pairs = [(words[:n], words[:n - 20] + " end") for n in (60, 200, 401, 410, 1500)]
    rows = spark.createDataFrame(pairs, "a string, b string").select(syncmers.likeness(syncmers.sketch(F.col("a")), syncmers.sketch(F.col("b"))))
    assert all(r[0] > 0.4 for r in rows.collect())


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = spark.range(300).select(F.substring(F.sha2(F.col("id").cast("string"), 256), F.lit(1), (F.col("id") % 8 + 1).cast("int")).alias("text")).distinct()
    found = [tuple(r[0]) for r in texts.select(syncmers.sketch(F.col("text"))).collect()]
    assert all(found) and len([f for f in found if found.count(f) > 1]) < len(found) / 10


def test_token_ids_match_the_library(spark, documents):
    ranks = byte_bpe.default_ranks()
    with open(ranks, "rb") as file:
        own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file.read()), special_tokens={})
    out = {r["doc_id"]: r for r in byte_bpe.digests(documents, ranks).collect()}
    for i, text in texts_of(documents).items():
        ids = np.array(own.encode_ordinary(text), "<u4")
        assert out[i]["n_tokens"] == len(ids) and out[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert out[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_languages_and_switches():
    languages = {"aa": ["kalo", "meni", "suva", "toki"], "bb": ["grusch", "pfleck", "dorn", "wicht"]}
    texts = [(name, " ".join(words[i * j % 4] for j in range(40))) for name, words in languages.items() for i in range(1, 9)]
    model = language.fit(texts)
    (one, score, _), (_, _, spans), (unknown, none, _) = model.label(["Toki meni suva", "kalo meni " * 9 + "dorn wicht " * 9, "12 !"])
    assert one == "aa" and score > 0.8 and spans == [("aa", 18), ("bb", 18)] and (unknown, none) == ("und", 0.0)


MADE_UP = {"aa": "kalo meni suva toki ", "bb": "grusch pfleck dorn wicht ", "cc": "ohyx ehyx uhyx ihyx "}


def test_long_labelled_texts_teach_their_language(spark):
    # What tells the languages apart comes late in each text.
    rows = [(i, lang, "1 " * 20_000 + "zzz " * 20_000 + words * 5000) for i, (lang, words) in enumerate(MADE_UP.items())]
    model = language.fit_on(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert [found[0] for found in model.label(list(MADE_UP.values()))] == list(MADE_UP)


def test_learning_reads_short_texts_whole_and_long_ones_evenly(spark):
    # Numbers spelled with letters, so that each word tells its position.
    spelled = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(20_000)]
    texts = [" ".join(spelled[:n]) for n in (1, 50, 51, 1249, 1250, 20_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", language.spread_words(F.col("text")).alias("words"))
    out = [r["words"].split() for r in df.orderBy("i").collect()]
    assert [" ".join(words) for words in out[:5]] == texts[:5]
    assert out[5] == [word for at in range(0, 20_000, 800) for word in spelled[at:at + 50]]


def test_repeated_keys_do_not_add_labelled_texts(spark, monkeypatch):
    given = []
    monkeypatch.setattr(language, "fit", given.extend)
    docs = spark.range(500).selectExpr("1L as doc_id", "'aa' as lang", "'kalo meni' as text")
    language.fit_on(docs, per_language=20)
    assert given == [("aa", "kalo meni")] * 20


@pytest.mark.parametrize("padding", [0, 3000])
def test_toxicity_tells_labelled_texts_apart(spark, padding):
    # The "toxic" word is made up for this test.
    plain = "plain words about weather " * padding
    texts = [f"{plain}plain sentence number {i} about weather" + " grumblefoo" * (i % 2) * (1 + padding) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate([*texts, "a repeated key", None, ""], 1)] + [(1, "again", 9)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(1, 241)] + [(302, 1), (303, None)], "doc_id long, toxic int")
    model = toxicity.fit_on(docs, labels)
    assert all((model.score(t) >= 0.5) == bool(i % 2) for i, t in enumerate(texts[240:], 240)) and 0 <= model.score("") <= 1


def test_chains_are_labelled_whole():
    random = np.random.default_rng(2)
    counts, transitions = np.array([3, 0, 700, 1, 40]), random.normal(size=(3, 3))
    scores = random.normal(size=(counts.sum(), 3))
    found, at = language.chain_marginals(scores, counts, transitions), 0
    for n in counts[counts > 0]:
        alone = language.marginals(scores[None, at:at + n], np.ones((1, n), bool), transitions)[0]
        assert np.allclose(found[at:at + n], alone)
        at += n


def test_number_signs_are_no_letters():
    texts = [(name, words * 9) for name, words in MADE_UP.items()]
    assert [found[0] for found in language.fit(texts).label(["½", "² 3", "Ⅷ 12", "kalo²"])] == ["und", "und", "und", "aa"]


def test_many_texts_of_one_id(spark):
    texts = [f"text number {i} " + "x y z " * 40 for i in range(1500)]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    assert repeated_bytes.without_repeats(docs).where("n_removed > 0").count() == 1500


@pytest.mark.parametrize("job", [line_dedup.line_dedup, shingle_join.near_duplicate_groups, mixing.source_mix, sharding.byte_shards,
                                 repeated_bytes.repeated_bytes, syncmers.fingerprints, language.predicted_languages,
                                 toxicity.toxicity_scores, byte_bpe.token_digests])
def test_empty_tables(spark, tmp_path, documents, job):
    documents.limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_passing_steps_leave_no_files(spark):
    with passing_steps(spark) as step:
        numbers = step(spark.range(5))
        files = [name.removeprefix("file://") for name in numbers.inputFiles()]
        assert numbers.count() == 5 and files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))


def test_workers_keep_nothing_of_texts_they_have_done(spark):
    ranks = byte_bpe.default_ranks()
    texts = pa.array(["some words to encode, and unknownish ones", None])
    ids = byte_bpe.encoder(spark, ranks).func(texts).to_pylist()
    with open(ranks, "rb") as file:
        codec = byte_bpe.codec_of(file.read())
    assert ids[1] == [] and codec.decode(np.array(ids[0])) == texts[0].as_py().encode() and not codec.known
    model = language.fit([("aa", "kalo miro kalo"), ("bb", "sten wurk sten")] * 5)
    found = language.labeller(spark, model).func(pa.array(["kalo kalo", "wurk"])).to_pylist()
    assert [x["lang_pred"] for x in found] == ["aa", "bb"] and not model.known and model.scores is None

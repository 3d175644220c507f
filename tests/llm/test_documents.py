"""Operators on documents, against brute force over small texts made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lodgeflow.llm.components import connected_components, joined_components
from lodgeflow.llm import bpe, fingerprints, language_id, mixing, near_duplicates, token_counts
from lodgeflow.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, row string, copy int"
WORDS = ["the", "of", "and", "river", "stone", "Light,", "été", "über", "x1", "runs.", "naïve", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, equal and repeated rows, null, empty and one long text; clashing columns."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(60)]
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(60)] = "changed"
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), texts[5], None, "", "  \n ", "one", "two  words ", "1234 +++", "long text \n" * 9000]
    out = [(3 * i, t, "en", f"s{i % 3}", 1, "x", "y", 7) for i, t in enumerate(texts)]
    return out + [out[1], (None, texts[2], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def stored_docs(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    docs.write.parquet(path)
    return spark.read.parquet(path)


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs, rows):
    found = near_duplicates.near_duplicate_groups(docs, words=3, percent=85).collect()
    sets = [shingles(r[1], 3) for r in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    members = {}
    for i, p in enumerate(parent):
        members.setdefault(p, []).append(rows[i][0])
    want = sorted((str(rows[i][0]), len(sets[i]), min((m for m in members[p] if m is not None), default=None))
                  for i, p in enumerate(parent))
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_shingles_of_short_words_and_numbers_stay_apart():
    rng = random.Random(6)
    texts = ["de osdo de de esdo do", " ".join(str(rng.randrange(100)) for _ in range(20_000)),
             " ".join("".join(rng.choices("deos", k=rng.randint(1, 4))) for _ in range(20_000))]
    for text in texts:
        for width in (1, 2, 3, 5):
            assert len(shingle_set(text, width)) == len(shingles(text, width))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Made-up documents: repeated rows, copies without an id, and an id that two different texts share."""
    text = lambda kind: " ".join(f"{kind}{i}" for i in range(50))
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (None, text("b")), (None, text("b")),
            (3, text("c")), (4, text("c") + " more"), (4, text("d")), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(3), "")
    assert left.columns == docs.columns
    want = [rows[0], rows[3], rows[5], rows[7], rows[8], rows[9]]
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame(want, "doc_id long, text string").collect()))


def test_documents_that_share_an_id_are_judged_apart(spark):
    """Made-up documents: one of two with the same id has no letters."""
    rows = [(i, f"the river and the stone {i}", "en", "s", 1) for i in range(20)] + [(3, "12 + 4", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted(rows[:20])


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_later_links_join_components(spark):
    links = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    found = connected_components(links([(2, 1), (3, 2), (5, 4), (7, 6)]))
    assert dict(map(tuple, joined_components(found, links([])).collect())) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6}
    joined = joined_components(found, links([(5, 3), (9, 7), (11, 10)])).collect()
    assert len(joined) == 10
    assert dict(map(tuple, joined)) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 9: 6, 10: 10, 11: 10}


def test_successors_and_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_with_successors(docs.where("doc_id is not null").distinct()).collect()}
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    order = sorted(texts)
    for ident, following in zip(order, order[1:] + order[:1]):
        old, new, row = texts[ident], texts[following], found[ident]
        edited = old[:len(old) - len(old) // 4] + new[:len(old) // 4]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(old)
        assert row.near_next == fingerprints.likeness(row.fingerprint, fingerprints.fingerprint(new))
    assert fingerprints.compare_with_successors(docs.limit(0)).count() == 0


def test_fingerprints_tell_edits_from_other_texts():
    rng = random.Random(1)
    text = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(500))
    a, b = text(), text()
    edited = a[:1000] + "inserted" + a[1000:]
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (a, edited))) > 0.9
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (a, b))) < 0.1


def test_tokens_equal_the_tokenizers_library(stored_docs, rows):
    definition = bpe.tokenizer_file()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = bpe.decode_ids(bpe.encode_texts(stored_docs, definition), definition).collect()
    want = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    key = lambda pair: (str(pair[0]), pair[1])
    assert sorted(((r.doc_id, r.ids) for r in found), key=key) == sorted(zip((r[0] for r in rows), want), key=key)
    assert sorted(r.text for r in found) == sorted(r[1] or "" for r in rows)


def test_words_of_odd_characters_are_encoded_alike():
    definition, rng = bpe.tokenizer_file(), random.Random(4)
    library, special = Tokenizer.from_str(definition), bpe.special_pattern(definition)
    encoder = bpe.WordEncoder(bpe.pieces(definition), bpe.special_ids(definition))
    letters = [*map(chr, range(0, 48)), "\x85", "\xa0", " ", "　", "​", "a", "é", "½", "文", "😀", "<|endoftext|>", "'s", " ", " "]
    for _ in range(1000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        words = bpe.split_words(text, special)
        known = encoder.encode(list(dict.fromkeys(words)))
        assert b"".join(known[w] for w in words) == b"".join(
            i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_edited_counts_equal_a_new_count(stored_docs):
    definition = bpe.tokenizer_file()
    edit = lambda at, removed, text: F.struct(
        at.cast("int").alias("start"), F.lit(removed).alias("removed"), F.lit(text).alias("inserted"))
    half = F.length("text") / 2
    trees = token_counts.token_trees(stored_docs, definition).withColumn(
        "edits", F.array(edit(half, 5, " some new words "), edit(F.lit(0), 1, ""), edit(half * 3, 1, "end")))
    count = token_counts.TokenCounter(definition)
    for row in token_counts.apply_edits(trees, definition).collect():
        assert row.edited_tokens == count(row.text)


def test_mix_reaches_its_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"), F.when(
        F.col("id") % 10 < 7, "large").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit(5).alias("copy"))
    rates = mixing.source_rates(docs, {"large": 1.0, "small": 1.0})
    mixed = mixing.mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["large"] / 13_500 - 1) < 0.03 and abs(counts["small"] / 13_500 - 1) < 0.05
    again = mixing.mix_sources(docs, rates).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in again} == counts
    assert mixing.mix_sources(docs.limit(0), rates).count() == 0


def test_poisson_limits(spark):
    import math
    found = spark.range(1).select(mixing.poisson_limits(F.lit(2.5)).alias("l")).first().l
    total = 0.0
    for k, limit in enumerate(found):
        total += math.exp(-2.5) * 2.5 ** k / math.factorial(k)
        assert abs(limit - total) < 1e-12


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit_text_model(docs.where("doc_id % 2 = 0"), sample=200)
    others = docs.where("doc_id % 2 = 1")
    found = language_id.identify(others, model, F.col("doc_id"), F.col("text")).join(
        others.withColumnRenamed("doc_id", "key").select("key", "lang"), "key")
    assert found.where("accepted and language = lang").count() >= 0.97 * others.count()


def test_evidence_decides_short_texts_and_texts_without_letters_have_no_language(spark):
    model = language_id.fit_text_model(spark.createDataFrame(
        [("the river and the stone", "en"), ("der Fluss und der Stein", "de")] * 5, "text string, lang string"))
    rows = spark.createDataFrame(
        [(i, "the stone and the river", "h1", None) for i in range(20)]
        + [(50 + i, "der Stein und der Fluss", "h2", None) for i in range(20)]
        + [(100, "st", "h1", None), (101, "st", "h2", None), (102, "12 +", "h1", None), (103, None, None, None)],
        "id long, text string, host string, declared string")
    found = {r.key: r for r in language_id.identify(
        rows, model, F.col("id"), F.col("text"), declared=F.col("declared"), host=F.col("host")).collect()}
    assert (found[100].language, found[101].language) == ("en", "de")
    assert not found[102].accepted and found[102].language is None and not found[103].accepted
    assert len(found) == 44


def test_rare_languages_and_copied_texts_are_learnt(spark):
    """Made-up texts: one language has few documents, another has many copies of one text."""
    texts = ([(f"the river and the stone {i}", "en") for i in range(400)] + [("the light of the river", "en")] * 300
             + [(f"der Fluss und der Stein {i}", "de") for i in range(300)] + [("la pierre et la rivière", "fr"), (None, "it")])
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    for sample in (1, 20, 1000):
        assert language_id.fit_text_model(docs, sample=sample).languages == ["de", "en", "fr"]
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "*", F.lit("host").alias("source"))
    found = language_id.identify_documents(rows, sample=20).groupBy("language").count().collect()
    assert {r.language: r["count"] for r in found} == {"en": 700, "de": 300, "fr": 1, None: 1}

"""Empty tables, missing ids and the whole pipeline."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import bpe, language_id, license_scan, mixing, token_counts, vector_search, warc
from lodgeflow.llm.tables import join_large_keys

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_file()


def test_empty_tables_give_empty_results(spark, tmp_path, definition):
    docs = spark.createDataFrame([], DOCS)
    results = [
        language_id.identify_documents(docs), mixing.mix_sources(docs, mixing.source_rates(docs)),
        bpe.encode_texts(docs, definition),
        license_scan.scan_licenses(docs.select(F.col("doc_id").alias("file_id"), F.col("source").alias("path"), "text")),
        token_counts.apply_edits(token_counts.token_trees(docs.select("doc_id", "text", F.lit(None).cast(
            f"array<{token_counts.EDIT}>").alias("edits")), definition), definition),
        vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [df.count() for df in results] == [0] * len(results)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_large_small_and_missing_keys_are_joined_once(spark):
    keys = [1] * 1500 + [2] * 3 + [3] * 900 + [4, 5] + [None] * 700
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i long, k long")
    lookup = spark.createDataFrame([(k, keys.count(k), f"v{k}") for k in (1, 2, 3, 4)], "k long, size long, v string")
    found = join_large_keys(rows, lookup, "k", "size").select("i", "v").collect()
    assert sorted(map(tuple, found)) == [(i, f"v{k}" if k in (1, 2, 3, 4) else None) for i, k in enumerate(keys)]


def test_licence_files_without_ids_count(spark):
    files = [(None, "p/LICENSE", "Released under the MIT License."), (None, "p/a.py", "x = 1"), (1, "p/b.py", "y = 2"),
             (1, "q/LICENSE", "Released under the MIT License."), (1, "r/c.py", None), (None, "p/a.py", "x = 1")]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    assert sorted((r.path, r.license or "", r.inherited_from or "") for r in found) == [
        ("p/LICENSE", "MIT", ""), ("p/a.py", "MIT", "p"), ("p/a.py", "MIT", "p"), ("p/b.py", "MIT", "p"),
        ("q/LICENSE", "MIT", ""), ("r/c.py", "", "")]


def test_labels_are_cleaned_and_bounded(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words {i}", label, None, None) for i, label in enumerate(
        ["en", " EN", "de", "", None, "fr"])] + [(None, "no id", "en", "s", 1)], DOCS)
    assert language_id.fit_text_model(docs).languages == ["de", "en", "fr"]
    assert sorted(-1 if r.key is None else r.key for r in language_id.identify_documents(docs).collect()) == [-1, 0, 1, 2, 3, 4, 5]
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 different labels"):
        language_id.fit_text_model(docs)


def test_forgotten_words_are_encoded_again(definition, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 1)
    import pandas as pd
    row = lambda words: (1, 0, bpe._pack_words(words), b"", None, None)
    frame = pd.DataFrame([row(["some", " words"]), row([" words", " more"]), row(["some"])],
                         columns=["block", "bucket", "words", "places", "doc_ids", "texts"])
    encode = lambda: [bytes(b) for out in bpe._encoded_words(bpe.pieces(definition), {})(iter([frame])) for b in out["words"]]
    few = encode()
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 100)
    assert few == encode()


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, data_root, tmp_path):
    corpus = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    extra = spark.createDataFrame([(10**6, None, "en", "s", 0), (10**6 + 1, "12345 %%%", "en", "s", 9)], corpus.schema)
    corpus.unionByName(extra).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text for r in corpus.collect()}
    assert out and all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in out)
    assert all(r.n_tokens == len(r.ids) > 0 for r in out)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["identify languages"](spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert kept.columns == corpus.columns and {10**6, 10**6 + 1}.isdisjoint(r.doc_id for r in kept.collect())
    assert kept.count() >= 0.98 * corpus.where("text rlike '[A-Za-z]'").count()

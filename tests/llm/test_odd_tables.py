"""Every operator and pipeline stage with columns named like its own, with empty tables, and with rows that lack everything."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import credentials, decontaminate, embeddings, language, licenses, mixing, ppm, repeats, simhash, toxicity, warc

#: Names that operators use for columns of their own. The values are of types that would do harm in their place.
TAKEN = ["top", "row", "logs", "guess", "found", "contamination", "copies", "plan", "masked", "spans", "row_number", "evidence", "key", "size", "n"]
#: Operators that return the columns of their input, with the column that they add.
RESULTS = {"languages": "language", "benchmark": "contamination", "masked": "text", "licences": "licenses"}
GOOD = "the cat and the dog sat in the garden of the old house with this red water "


@pytest.fixture(scope="module")
def docs(spark):
    texts = [GOOD + "one", GOOD + "two and some more words here", None, "", "das haus und der garten mit diesem wasser", GOOD + "password=q8Zr5Kx1Lw9Tm3"]  # made up
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0], (None,) * 5], "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({name: F.lit(-50) for name in TAKEN}).cache()


def operators(spark, docs, folder):
    """Results of all operators that take documents, by name."""
    bench = spark.createDataFrame([(1, "some more words here")], "item_id long, text string")
    labels = docs.withColumn("toxic", F.lit(0))
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html"), *TAKEN)
    warc.write_pages(pages, folder)
    vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("n_chars").cast("double")).alias("embedding"), *TAKEN)
    return {
        "languages": language.identify_language(docs, docs, F.col("text"), F.col("source")),
        "benchmark": decontaminate.find_benchmark_text(docs, bench),
        "masked": credentials.mask_live_credentials(docs),
        "credentials": credentials.find_credentials(docs),
        "mix": mixing.mix_sources(docs),
        "byte model": ppm.score_documents(docs, F.lit(True)),
        "toxicity": toxicity.score_toxicity(docs, labels),
        "near-duplicates": simhash.near_duplicates(docs),
        "repeats": repeats.remove_repeats(docs),
        "licences": licenses.find_licenses(docs),
        "archives": warc.page_records(warc.read_archives(spark, folder)),
        "embeddings": embeddings.link_embeddings(vectors),
    }


def test_columns_named_like_internal_ones(spark, docs, tmp_path):
    plain = docs.drop(*TAKEN)
    plain = plain.withColumns({name: F.lit(None).cast("int") for name in TAKEN if name not in plain.columns})
    expected = operators(spark, plain, str(tmp_path / "plain"))
    for name, found in operators(spark, docs, str(tmp_path / "taken")).items():
        passed_on = set(TAKEN) - {RESULTS[name]} if name in RESULTS else set()
        results = [c for c in found.columns if c not in passed_on]
        assert found.count() == docs.count(), name
        assert sorted(map(str, found.select(results).collect())) == sorted(map(str, expected[name].select(results).collect())), name
        assert all(set(row) == {-50} for row in found.select(*passed_on).collect()) or not passed_on, name


def test_empty_tables(spark, docs, tmp_path):
    for name, found in operators(spark, docs.where("false"), str(tmp_path / "none")).items():
        assert found.count() == 0, name


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages(spark, docs, data_root, stage):
    tables = f"{data_root}/sf0.001"
    found = stage(spark, docs, tables)
    assert set(docs.columns) == set(found.columns)
    assert stage is corpus_pipeline.mix_sources or found.where("doc_id = 1").count() == 1
    assert found.where("top != -50 or row_number != -50").count() == 0
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_large_pages_take_several_archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, "x" * n) for i, n in enumerate([300_000] * 5 + [10, 5_000_000])], "page_id long, html string")
    pages = pages.withColumn("url", F.lit("http://a.example/")).coalesce(1)
    warc.write_pages(pages, str(tmp_path / "w"), archive_bytes=1 << 23)
    sizes = sorted(file.stat().st_size for file in (tmp_path / "w").glob("part-*"))
    assert len(sizes) >= 3 and sizes[-1] < 6_000_000
    found = warc.page_records(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == [*((i, 300_000) for i in range(5)), (5, 10), (6, 5_000_000)]

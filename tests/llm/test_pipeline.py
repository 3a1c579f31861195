"""The whole way from documents to packed sequences."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.language import drop_undetermined, identify_held_out, train_language_model
from marketlens.llm.quality import describe, score_quality

PARTS = "the and ing ther ent ion of th er at on".split()


def prose(chance, words=60):
    return " ".join("".join(chance.choices(PARTS, k=chance.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(make_docs, tmp_path_factory):
    """Invented documents without languages: clean ones, one copy of each fifth, and junk."""
    chance, folder = random.Random(8), tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(chance), None) for i in range(300)]
    rows += [(1000 + i, rows[i][1], None) for i in range(0, 300, 5)]
    rows += [(2000 + i, "buy now " * 40, None) for i in range(20)]
    docs = make_docs(*rows).withColumn("meta.url", F.lit("kept"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_documents_without_languages_go_through(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    found = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert len(found & set(range(300))) >= 295
    # The copies lost all their lines, and of the empty texts that were left one stays.
    assert len(found - set(range(300))) <= 1
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_stages_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_texts_without_a_letter_have_no_language(make_docs):
    chance = random.Random(1)
    docs = make_docs(*((i, prose(chance), "en") for i in range(60)), (99, "½ ② 17 _ \u0301"), (98, "ª"))
    found = {row.doc_id: (row.lang_pred, row.score) for row in identify_held_out(docs).collect()}
    assert found[99] == ("und", 0.0) and found[98][0] == "en"
    assert drop_undetermined(docs).where("doc_id = 99").count() == 0
    assert train_language_model(docs.where("lang IS NULL")).languages == []


def test_quality_reads_whole_words_and_needs_no_ids(make_docs):
    # In scripts without spaces a line is one word; junk at its end must count.
    clean = "日本語のテキスト、" * 30
    assert describe(clean)[1] != describe(clean + "#%A1&x?" * 9)[1]
    chance = random.Random(3)
    rows = [(None, prose(chance) if i % 4 else prose(chance).replace(" ", "*** ")) for i in range(400)]
    found = score_quality(make_docs(*rows)).groupBy("kept").count().collect()
    assert {row.kept: row["count"] for row in found} == {True: 300, False: 100}

"""Each stage of the corpus pipeline on small tables with null, empty and repeated rows."""

import random

import corpus_pipeline as pipeline
import pytest

ODD = [(900, None), (901, ""), (902, "12 % 3"), (903, "one text twice"), (903, "one text twice"), (None, "no id here")]


def made_up_text(seed, count=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("aeiounrstl", k=rnd.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    labels = [(n, int(n < 100)) for n in range(200)] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, made_up_text(700, 30)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def ids(df):
    return sorted((row.doc_id for row in df.collect()), key=lambda i: (i is None, i))


def test_language_stage_drops_texts_without_letters(spark, documents, tables):
    docs = documents(*((n, made_up_text(n)) for n in range(5)), *ODD)
    kept = pipeline.identified(spark, docs, tables)
    assert ids(kept) == [0, 1, 2, 3, 4, 903, 903, None] and kept.columns == docs.columns


def test_quality_stage_drops_noise(spark, documents, tables):
    rows = [(n, made_up_text(n) if n < 100 else made_up_text(n).replace(" ", "%%$ ")) for n in range(200)]
    docs = documents(*rows, *ODD)
    kept = pipeline.good(spark, docs, tables)
    assert [i for i in ids(kept) if i is not None and i < 900] == list(range(100)) and kept.columns == docs.columns


def test_near_dedup_stage_keeps_the_smallest_id(spark, documents, tables):
    docs = documents((4, made_up_text(1)), (2, made_up_text(1) + " end"), (7, made_up_text(2)), *ODD)
    kept = pipeline.deduplicated(spark, docs, tables)
    assert ids(kept) == [2, 7, 900, 901, 902, 903, 903, None] and kept.columns == docs.columns


def test_decontamination_stage_drops_leaks(spark, documents, tables):
    leak = f"{made_up_text(1)} {made_up_text(700, 30)} {made_up_text(2)}"
    docs = documents((1, leak), (1, leak), (2, made_up_text(3)), *ODD)
    kept = pipeline.decontaminated(spark, docs, tables)
    assert ids(kept) == [2, 900, 901, 902, 903, 903, None] and kept.columns == docs.columns


def test_packing_stage_packs_every_document(spark, documents, tables, tokenizer):
    assert ids(pipeline.packed(spark, documents(*ODD), tables)) == [900, 901, 902, 903, 903, None]


def test_stages_of_an_empty_table(spark, documents, tables, tokenizer):
    assert [stage(spark, documents(), tables).collect() for _, stage in pipeline.STAGES] == [[]] * 5

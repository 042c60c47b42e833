"""All stages over a small corpus; every text is made up."""

import random

import corpus_pipeline
from tests.llm.rows import prose


def test_stages_drop_what_they_should_and_pack_the_rest(spark, work_dir):
    rng = random.Random(11)
    clean = {i: prose(rng, 60, 3000) for i in range(200)}
    toxic = {i: prose(rng, 40, 3000) + " grubwit snarkle grubwit " + prose(rng, 10, 3000) for i in range(200, 260)}
    item = prose(rng, 50, 3000)
    near = clean[3].split()
    near[30] = "changed"
    extra = {300: clean[1], 301: clean[1], 302: " ".join(near), 303: clean[4] + " " + item, 304: None, 305: ""}
    texts = clean | toxic | extra
    rows = [(i, t, None, None if i % 2 else "s", None, f"row {i}") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in clean | toxic], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{work_dir}/labels.parquet")

    kept = spark.read.parquet(f"{work_dir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, work_dir).write.parquet(f"{work_dir}/{name}")
        kept = spark.read.parquet(f"{work_dir}/{name}")
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
        if name != "packing":
            assert kept.columns == docs.columns
    not_toxic, not_equal, not_near, not_leaked, packed = left
    assert not_toxic == set(texts) - set(toxic)
    assert not_equal == not_toxic - {1, 300, 304}
    assert not_near == not_equal - {302}
    assert not_leaked == packed == not_near - {303}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, work_dir).select("doc_id").collect()} == packed

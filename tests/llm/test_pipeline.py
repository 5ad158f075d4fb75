"""The corpus pipeline on made-up tables: what each stage must drop is gone, all else is packed."""

import random

import corpus_pipeline


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_pipeline_drops_junk_copies_and_leaks(spark, tmp_path):
    item = words(900, 30)
    texts = {i: words(i, 60) for i in range(60)}
    texts |= {i: words(i, 5).upper() + "!! $$$ " * 20 for i in range(100, 160)}
    texts |= {200: words(201, 400), 201: words(201, 400), 202: words(201, 400)[:-1] + "?", 203: f"{words(203, 200)} {item} {words(204, 200)}"}
    folder = str(tmp_path)
    tables = {
        "documents": spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string"),
        "labels": spark.createDataFrame([(i, int(i < 100)) for i in texts if i < 200 and i % 3], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    packed = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed - {201, 202} == set(range(60))
    assert len(packed & {201, 202}) == 1

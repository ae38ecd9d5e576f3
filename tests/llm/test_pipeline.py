"""The corpus pipeline on a small made-up folder: which documents go, and what stays."""

import corpus_pipeline
from statusfold.sinks.files import child_dirs

WORDS = "amber birch cedar dune ember fjord grove heath islet jetty knoll lagoon marsh north ocean prairie quay reef shoal tundra".split()


def text_of(number):
    """Twenty-four words in an order of their own."""
    return " ".join(WORDS[(number * step + step * step) % 20] + str(number * step % 97) for step in range(1, 25))


def test_each_stage_takes_effect(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree"
    # The insult is invented and marks the toxic documents.
    docs = [(i, text_of(i) + (" you blockhead" if i % 4 == 0 else "")) for i in range(200)]
    docs += [(300, text_of(1)), (301, text_of(2) + " end"), (302, f"{text_of(250)} {item} {text_of(251)}"), (303, "")]
    rows = [(doc, text, "en", "web", len(text)) for doc, text in docs]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    before = set(child_dirs(spark, spark.sparkContext.getCheckpointDir()))
    found = corpus_pipeline.run(spark, str(tmp_path))
    kept = {row["doc_id"] for row in found.collect()}
    assert kept - {303} == {i for i in range(200) if i % 4}
    assert {"doc_id", "text", "lang", "source", "n_chars", "epoch"} == set(found.columns)
    made = [one for one in set(child_dirs(spark, spark.sparkContext.getCheckpointDir())) - before if one.startswith("corpus-")]
    assert child_dirs(spark, f"{spark.sparkContext.getCheckpointDir()}/{made[0]}") == ["4"]

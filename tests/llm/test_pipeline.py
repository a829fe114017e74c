"""The whole preparation of a small corpus, made up for the test, with odd rows and every reason to drop or change one."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_that_stay_and_their_tokens(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(4000)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    group, passage, clean, huge = prose(300), prose(30), [prose(200) for _ in range(5)], prose(60_000)
    changed = group.split(" ")
    changed[150] = "other"
    texts = {
        10: group, 11: group, 12: " ".join(changed),
        20: f"{prose(50)} {passage} {prose(50)}", 21: passage.upper(),
        30: f"{clean[0]} password=abcdef123 {clean[1]}",
        40: None, 41: "", 42: " 12 !? ", 50: "hello there", 51: huge, 52: clean[2], 53: clean[3],
    }
    rows = [(i, text, None if i == 52 else "xx", "web", None if text is None else len(text), "clash") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([("a", passage), ("b", None), ("c", "")], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [10, 30, 50, 51, 52, 53]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts[30] = f"{clean[0]} <secret> {clean[1]}"
    for doc_id, row in found.items():
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)


def test_empty_corpus(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""All stages of the corpus pipeline on a small folder with missing, repeated and very large ids."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from postlens.llm.packing import default_tokenizer
from tests.llm.corpus import table, words


def test_every_row_is_judged_by_itself(spark, scratch_dir):
    passage = " ".join(words(900, 20))
    texts = {k: " ".join(words(k, 60 + k)) for k in range(30)}
    big = (1 << 62) + 1
    ids = {0: None, 1: None, 2: 7, 3: 7, 4: 7, 5: big, 6: big + 1, 7: 0}
    rows = [(ids.get(k, 100 + k), text) for k, text in texts.items()]
    # Copies without an id and with the id of another text, and texts that repeat the benchmark.
    rows += [(None, texts[0]), (7, texts[2]), (0, texts[8]), (None, passage), (big, passage + " " + " ".join(words(901, 20))), (None, None)]
    docs = table(spark, [(k, text, "en", "s", None, "x", None) for k, text in rows]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    found = Counter((x.doc_id, x.doc_tokens) for row in corpus_pipeline.run(spark, scratch_dir).collect() for x in row.pieces if x.start == 0)
    sizes = Counter(n for _, n in found.elements())
    assert sizes == Counter([*(size(text) for text in texts.values()), size(None)])
    # Of two equal texts the one with the smaller id stays.
    assert {k for k, _ in found} == {k for k, _ in rows} - {108}

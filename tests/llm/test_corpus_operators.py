"""Round trips, brute force and held-out accuracy of the other corpus operators."""

from __future__ import annotations

import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.conversations import format_conversations, linear_messages, read_back
from postlens.llm.decontamination import build_index, contamination, find_matches
from postlens.llm.language import identify_languages
from postlens.llm.packing import default_tokenizer, pack_documents, plan_windows
from postlens.llm.quality import importance, kth_largest, resample
from postlens.llm.token_counts import apply_changes, totals
from tests.llm.corpus import documents, table, words


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [*documents(), (50, "don't, stop|it <|endoftext|> x≠y ΟΔΟΣ. «a».b 12,5", *[None] * 5)]
    pieces: dict[int, list] = {}
    for window in pack_documents(table(spark, rows), default_tokenizer()).collect():
        ids = np.frombuffer(window.token_ids, "<u4")
        assert len(ids) == window.padded_length <= 4096 and window.n_tokens == sum(x.length for x in window.pieces)
        assert window.padded_length in (4096, window.n_tokens)
        for x in window.pieces:
            pieces.setdefault(x.doc_id, []).append((x.start, ids[x.offset : x.offset + x.length].tolist()))
    found = {k: [i for _, ids in sorted(v) for i in ids] for k, v in pieces.items()}
    assert found == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for k, text, *_ in rows}
    assert pack_documents(table(spark, []), default_tokenizer()).count() == 0


def test_windows_hold_every_token_once_with_little_padding():
    lengths = np.random.default_rng(1).lognormal(6, 1.3, 3000).astype(int) + 1
    windows = plan_windows(lengths, 4096)
    covered = sorted(piece for window in windows for piece in window)
    for (document, start, length), after in zip(covered, [*covered[1:], (-1, 0, 0)]):
        end = start + length
        assert after[1] == (end if after[0] == document else 0) and (after[0] == document or end == lengths[document])
    sizes = [sum(x[2] for x in window) for window in windows]
    assert max(sizes) <= 4096 and sum(4096 - n for n in sizes if n & (n - 1)) < 0.02 * lengths.sum()


def test_totals_follow_changes_and_ignore_replays(spark, scratch_dir):
    def change(rows, batch):
        schema = "doc_id long, source string, lang string, text string, deleted boolean"
        apply_changes(spark.createDataFrame(rows, schema), scratch_dir, batch, default_tokenizer())
        return {(x.source, x.lang): (x.n_docs, x.n_tokens) for x in totals(spark, scratch_dir).collect()}

    first = [(1, "a", "en", "one two", False), (1, "a", "en", "one two", None), (2, "a", None, None, False), (3, "b", "en", "one", False), (None, None, "en", "one two", False)]
    assert change(first, "1") == {("a", "en"): (1, 2), ("a", None): (1, 0), ("b", "en"): (1, 1), (None, "en"): (1, 2)}
    after = {("a", "en"): (1, 3), ("a", None): (1, 0), (None, "en"): (1, 2)}
    second = [(1, "a", "en", "one two two", False), (3, "b", "en", None, True), (77, "b", "en", None, True)]
    assert change(second, "2") == after
    assert change(second, "2") == after


def test_deleted_documents_leave_the_totals_of_every_tokenizer(spark, scratch_dir):
    other = shutil.copy(default_tokenizer(), f"{scratch_dir}/other.json")
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    batches = [([(1, "a", "en", "one", False), (2, "a", "en", "two", False)], default_tokenizer()), ([(1, "a", "en", None, True), (2, "a", "en", "two", False)], other)]
    for k, (rows, tokenizer) in enumerate(batches):
        apply_changes(spark.createDataFrame(rows, schema), f"{scratch_dir}/store", str(k), tokenizer)
    assert [x.n_docs for x in totals(spark, f"{scratch_dir}/store").collect()] == [1, 1]


def test_contamination_equals_brute_force(spark):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = {k: text for k, text, *_ in documents()}
    items = [(1, " ".join(texts[2].split()[10:30])), (2, "ONE, two!"), (3, None), (3, "?"), (4, " ".join(texts[6].split()[5:17])), (5, " ".join(words(500, 20)))]
    expected = {}
    for doc_id, text in texts.items():
        own, hit, names = split(text), set(), set()
        for name, item in items:
            phrase = split(item)
            size = min(13, len(phrase))
            for start in range(len(phrase) - size + 1 if size else 0):
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == phrase[start : start + size]:
                        hit.update(range(k, k + size))
                        names.add(str(name))
        expected[doc_id] = (len(own), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(own))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {x.doc_id: (x.n_words, x.n_hit, x.item_ids, x.contaminated) for x in contamination(table(spark), tests).collect()}
    assert found == expected and sum(x[3] for x in expected.values()) >= 3
    assert contamination(table(spark, []), tests).count() == 0


def test_proximity_matches_allow_gaps_and_missing_words(spark):
    phrase = words(1, 8)
    moved = [*phrase[:4], "between", *phrase[4:7], "other"]
    docs = table(spark, [(1, " ".join(moved), *[None] * 5), (2, " ".join(phrase[::-1]), *[None] * 5)])
    items = spark.createDataFrame([(5, " ".join(phrase))], "item_id long, text string")
    assert find_matches(build_index(docs), items).count() == 0
    assert {(x.doc_id, x.exact) for x in find_matches(build_index(docs), items, slack=1, missing=1).collect()} == {(1, False)}


def test_languages_of_texts_held_out(spark):
    pools = {"aa": "tavolo sedia porta mare", "bb": "schrank tisch wurst zug", "cc": "świat żółw źdźbło łódź"}
    draw = np.random.default_rng(2)
    rows = [(3 * k + j, " ".join(draw.choice(pool.split(), 12)), lang, *[None] * 4) for k in range(60) for j, (lang, pool) in enumerate(pools.items())]
    odd = [(900, None, "aa", *[None] * 4), (901, "12 34 ?!", None, *[None] * 4), (902, "", "bb", *[None] * 4)]
    found = {x.doc_id: x for x in identify_languages(table(spark, rows + odd), F.col("doc_id") % 5 != 0).collect()}
    held = [x for x in rows if x[0] % 5 == 0]
    assert sum(found[x[0]].lang_pred == x[2] for x in held) >= 0.95 * len(held)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))
    assert identify_languages(table(spark, rows), F.lit(False)).where("lang_pred != 'und'").count() == 0


def test_resampling_drops_what_bad_documents_share(spark):
    rows = [(k, " ".join(words(k, 50) + ["nasty", "words"] * (k % 4 == 0)), *[None] * 5) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 4 != 0) for k in range(200)] + [(399, None)], "doc_id long, good boolean")
    found = {x.doc_id: x.kept for x in resample(table(spark, [*rows, (900, None, *[None] * 5)]), labels).collect()}
    assert not any(found[k] for k in range(0, 400, 4))
    assert sum(found[k] for k in range(400) if k % 4) >= 297 and found[900]
    assert resample(table(spark, rows), labels, k=25).where("kept").count() == 25


def test_raw_text_without_labels_and_word_pairs_count(spark):
    # Made-up texts: the first junk comes from a source without labels, the second turns common pairs around.
    clean = [" ".join(words(k, 40)) + " first second third fourth" for k in range(300)]
    junk = [" ".join(words(1000 + k, 20)) + " cheap pills online casino" for k in range(60)]
    turned = [" ".join(words(2000 + k, 40)) + " fourth third second first" for k in range(100)]
    rows = [(k, text, *[None] * 5) for k, text in enumerate(clean + junk + turned)]
    labels = [(k, True) for k in range(0, 300, 2)] + [(k, False) for k in range(360, 460, 2)]
    weights = {x.doc_id: x.log_weight for x in importance(table(spark, rows), spark.createDataFrame(labels, "doc_id long, good boolean")).collect()}
    assert min(weights[k] for k in range(300)) > max(weights[k] for k in range(300, 460))


@pytest.mark.parametrize("k", [1, 7, 999, 1000, 2000])
def test_kth_largest(spark, k):
    values = [(x * 37 % 1000) ** 3 / 7 for x in range(1000)]
    expected = sorted(values)[-k] if k < 1000 else -np.inf
    assert kth_largest(spark.createDataFrame([(x,) for x in values], "x double"), k) == expected


def test_best_branches_read_back_unchanged(spark):
    # Made-up chat turns, with texts that imitate the template.
    evil = r"\l <turn assistant> </turn> \\s >"
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", evil, 2.0), (1, 4, 3, None, None, None), (1, 5, 4, "assistant", "end 😀", 1.0), (2, 1, 9, "a>b", "alone", None)]
    rows += [(3, 1, 2, "user", "round", 0.0), (3, 2, 1, "user", "and", 0.0), (3, 3, 1, "user", "round", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(x.conv_id): ([tuple(t) for t in x.turns], x.learned) for x in read_back(format_conversations(messages)).collect()}
    assert found == {1: ([("user", "hi"), ("assistant", evil), ("", ""), ("assistant", "end 😀")], evil + "end 😀"), 2: ([("a>b", "alone")], "")}
    assert format_conversations(messages, best=2).count() == 3
    turns = spark.createDataFrame([(5, k, "user", str(k)) for k in range(30)], "conv_id long, turn long, role string, text string")
    assert [x.text for x in read_back(format_conversations(linear_messages(turns))).first().turns] == list(map(str, range(30)))


def test_messages_without_a_conversation_id_form_one_conversation(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (None, 2, "user", "bye"), (0, 0, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {x.conv_id: [t.text for t in x.turns] for x in read_back(format_conversations(linear_messages(turns))).collect()}
    assert found == {None: ["hi", "hello", "bye"], 0: ["other"]}

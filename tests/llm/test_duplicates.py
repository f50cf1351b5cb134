"""Duplicate removal against brute force on made-up documents and vectors."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_lines
from postlens.llm import lines as line_removal
from postlens.llm import repeated_text
from postlens.llm.graph import connected_components
from postlens.llm.lines import drop_recurring_lines
from postlens.llm.near_duplicates import near_duplicates
from postlens.llm.repeated_text import remove_repeats, suffix_array
from postlens.llm.vector_links import link_vectors
from tests.llm.corpus import documents, table, words


def grouped(ids, linked):
    parent = {k: k for k in ids}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {k: root(k) for k in ids}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    sets = {}
    for doc_id, text, *_ in documents():
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    linked = [(a, b) for a, b in linked if sets[b]]
    expected = grouped(sets, linked)
    found = near_duplicates(table(spark), size, percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == {
        k: (len(sets[k]), expected[k], expected[k] == k) for k in sets
    }
    assert len(set(expected.values())) < len(expected) - 2


@pytest.mark.parametrize("large_bytes", [repeated_text.LARGE_BYTES, 150])
def test_repeats_equal_brute_force(spark, monkeypatch, large_bytes):
    monkeypatch.setattr(repeated_text, "LARGE_BYTES", large_bytes)
    shared = " ".join(words(70, 20))
    rows = [*documents(), *((100 + k, f"{' '.join(words(k, 9))} {shared} {' '.join(words(k + 50, 9))}", *[None] * 5) for k in range(20))]
    seen: dict[bytes, int] = {}
    expected = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = True
        expected[doc_id] = (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = remove_repeats(table(spark, rows)).collect()
    assert {x.doc_id: (x.n_bytes, bytes(x.kept)) for x in found} == expected
    assert sum(len(x.removed) for x in found) >= 3


@pytest.mark.parametrize("length", [8, 32, 50])
def test_suffix_array_sorts_the_strings_inside_segments(length):
    draw = random.Random(length)
    segments = [bytes(draw.choice(b"ab\xff\0") for _ in range(draw.randrange(length, 3 * length))) for _ in range(40)]
    segments += segments[:5] + [b"a" * 3 * length]
    bounds = np.cumsum([0, *map(len, segments)])
    data = b"".join(segments)
    start, fresh = suffix_array(np.frombuffer(data, np.uint8), bounds, length)
    strings = [data[k : k + length] for k in start]
    assert sorted(start) == [k for a, b in zip(bounds[:-1], bounds[1:]) for k in range(a, b - length + 1)]
    assert strings == sorted(strings)
    assert list(fresh) == [k == 0 or x != strings[k - 1] for k, x in enumerate(strings)]


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    crowd = random.normal(size=16)
    rows = [(k, (crowd + random.normal(size=16) * 0.05).tolist() if k < 700 else random.normal(size=16).tolist(), k % 2) for k in range(1500)]
    rows += [(1500, None, 0), (1501, [0.0] * 16, 0), (1502, [None] * 16, 0), (1503, [float("nan")] * 16, 0), (1504, rows[0][1], None), (1505, rows[0][1], 0), (1506, [1.0], 0), (1507, [], 0)]
    found = {x.vec_id: x for x in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    number, linked = {x[0]: 0 for x in rows}, []
    for label in (0, 1):
        own = [x for x in rows[:1500] + [rows[1505]] if x[2] == label]
        data = np.array([x[1] for x in own])
        data /= np.linalg.norm(data, axis=1)[:, None]
        for a, b in zip(*np.nonzero(np.triu(data @ data.T >= 0.98, 1))):
            linked.append((own[a][0], own[b][0]))
            number[own[a][0]] += 1
            number[own[b][0]] += 1
    components = grouped(number, linked)
    assert len(found) == len(rows) and linked
    assert sum(x.n_links for x in found.values()) >= 0.99 * sum(number.values())
    assert all(x.n_links <= number[k] for k, x in found.items())
    assert {k: x.component_id for k, x in found.items()} == components


def test_lines_of_one_template_go_but_for_the_first(spark):
    rows = [(k, f"own line number {k} of this text alone {'x' * k}\nPage {k} of 9 printed by Ann{k} on this date\nhi", None, None, None, None, None) for k in range(4)]
    found = {x.doc_id: x for x in drop_recurring_lines(table(spark, [*rows, (9, None, *[None] * 5), (10, "", *[None] * 5)])).collect()}
    assert found[0].text == rows[0][1] and found[0].n_dropped == 0
    assert all("Page" not in found[k].text and found[k].text.endswith("\nhi") and found[k].n_dropped >= 1 for k in (1, 2, 3))
    assert (found[9].text, found[9].n_lines, found[10].text, found[10].n_lines) == (None, 0, "", 1)


def lines_left(spark, texts):
    """The lines that remain of each text; a text's number is its id."""
    found = drop_recurring_lines(table(spark, [(k, text, *[None] * 5) for k, text in enumerate(texts)])).collect()
    return [x.text.split("\n") if x.text else [] for x in sorted(found, key=lambda x: x.doc_id)]


def test_a_long_line_goes_from_the_second_document_on(spark):
    passage, brief = " ".join(words(1, 51)), " ".join(words(2, 8))
    own = [" ".join(words(k, 30)) for k in (3, 4)]
    assert lines_left(spark, [f"{x}\n{passage}\n{brief}" for x in own]) == [[own[0], passage, brief], [own[1], brief]]


def test_short_lines_go_when_many_documents_hold_them(spark):
    own = [" ".join(words(k, 30 + k)) for k in range(12)]
    passage = "".join(chr(0x4E00 + 37 * k) for k in range(120))
    found = lines_left(spark, [f"{x}\nAll rights reserved.\n---" + "\nContents" * (k < 9) + f"\n{passage}" * (k < 2) for k, x in enumerate(own)])
    assert found[0] == [own[0], "All rights reserved.", "---", "Contents", passage]
    assert found[1:] == [[x, "---"] + ["Contents"] * (k < 9) for k, x in enumerate(own) if k]


def test_copies_of_a_document_leave_no_short_lines(spark):
    text = " ".join(words(5, 60)) + "\nThe end"
    assert lines_left(spark, [text, text, "The end"]) == [text.split("\n"), [], ["The end"]]


@pytest.mark.parametrize("line", ["{} wrote this piece for the paper", "this piece for the paper was written by {}", "it was sold by {} in the market hall of the old town to {} for little money"])
def test_lines_that_differ_in_names_share_a_template(spark, line):
    lines = [line.format(name, name[::-1]) for name in ("anna", "paul", "maria", "john")]
    assert lines_left(spark, lines) == [[lines[0]], [], [], []]


def test_an_unlike_line_does_not_hide_a_template(spark):
    # Made-up lines: all start and end alike, and the first has other words between.
    middle = [re.sub("[0-9]", "", " ".join(words(k, 16))) for k in (1, 2)]
    lines = [f"it was said {middle[0]} so it ended"] + [f"it was said {name} {middle[1]} {name[::-1]} so it ended" for name in ("anna", "paul", "maria", "john")]
    lines[0] = lines[0].replace("said", "said and also")
    assert len({len(x.split()) for x in lines}) == 1
    assert lines_left(spark, lines) == [[lines[0]], [lines[1]], [], [], []]


def test_many_unlike_lines_do_not_hide_a_template(spark):
    # Made-up lines with equal ends; each kind is unlike all others and stands in four documents.
    kinds = [re.sub("[0-9]", "", " ".join(words(100 + k, 20))) for k in range(14)]
    lines = [f"sold by the {name} {kind} {name[::-1]} in the market" for kind in kinds for name in ("anna", "paul", "maria", "john")]
    found = lines_left(spark, [f"{' '.join(words(k, 30))}\n{line}" for k, line in enumerate(lines)])
    assert [len(x) for x in found] == [2, 1, 1, 1] * len(kinds)


@pytest.mark.parametrize("taken", [False, True])
def test_a_line_unlike_all_templates_finds_each_line_like_it(spark, taken):
    # Made-up lines of eight pieces of three words, with equal ends. The middle one of the last three shares
    # four pieces with either other one, which are unlike each other; if the first of them is like a template, three documents hold lines like it, too.
    spell = lambda k: "".join(chr(97 + int(x)) for x in str(k))
    piece = lambda kind, k: " ".join(f"{spell(kind)}q{spell(k)}q{x}" for x in "xyz")
    line = lambda pieces: " ".join(["it was said", *pieces, "so it ended"])
    others = [[piece(kind, k) for k in range(6)] for kind in range(12)]
    middle = [piece(50, k) for k in range(6)]
    before, after = [*middle[:2], *(others[0][2:4] if taken else []), *(piece(60, k) for k in range(2 if taken else 4))], [*(piece(70, k) for k in range(4)), *middle[4:]]
    left = lines_left(spark, [line(x) for x in [*others, before, middle, after]])
    assert left == [*([line(x)] for x in others), [] if taken else [line(before)], [], []]


def test_many_copies_of_a_line_are_compared_once(spark, monkeypatch):
    # Sketches of made-up lines in one leaf: the first two share four pieces, the last none with them.
    sketches, copies, compared = (0x1111111111111111, 0x1111111122222222, 0x3333333333333333), 200, []
    rows = [(k, 0, 5, 3, sketch) for k, sketch in enumerate([*sketches[:2] * copies, sketches[2]])]
    found = spark.createDataFrame(rows, "document long, place int, key long, least int, sketch long")
    monkeypatch.setattr(line_removal, "saved", lambda df, name: compared.append(df.count()) or df)
    assert sorted(x.document for x in line_removal._dropped_by_pieces(found, 10).collect()) == list(range(1, 2 * copies))
    assert compared == [21]


def test_near_copies_that_differ_in_words_of_their_own_are_one_kind(spark, monkeypatch):
    # Made-up lines of eight pieces of three words, with equal ends: twelve unlike ones, then forty
    # near copies, each with a piece of its own in one of two places.
    spell = lambda k: "".join(chr(97 + int(x)) for x in str(k))
    piece = lambda kind, k: " ".join(f"{spell(kind)}q{spell(k)}q{x}" for x in "xyz")
    line = lambda pieces: " ".join(["it was said", *pieces, "so it ended"])
    copies = [[piece(50, k) if k != 2 + copy % 2 else piece(100 + copy, k) for k in range(6)] for copy in range(40)]
    lines, kinds, save = [line(x) for x in [*([piece(kind, k) for k in range(6)] for kind in range(12)), *copies]], [], line_removal.saved

    def saved(df, name):
        if name == "line-kinds":
            kinds.append(df.select("key", "sketch").distinct().count())
        return save(df, name)

    monkeypatch.setattr(line_removal, "saved", saved)
    assert lines_left(spark, lines) == [*([x] for x in lines[:13]), *([] for _ in lines[13:])]
    assert kinds == [12 + 2]


def test_columns_named_like_added_ones_stay(spark):
    docs = table(spark, [(k, "one long line of this text that all of them hold\nown " + "x" * k, *[None] * 5) for k in range(4)])
    for name in ("places", "document", "n_lines", "n_dropped", "row", "a.b"):
        docs = docs.withColumn(name, F.col("doc_id") * 7)
    found = drop_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_", "n_dropped_"]
    for x in found.collect():
        assert {x[name] for name in ("places", "document", "n_lines", "n_dropped", "row", "a.b")} == {x.doc_id * 7}
        assert x.n_dropped_ == (x.doc_id > 0)


def test_lines_with_equal_ends_only_stay(spark):
    plain = [re.sub("[0-9]", "", " ".join(words(k, 30))) for k in range(5)]
    lines = [f"it was said that {x} and so it ended" for x in plain] + [f"{k} {k + 1} {k + 2} {k + 3} {k + 4}" for k in range(5)]
    assert lines_left(spark, lines) == [[x] for x in lines]


def test_line_stage_keeps_rows_without_an_id_or_with_the_same_one(spark):
    texts = [" ".join(words(k, 30 + k)) for k in range(5)]
    rows = [(doc_id, text, "en", "s", None, "x", None) for doc_id, text in zip((None, None, 1, 1, 2), texts)]
    left = drop_lines(spark, table(spark, [*rows, rows[3]]), "").collect()
    assert sorted(x.text for x in left) == sorted([*texts, texts[3]])
    assert {x.doc_id for x in left if x.text in texts[:2]} == {None}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {x.node: x.component for x in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, drop_recurring_lines])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0

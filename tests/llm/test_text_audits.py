"""Filter audits, fill-in-the-middle texts and fingerprints against plain Python."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postlens.llm.characters import CharacterIndex
from postlens.llm.filter_audit import audit_filters, removal_ranks
from postlens.llm.fingerprints import compare_texts, likeness, signature_sets
from postlens.llm.infilling import fill_in_middle, original_text
from tests.llm.corpus import documents, table, words

ODD = ["", None, "<M> a mark", "é", "日本語 text", "𝒳", "ABC ABC ABC", "a\x00b a\x00b", " \n", "$", "x" * 5000 + "é"]


def rows_with_oddities() -> list[tuple]:
    rows = [*documents(), *((100 + k, text, "en", "s", None, "x", None) for k, text in enumerate(ODD))]
    long_text = " ".join(words(3, 150))
    rows += [(200, long_text, "de", "s", 1, "x", None), (201, long_text, None, "s", 1, "x", None), (199, long_text, "", "s", 1, "x", None)]
    return [*rows, (None, long_text, "de", "s", 1, "x", None), (None, None, None, None, None, None, None), (201, long_text, None, "s", 1, "x", None)]


def test_character_index_converts_both_ways():
    text = "aé日𝒳b" * 3 + "plain"
    data = np.frombuffer(text.encode(), np.uint8)
    index, at = CharacterIndex(data), np.arange(len(text) + 1)
    expected = np.array([len(text[:k].encode()) for k in at])
    assert (index.bytes(at) == expected).all() and (index.characters(expected) == at).all()


def test_removal_ranks_are_those_of_the_sorted_orders():
    orders = list(permutations(range(4)))
    for faults in range(16):
        ranks = {(rank, step) for step, start, stop in removal_ranks(faults, 4) for rank in range(start, stop)}
        steps = {(rank, next(k for k, x in enumerate(order) if faults >> x & 1)) for rank, order in enumerate(orders) if faults}
        assert ranks == steps


def expected_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict:
    """The audit by applying every order to every document."""
    judged, found = [], {}
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(x[0] is not None and x[0] < doc_id and (x[1] or "") == text for x in rows)
        fails = {
            "A": len(own) < 100, "B": 100 * len(set(own)) < 80 * len(own), "D": bool(re.search(r"[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": copy,
        }
        judged.append((lang or "", fails, *labels.get(doc_id, (0, 0))))
    for part in {x[0] for x in judged}:
        own = [x for x in judged if x[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[1][name]]
                left = [x for x in left if not x[1][name]]
                failing = [x for x in own if x[1][name]]
                shapley[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(x[1].values()) == 1 for x in failing),
                    sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone), name,
                ]
        for (other, _, _), row in found.items():
            if other == part:
                row[-1] = shapley[row[-1]]
    return found


def test_filter_audit_equals_applying_every_order(spark):
    rows = rows_with_oddities()
    labels = {0: (1, 0), 3: (1, 1), 12: (1, None), 13: (0, 1), 201: (None, 1), 102: (1, 0), 9999: (1, 1)}
    given = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (0, 1, 0)], "doc_id long, quality int, toxic int")
    # Columns that are named like those the audit makes.
    docs = table(spark, rows).withColumns({"part": F.lit("x"), "faults": F.lit(1), "good": F.lit(1), "low": F.lit(0)})
    found = {(x.part, x.filter_order, x.step): list(x[3:]) for x in audit_filters(docs, given).collect()}
    assert found == expected_audit(rows, labels)
    assert audit_filters(table(spark, []), given).count() == 0


def expected_infilling(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_plain_python_and_read_back(spark):
    rows = rows_with_oddities()
    rows += [(300 + k, f"some <tag> {k} é<é" * (k % 5), "en", "s", 1, "x", None) for k in range(200)]
    found = fill_in_middle(table(spark, rows).withColumn("form", F.lit("x")))
    back = found.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    assert sorted((tuple(x) for x in back), key=key) == sorted(
        ((k, *expected_infilling(k, text or ""), text or "") for k, text, *_ in rows), key=key
    )
    assert {x.form for x in back} == {"plain", "psm", "spm"}
    assert fill_in_middle(table(spark, [])).count() == 0


def plain_signatures(text: str, common: set[str]) -> set[tuple]:
    own = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())
    content = [(k, w) for k, w in enumerate(own) if w not in common]
    return {(w, *[x for _, x in after[:2]]) for k, w in enumerate(own) if w in common and len(after := [x for x in content if x[0] > k]) >= 2}


def test_signatures_are_chains_behind_common_words(monkeypatch):
    monkeypatch.setattr("postlens.llm.fingerprints.STAND_IN", 1 << 62)
    monkeypatch.setattr("postlens.llm.fingerprints.FEW", 0)
    common = ["a", "b"]
    texts = [" ".join(np.random.default_rng(k).choice(list("abcdefgh"), 3 * k)) for k in range(40)]
    sets, plain = signature_sets(pa.array(texts), common), [plain_signatures(x, set(common)) for x in texts]
    assert [len(x) for x in sets] == [len(x) for x in plain]
    for k in range(1, 40):
        union = plain[k] | plain[k - 1]
        expected = len(plain[k] & plain[k - 1]) / len(union) if union else 1.0
        assert likeness(sets[k], sets[k - 1]) == expected
        assert likeness(sets[k], sets[k - 1], 0.3) == (expected if expected >= 0.3 else 0.0)


def test_fingerprints_tell_edited_texts_from_others(spark):
    rows = [(k, text, None if text is None else text[: len(text) * 3 // 4] + "zz", "other words the next of all", 1.5) for k, text, *_ in rows_with_oddities()]
    found = compare_texts(spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, near_other double"), "text", ["edited", "other"])
    assert found.columns == ["doc_id", "fingerprint", "edited_fingerprint", "other_fingerprint", "near_edited", "near_other"]
    prints: dict[str, set] = {}
    for row, (_, text, *_) in zip(found.collect(), rows):
        prints.setdefault(text or "", set()).add(row.fingerprint)
        assert 0 <= row.near_other <= 0.2 and 0 <= row.near_edited <= 1
        assert row.near_edited > 0.5 or len((text or "").split()) < 12
    assert all(len(x) == 1 for x in prints.values())
    assert len({*map(frozenset, prints.values())}) > 25
    assert compare_texts(spark.createDataFrame([], "text string"), "text").count() == 0

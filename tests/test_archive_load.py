"""Loading raw archive lines: strict JSON, one row per post, every other line in quarantine."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postlens.plans import archive as jobs
from postlens.sources.json_archive import parse_tweet_lines
from tests.conftest import data_root

#: Made-up lines that a collector could leave; several hold more than one value.
ODD_LINES = [
    '{"id": 1}] x', '{"id": 1}], [{"id": 2}', '{"id": 1} {"id": 2}', '{"id": 1}, {"id": 2}', '1}', '{"id": 1}, "b": {"id": 2}',
    '{"id": 3, "full_text": "a", "id": 4}', ' \t{"id": 5, "full_text": ""} \r\n', '{"id": 5.0, "full_text": "a"}', '{"id": "5", "full_text": "a"}',
    '{"id": 9223372036854775808, "full_text": "a"}', '{"id": -9223372036854775808, "full_text": "a"}', '{"ID": 7, "full_text": "a"}',
    '{"id": 8, "full_text": null}', '{"id": 8, "full_text": 3}', "{'id': 8}", '{"id": 05, "full_text": "a"}', "", " \t\n", "null", "[1]", '"x"', "42", "{}", " ",
]


def fault(line: str) -> tuple[str | None, int | None]:
    def refuse(name: str) -> None:
        raise ValueError(name)

    if not line.strip(" \t\r\n"):
        return "blank", None
    try:
        value = json.loads(line, parse_constant=refuse)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    if type(value.get("id")) is not int or not -(2**63) <= value["id"] < 2**63:
        return "no_id", None
    return (None, value["id"]) if isinstance(value.get("full_text"), str) else ("no_text", None)


def expected_outcomes(rows: list[dict]) -> dict[int, str]:
    outcomes, seen = {}, set()
    for row in sorted(rows, key=lambda x: x["line_id"]):
        status, post_id = fault(row["line"])
        outcomes[row["line_id"]] = status or ("repeated" if post_id in seen else "loaded")
        seen.add(post_id)
    return outcomes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_per_file(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(f"{data_dir}/archive_lines.parquet").to_pylist()
    outcomes = expected_outcomes(rows)
    expected = Counter((row["archive_file"], outcomes[row["line_id"]]) for row in rows)
    found = jobs.archive_load_with_quarantine(spark, data_dir).collect()
    assert {(x.archive_file, x.status): x.lines for x in found} == expected


def test_written_tables_hold_each_line_once(spark, scratch_dir):
    rows = [{"archive_file": "f", "line_id": 100 - k, "line": line} for k, line in enumerate([*ODD_LINES, '{"id": 4, "full_text": "again"}'])]
    lines = spark.createDataFrame([tuple(x.values()) for x in rows], "archive_file string, line_id long, line string")
    jobs.load_archive(lines, f"{scratch_dir}/posts", f"{scratch_dir}/quarantine")
    posts, quarantine = (spark.read.parquet(f"{scratch_dir}/{name}").collect() for name in ("posts", "quarantine"))
    outcomes = expected_outcomes(rows)
    assert {x.line_id: x.status for x in quarantine} == {k: v for k, v in outcomes.items() if v != "loaded"}
    assert {x.line_id: x.line for x in quarantine}.items() <= {x["line_id"]: x["line"] for x in rows}.items()
    assert sorted(x.line_id for x in posts) == sorted(k for k, v in outcomes.items() if v == "loaded")
    assert len({x.id for x in posts}) == len(posts)


def test_only_whole_objects_are_posts(spark):
    lines = spark.createDataFrame(list(enumerate(ODD_LINES)), "line_id long, line string")
    found = {x.line_id for x in parse_tweet_lines(lines).collect()}
    assert found == {k for k, line in enumerate(ODD_LINES) if fault(line)[0] not in ("blank", "malformed", "not_object")}

"""Boards are published when their window is complete, and not before."""

from __future__ import annotations

import datetime as dt

from postlens.streaming import boards as BD
from postlens.streaming import relay as RL

START = dt.datetime(2020, 4, 15, 14, 0, tzinfo=dt.timezone.utc)


def send(spark, folder: str, *lines: tuple) -> None:
    """Made-up relay lines: seconds after the start, and value."""
    rows = [(k, START + dt.timedelta(seconds=at), value) for k, (at, value) in enumerate(lines)]
    spark.createDataFrame(rows, RL.WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_only_complete_windows_are_published(spark, scratch_dir):
    folder, base = f"{scratch_dir}/lines", f"{scratch_dir}/job"

    def published() -> dict:
        BD.start_boards(RL.wire_stream(spark, folder), BD.board_items(), BD.rank_boards, base, BD.publish_boards, live=False)
        rows = spark.table("global_temp.live_hashtags").collect()
        found = {(int((x.window_start.astimezone(dt.timezone.utc) - START).total_seconds()), x["item"]): x["count"] for x in rows}
        assert len(found) == len(rows)
        return found

    send(spark, folder, (1, "#a #b"), (5, "#A"), (25, "#c"), (600, "#d"))
    assert published() == {}
    # A late line still counts; the newest line completes the first two windows.
    send(spark, folder, (3, "#a late"), (45 + 1200, "#e"))
    assert published() == {(0, "#a"): 3, (0, "#b"): 1, (20, "#c"): 1}
    moods = spark.table("global_temp.live_mood").collect()
    assert sorted((x["item"], x["count"]) for x in moods) == [("negative", 0), ("negative", 0), ("positive", 0), ("positive", 0)]
    # Too late for its window; a heartbeat without a value completes the others.
    send(spark, folder, (2, "#a much too late"), (9000, None))
    assert published() == {(0, "#a"): 3, (0, "#b"): 1, (20, "#c"): 1, (600, "#d"): 1, (1240, "#e"): 1}


def test_previews_are_shown_once_when_complete(spark, scratch_dir):
    folder, base = f"{scratch_dir}/lines", f"{scratch_dir}/job"
    shown = []
    for k, lines in enumerate([[(1, "x"), (30, "y")], [(2, "w"), (1221, "z")], [(1241, "v")], [(1262, "u")]]):
        send(spark, folder, *lines)
        RL.start_preview(RL.wire_stream(spark, folder), f"{base}/sink", f"{base}/checkpoint", console=True)
        shown.append([x.value for x in RL.completed_previews(spark, f"{base}/sink", k).orderBy("window_start", "position").collect()])
    assert shown == [[], ["x", "w"], ["y"], []]

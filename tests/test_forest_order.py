"""A forest depends on its rows and seed alone, not on how the rows are partitioned."""

from __future__ import annotations

import random

from postlens.ml.political import FEATURE_COLUMNS, assemble, fit_predict


def test_forest_is_the_same_for_any_partitioning(spark):
    draw = random.Random(4)
    rows = [(k, float(k % 3 == 0), *[draw.random() * (1 + k % 3) for _ in FEATURE_COLUMNS]) for k in range(600)]
    data = assemble(spark.createDataFrame(rows, ["id", "political", *FEATURE_COLUMNS]))
    found = [
        {x.id: (x.prediction, round(x.probability, 9)) for x in fit_predict("forest", data.repartition(n), data).collect()}
        for n in (3, 7)
    ]
    assert found[0] == found[1]

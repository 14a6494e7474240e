"""The profile of a growing set of CSV files, made up for the test."""

import random

import numpy as np
import pytest

from cardwise.plans.growing_profile import GrowingProfile

LINES = "file_name string, line_no long, line string"


def files(spark):
    draw = random.Random(8)
    out = []
    for name, n in [("b.csv", 700), ("a.csv", 40), ("d.csv", 0), ("c.csv", 1500)]:
        out.append((name, 1, "id,V1,Amount,Class"))
        for i in range(n):
            amount = draw.choice(["", "inf", "nan", *[f"{draw.lognormvariate(3, 2) + 1e6:.2f}"] * 9])
            out.append((name, i + 2, f"{i},{draw.choice(['1.5', ''])},{amount},{draw.choice(['0', '0', '1', '2', ''])}"))
    return spark.createDataFrame(out, LINES)


def test_no_amount_at_all(spark, tmp_path):
    profile = GrowingProfile(spark, str(tmp_path / "state"))
    profile.add(spark.createDataFrame([("x.csv", 1, "id,Class")], LINES))
    r = profile.history().first()
    assert (r["file_rows"], r["rows"], r["other"], r["amount_mean"], r["amount_std"], r["amount_median"]) == (0, 0, 0, None, None, None)

"""The command line runs reports, the refresh and a feed ingest."""

import json
import os

from engagelake.cli import main, reports


def test_report_to_csv(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert main(["report", "tier_sizes", "--data-dir", f"{data_root}/sf0.001", "--out", out,
                 "--format", "csv"], spark=spark) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["prediction", "label", "visitors", "accesses"] and back.count() == 3


def test_refresh_prints_counts(spark, data_root, scratch, capsys):
    main(["refresh", "--data-dir", f"{data_root}/sf0.001", "--base", scratch, "--run-date", "2026-10-01"], spark=spark)
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(counts) == {"students", "courses", "universities", "subjects", "subscriptions", "events",
                           "user_categories"}

"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from regionstats.__main__ import jobs, main
from regionstats.sources.csv import read_csv


def test_runner_lists_and_writes(spark, data_root):
    assert {"regional_rates", "banded_regions", "ring_vertices"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="cli-") + "/rates"
    main(["regional_rates", f"{data_root}/sf0.001", out, "--format", "csv"])
    back = read_csv(spark, out, "state string, total_crimes bigint, "
                                "crimes_per_10k_population double")
    assert back.count() > 0

import os
import subprocess
import sys

import pytest

from lakekit.__main__ import resolve_job
from lakekit.plans import sales


def test_resolve_job():
    assert resolve_job("sales.segment_type_totals") is sales.segment_type_totals
    with pytest.raises(SystemExit):
        resolve_job("sales.no_such_job")
    with pytest.raises(SystemExit):
        resolve_job("segment_type_totals")


def test_cli_writes_result(tmp_path, tiny_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = str(tmp_path / "out")
    env = {**os.environ, "PYTHONPATH": root}
    cmd = [sys.executable, "-m", "lakekit", "fares.fare_ranked_totals", tiny_dir, "--out", out, "--format", "csv", "--master", "local[2]"]
    subprocess.run(cmd, check=True, env=env, timeout=300, capture_output=True)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files
    with open(os.path.join(out, files[0])) as fh:
        assert fh.readline().strip() == "vendor_id,total,trips"

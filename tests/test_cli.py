"""The command line drives the same jobs."""

import os
import subprocess
import sys
from batchwright.sources.tables import  read_table


def test_preview_command(data_root):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "batchwright", "preview", "--tables",
         os.path.join(data_root, "sf0.001")],
        cwd=root, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    for market in ("Japan", "Peru", "Philippines", "UAE"):
        assert market in out.stdout

"""The command line in its own process: an orchestrated run, then its status."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _cli(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    done = subprocess.run(
        [sys.executable, "-m", "wellcast.cli", *args],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600, check=True,
    )
    return done.stdout


def test_full_run_then_status(small_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    # A fresh warehouse has no feature history, so training stops the run.
    lines = _cli("full-run", "--source", small_dir, "--out", out, "--day", "2024-06-15").splitlines()
    stages = [line.split()[1:3] for line in lines if line[:1].isdigit()]
    assert stages == [["daily_summary", "success"], ["train", "failed"],
                      ["promote", "skipped"], ["forecast", "skipped"]]
    assert "failed" in _cli("status", "--out", out)

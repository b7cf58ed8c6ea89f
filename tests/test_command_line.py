"""The command-line entry runs a job in its own process and writes its files; a bad job writes nothing."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": str(REPO) + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "tipscope", *args], cwd=REPO, env=env, capture_output=True,
                          text=True, timeout=600)


def test_job_one_writes_both_files(tiny_dir, tmp_path):
    done = _run("local", "1", str(tiny_dir), str(tmp_path / "out"))
    assert done.returncode == 0, done.stderr[-2000:]
    written = sorted(p.name for p in (tmp_path / "out" / "local").iterdir())
    assert written == ["top_zones_trip_weighted.csv", "top_zones_trip_weighted.json"]
    assert "265" in done.stdout


def test_bad_job_number_writes_nothing(tiny_dir, tmp_path):
    done = _run("local", "7", str(tiny_dir), str(tmp_path / "out"))
    assert done.returncode == 1
    assert not (tmp_path / "out").exists()
    assert _run("local").returncode == 2

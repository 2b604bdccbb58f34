"""Test that the README lists every registered streaming job."""

import re
from pathlib import Path

from tallyworks.registry import STREAM_JOBS

ROOT = Path(__file__).parent.parent


def test_every_streaming_job_is_documented():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in STREAM_JOBS if f"`{name}`" not in readme] == []

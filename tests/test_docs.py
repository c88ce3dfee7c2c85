"""Tests that the documentation lists every job and the README examples run."""

import re
import runpy
from pathlib import Path

from millrace.cli import JOBS

ROOT = Path(__file__).parents[1]


def test_every_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs/jobs.md").read_text(), re.MULTILINE
    )
    assert set(JOBS) <= set(documented)


def test_readme_examples_run(spark, sample_tables, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    code = "\n".join(examples).replace("/data/shop", sample_tables)
    (tmp_path / "examples.py").write_text(code.replace("/data/out", str(tmp_path)))
    namespace = runpy.run_path(str(tmp_path / "examples.py"), {"spark": spark})
    assert (
        namespace["valid"].count() + namespace["invalid"].count()
        == namespace["customers"].count()
    )

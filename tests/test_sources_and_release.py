"""Text readers on hand-written files, and release runs (including a run stopped part-way)."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest

from statusfold import jobs
from statusfold.sources.tables import SCHEMAS


def _write(path: str, content: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(content)
    return path


def _taxa_line(values: dict) -> str:
    # Columns in reverse order, every field padded with one space, NULL as the token null.
    names = [f.name for f in reversed(SCHEMAS["taxa"].fields)]
    return "\t".join(f" {values.get(n, 'null')} " for n in names)


class StopRun(Exception):
    """Stands for a crash in the middle of a run."""


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _csv_records(spark, path):
    return spark.read.option("sep", ";").option("quote", '"').option("escape", '"').option(
        "multiLine", True).csv(path).count()


def test_csv_export_numbers_lines_in_source_order(spark, small):
    lines = jobs.european_csv_export(spark, small).orderBy("line_no").collect()
    assert lines[0]["line"].startswith('"ord";"season"')
    ords = [int(r["line"].split(";")[0]) for r in lines[1:]]
    assert ords == sorted(ords) and [r["line_no"] for r in lines] == list(range(len(lines)))

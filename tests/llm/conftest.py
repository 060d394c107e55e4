"""A session whose Python workers find the package, and small tables with odd rows."""

from __future__ import annotations

import os
import pathlib

import pytest

ROOT = str(pathlib.Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# invented prose for the tests
BASE = ("the quick brown fox jumps over the lazy dog while the small grey cat watches from a warm red chair and "
        "the old farmer counts his seven white sheep near the river before the evening rain comes over the hills again")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string"


@pytest.fixture()
def docs(spark):
    """Repeated rows, ties, null, empty and long texts, and a column whose name clashes with a result's."""
    rows = [(1, BASE), (2, BASE), (3, BASE.replace("seven", "eight")), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
            (8, "ONE two"), (9, "x" * 5_000), (10, (BASE + "\n") * 60), (11, "Ünï çödé 漢字 \U0001f600 text"), (12, "word " * 3_000)]
    return spark.createDataFrame([(i, t, None, "s", "clash") for i, t in rows], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

"""Structural rules of the package: self-contained imports and writes that never remove data."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
SOURCES = sorted((ROOT / "larkspur").rglob("*.py")) + sorted((ROOT / "tests").glob("*.py"))


def test_library_and_tests_are_self_contained():
    pattern = re.compile(r"^\s*(import|from)\s+(_checks|__spark_entry__)\b", re.M)
    offenders = [str(p) for p in SOURCES if pattern.search(p.read_text())]
    assert not offenders


def test_library_writes_never_overwrite_or_delete():
    pattern = re.compile(r"mode\(\s*[\"']overwrite[\"']\s*\)|rmtree|os\.remove|\.delete\(")
    offenders = [str(p) for p in sorted((ROOT / "larkspur").rglob("*.py")) if pattern.search(p.read_text())]
    assert not offenders

"""Licences found in made-up files, by their own notices and by the folders they lie in."""

import pytest

from larkspur.llm.licenses import NOTICES, find_licenses


@pytest.mark.parametrize("broken", [False, True])
def test_every_notice_is_recognised(spark, broken):
    """Also when it runs over several commented lines."""
    texts = [(name, f"# Some prose.\n# {t.replace(' ', chr(10) + ' * ', 3) if broken else t}.\nMore prose\n")
             for name, notices in NOTICES.items() for t in notices]
    got = find_licenses(spark.createDataFrame(texts, "path string, text string"), ["path"]).collect()
    assert len(got) == len(texts)
    assert all(r.license == r.row.path and r.score > 0.8 and r.license_file is None for r in got)


def test_nearest_license_file_wins(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", mit), ("a/x.py", "x = 1"), ("a/b/c/y.py", "y"), ("a/d/COPYING", gpl), ("a/d/z.py", None), ("a/d/e/z.py", ""),
             ("a/d/own.py", "# " + mit), ("other/x.py", "He has a driving license."), (None, "no path"), (None, gpl), ("", "x"),
             ("a/x.py", "x = 1"), ("a/f/LICENSE", "all mine"), ("a/f/q.py", "q"), ("top.py", "word " * 50_000)]
    df = spark.createDataFrame([(i, p, t, "v", 0.5) for i, (p, t) in enumerate(files)],
                               "at int, path string, text string, license string, score double")
    got = {r.row.at: (r.license, r.license_file) for r in find_licenses(df, ["at", "license"]).collect()}
    assert got == {
        0: ("MIT", None), 1: ("MIT", "a/LICENSE"), 2: ("MIT", "a/LICENSE"), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/d/COPYING"),
        5: ("GPL-3.0", "a/d/COPYING"), 6: ("MIT", None), 7: (None, None), 8: (None, None), 9: ("GPL-3.0", None), 10: (None, None),
        11: ("MIT", "a/LICENSE"), 12: ("MIT", "a/LICENSE"), 13: ("MIT", "a/LICENSE"), 14: (None, None)}
    assert find_licenses(df.where("false"), ["at"]).count() == 0


def test_notices_within_long_lines(spark):
    """Every notice is found in a line without sentence ends, at its start, in its midst and after thousands of words."""
    texts = [(name, f"{'var a=b ' * n}{t} {'return c ' * 60}") for name, notices in NOTICES.items() for t in notices for n in (0, 40, 3000)]
    texts.append((None, "var a=b " * 300 + "he has a driving license " + "return c " * 300))
    got = find_licenses(spark.createDataFrame(texts, "name string, text string").selectExpr("name", "text", "'' AS path"), ["name"]).collect()
    assert len(got) == len(texts) and all(r.license == r.row.name for r in got)


def test_own_notices_need_no_usual_cue(spark):
    notices = {"Zlib": ["This software is provided as-is, without any express or implied warranty"], "Own": ["Frei für alle"]}
    texts = [("Zlib", "/* This software is provided\n * as-is, without any express or implied warranty. */"), ("Own", "x = 1\n# FREI FÜR ALLE\n"),
             ("Zlib", "a b " * 200 + notices["Zlib"][0] + " c d" * 200), (None, "nothing here")]
    files = spark.createDataFrame(texts, "name string, text string").selectExpr("name", "text", "'' AS path")
    got = find_licenses(files, ["name"], notices=notices).collect()
    assert len(got) == 4 and all(r.license == r.row.name for r in got)

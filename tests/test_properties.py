"""Property tests: path expressions and number parsing agree with plain Python on generated text."""

from __future__ import annotations

import fnmatch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pomona.functions import paths as P
from pomona.sources.reports import parse_run_reports

SEGMENT = st.text(alphabet=st.sampled_from(list("ab_ .JPGjpgç/é0") + ["́"]), max_size=12)


def python_labels(path: str):
    parts = path.split("/")
    return (
        parts[4] if len(parts) >= 5 else None,
        parts[-2] if len(parts) >= 2 else None,
        parts[4] if len(parts) == 6 else None,
        parts[-1].endswith(".jpg"),
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SEGMENT, min_size=1, max_size=40))
def test_path_expressions_match_python(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [tuple(r)[1:] for r in df.select(
        "path", P.label_from_path("path"), P.parent_dir("path"), P.class_of("path"),
        P.name_matches("path", "*.jpg")).collect()]
    assert got == [python_labels(p) for p in paths]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=20))
def test_elapsed_reads_back_exactly(spark, values):
    texts = [(f"r/report_1_1_20260101_00000{i % 10}.csv", f";nb_images;nb_slaves;elapsed\n0;1;1;{v!r}\n")
             for i, v in enumerate(values)]
    got = [r.elapsed for r in parse_run_reports(spark.createDataFrame(texts, "path string, content string")).collect()]
    assert sorted(got) == sorted(values)


@given(st.text(alphabet=st.sampled_from(list("ab.*?_")), max_size=8), st.text(alphabet=st.sampled_from(list("ab._")), max_size=8))
def test_glob_translation_matches_fnmatch(pattern, name):
    import re

    assert bool(re.match(P.glob_to_regex(pattern), name)) == fnmatch.fnmatchcase(name, pattern)

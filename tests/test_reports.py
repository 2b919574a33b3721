"""Run reports: parsing by header name, odd files, and the scaling tables built on them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pomona.sources import reports as rsrc
from tests.helpers import write_file

UTC = dt.timezone.utc


@pytest.fixture()
def report_root(scratch):
    r = scratch + "/report"
    write_file(r, "report_16_1_20260105_110000.csv", ";nb_images;nb_slaves;elapsed\n0;16;1;20.0\n")
    write_file(r, "report_16_1_20260106_110000.csv", ";nb_images;nb_slaves;elapsed\r\n0;16;1;22.0\r\n")
    write_file(r, "report_16_2_20260107_110000.csv", ";nb_images;nb_slaves;elapsed\n0;16;2;15,5\n")
    write_file(r, "report_32_1_20260108_110000.csv", ";nb_images;nb_slaves;elapsed;nb_cores\n0;32;1;40.0;8\n")
    write_file(r, "report_32_1_20260108_110000 (1).csv", ";nb_images;nb_slaves;elapsed;nb_cores\n0;32;1;40.0;8\n")
    write_file(r, "report_32_2_20260109_110000.csv", ";nb_images;nb_slaves;elapsed\n")
    write_file(r, "report_16_2_20260110_110000.csv", ";nb_slaves;nb_images;elapsed\n0;2;16;10.0\n")
    write_file(r, "report_16_1_20260111_110000.csv", ";nb_images;nb_slaves;elapsed\n0;16;1;\n")
    write_file(r, "notes_1.txt", "cluster terminated\n")
    write_file(r, "report_64_1_20260112_110000.csv", "")
    return r


def test_reports_parse_by_header_name(spark, report_root):
    got = {(r.path.rsplit("/", 1)[-1]): r for r in rsrc.read_run_reports(spark, report_root).collect()}
    assert set(got) == {
        "report_16_1_20260105_110000.csv", "report_16_1_20260106_110000.csv", "report_16_2_20260107_110000.csv",
        "report_32_1_20260108_110000.csv", "report_32_1_20260108_110000 (1).csv", "report_16_2_20260110_110000.csv",
        "report_16_1_20260111_110000.csv",
    }
    assert got["report_16_1_20260106_110000.csv"].elapsed == 22.0
    assert got["report_16_2_20260107_110000.csv"].elapsed is None
    assert got["report_32_1_20260108_110000.csv"].nb_cores == 8
    assert got["report_16_1_20260105_110000.csv"].nb_cores is None
    swapped = got["report_16_2_20260110_110000.csv"]
    assert (swapped.nb_images, swapped.nb_slaves, swapped.elapsed) == (16, 2, 10.0)
    assert got["report_16_1_20260111_110000.csv"].elapsed is None
    assert got["report_16_1_20260105_110000.csv"].run_ts == dt.datetime(2026, 1, 5, 11, 0, 0)
    assert got["report_16_1_20260105_110000.csv"].idx == 0


def test_report_problems_lists_empty_and_bad(spark, report_root):
    probs = {(r.path.rsplit("/", 1)[-1], r.problem) for r in rsrc.report_problems(spark, report_root).collect()}
    assert ("report_32_2_20260109_110000.csv", "no_data_row") in probs
    assert ("report_64_1_20260112_110000.csv", "no_data_row") in probs
    assert ("report_16_2_20260107_110000.csv", "unparsable_field") in probs

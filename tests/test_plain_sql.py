"""Tests for the reference SQL queries used to check report results against another engine."""

import re
from importlib.resources import files

import pytest
from tracemill.catalog import REPORTS

PACKAGES = {
    name: query.__module__.rpartition(".")[0] for name, query in REPORTS.items()
}
REPORTS_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (files(package) / f"{name}.sql").is_file()
]


def test_every_sql_file_has_a_matching_report():
    package_filenames = (
        file.name
        for package in set(PACKAGES.values())
        for file in files(package).iterdir()
    )
    assert {
        name.removesuffix(".sql") for name in package_filenames if name.endswith(".sql")
    } == set(REPORTS_WITH_SQL)

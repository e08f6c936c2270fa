"""Page reports do no work twice, and none that their rows don't need."""

import pytest

from stopweave.functions.numbers import key_value, number_value
from stopweave.functions.text import html_text, ustrip
from stopweave.operators.pages import lenient_pages, page_records
from stopweave.plans import pages, publish, ridership
from stopweave.sources.tables import pages as read_pages
from test_ridership import write_pages


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_headways_read_each_value_once(spark, tmp_path):
    plan = _plan(ridership.headway_job(spark, write_pages(spark, tmp_path)))
    assert not [line for line in plan if "Filter" in line and "RLIKE" in line]


def test_table_list_builds_no_records(spark, tmp_path):
    plan = _plan(pages.html_tables(spark, write_pages(spark, tmp_path)))
    assert not [line for line in plan if "map_from_arrays" in line]


def test_published_pages_are_searched_for_irregular_markup_once(spark, tmp_path):
    tables = write_pages(spark, tmp_path)
    records = page_records(lenient_pages(read_pages(spark, tables)), screened=True)
    for published in (records, publish.publish_report(spark, tables)):
        assert len([line for line in _plan(published) if "ArrowEvalPython" in line]) == 1


@pytest.mark.parametrize(
    ("raw", "text", "number", "key"),
    [
        ("12", "12", 12.0, 12),
        ("012", "012", 12.0, 12),
        ("\xa07 ", "7", 7.0, 7),
        ("7\n", "7", 7.0, 7),
        ("é", "é", None, None),
        ("\x7f1", "\x7f1", None, None),
        ("", "", None, None),
        (None, None, None, None),
        ("9223372036854775808", "9223372036854775808", 2.0**63, None),
    ],
)
def test_plain_and_padded_values(spark, raw, text, number, key):
    values = spark.createDataFrame([(raw,)], "raw string")
    assert tuple(values.select(ustrip(values.raw), html_text(values.raw), number_value(values.raw), key_value(values.raw)).first()) == (text, text, number, key)

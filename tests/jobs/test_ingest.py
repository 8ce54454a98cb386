"""Tests for data loading and sampling."""

import csv
from datetime import datetime

import numpy as np
import pytest
from mercastat.jobs.ingest.inspection import order_line_sample
from mercastat.sources.tables import read_table
from tests.jobs.runs import parametrize_jobs
from tests.support import assert_same_rows, to_sorted_pandas

# Synthetic CSV lines, most of them intentionally malformed.
GOOD_LINES = {
    "a,b, Shipped ,2017-10-15 00:30:00,,": (
        "a",
        "b",
        " Shipped ",
        datetime(2017, 10, 15, 0, 30),
        None,
        None,
    ),
    '"a,1","say ""hi""","","2016-02-29 00:00:00",,': (
        "a,1",
        'say "hi"',
        None,
        datetime(2016, 2, 29),
        None,
        None,
    ),
    "a,,,,,2016-02-29 23:59:59": (
        "a",
        None,
        None,
        None,
        None,
        datetime(2016, 2, 29, 23, 59, 59),
    ),
    "a,b,c,2017-02-29 10:00:00,2017-01-01 24:00:00,2017-01-01": (
        "a",
        "b",
        "c",
        None,
        None,
        None,
    ),
    "a,b,c,0000-01-01 00:00:00, 2017-01-01 10:00:00,2017-01-01T10:00:00": (
        "a",
        "b",
        "c",
        None,
        None,
        None,
    ),
    'order_id2,"x\ny",\\,2017-1-1 1:00:00,,2017-01-01 10:00:00\n': (
        "order_id2",
        "x\ny",
        "\\",
        None,
        None,
        None,
    ),
    '"""",,,,,': ('"', None, None, None, None, None),
    'a,"' + 'x"",' * 5000 + '",,,,': ("a", 'x",' * 5000, None, None, None, None),
}
BROKEN_QUOTES = ['a,"b,c,,,', 'a,b"x,c,,,', 'a,"b"x,c,,,']
MALFORMED_LINES = [
    "a,b,c,,",
    "a,b,c,,,,",
    ",b,c,,,",
    '"",b,c,,,',
    "a;b;c;;;",
    " ",
    *BROKEN_QUOTES,
]
SKIPPED_LINES = [
    None,
    "",
    "order_id,customer_id,order_status,a,b,c",
    '"order_id",x',
    "order_id",
]


@parametrize_jobs(order_line_sample)
def test_line_sample_is_fixed_size_deterministic_and_representative(
    spark, run, data, tmp_path
):
    sampled = run.rows()
    lines = data.sql("FROM order_items").dropna(subset=["price", "freight_value"])
    assert len(sampled.drop_duplicates().merge(lines)) == 3000
    for column in ("price", "freight_value"):
        ecdfs = [
            np.searchsorted(np.sort(rows[column]), lines[column], "right") / len(rows)
            for rows in (sampled, lines)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.05
    reordered = data.derive(
        tmp_path, {"order_items": "FROM order_items ORDER BY price DESC"}
    )
    assert_same_rows(to_sorted_pandas(order_line_sample(spark, reordered.dir)), sampled)

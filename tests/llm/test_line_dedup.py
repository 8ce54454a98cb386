"""Test line deduplication against explicit expected values and a pure-Python reference."""

import random
from collections import Counter, defaultdict

from mercastat.llm.line_dedup import drop_common_lines, compute_keep_bitmaps
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    lower_ascii,
    edge_case_rows,
    with_conflicting_columns,
)

NOTICE = "twenty characters ok"


def assert_common_lines_dropped(rows, result):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            doc_ids_by_line[key].add(doc_id)
    max_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        lines = (row.text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_doc_ids.get(normalize_line(line), row.doc_id) == row.doc_id
        ]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )


def test_line_length_and_document_frequency_thresholds(spark):
    short = "😀" * 19
    accented = "É" * 20
    rare = "a line that only two documents hold"
    rows = [
        (1, f" {NOTICE.upper()}\r\n{short}\n{accented}\n{rare}\n{rare}"),
        (2, f"{short}\n{accented.lower()}\n\t{NOTICE}\n{rare}\n"),
        (3, f"{NOTICE}\n{short}\n{accented}\n{NOTICE}"),
        (0, NOTICE),
        (4, None),
    ]
    actual = {
        row.doc_id: row[2:]
        for row in drop_common_lines(create_documents_df(spark, rows)).collect()
    }
    assert actual == {
        0: (1, 1, ""),
        1: (5, 1, f"{short}\n{accented}\n{rare}\n{rare}"),
        2: (5, 1, f"{short}\n{accented.lower()}\n{rare}\n"),
        3: (4, 0, rows[2][1]),
        4: (1, 0, ""),
    }


def test_handles_skewed_line_frequencies_and_edge_case_rows(spark):
    rng = random.Random(0)
    line_pool = [f"line number {i} of a made-up page" for i in range(4000)] + [
        NOTICE
    ] * 2000
    rows = edge_case_rows() + [
        (2 * 10**6 + n, "\n".join(rng.choices(line_pool, k=rng.randrange(150))))
        for n in range(100)
    ]
    rows += [(None, NOTICE), (-99, "\n".join(line_pool)), rows[-1]]
    result = drop_common_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_common_lines_dropped(rows, result)
    assert_columns_preserved(result, set())


def test_bitmaps_are_sparse_and_use_range_partitioning(spark):
    rows = [(1, "\n" * 191 + NOTICE), (2, f"{NOTICE}\nrest"), (3, NOTICE)]
    bitmaps_df = compute_keep_bitmaps(create_documents_df(spark, rows))
    assert {row.id: row.keep for row in bitmaps_df.collect()} == {
        1: {2: (1 << 63) - 1},
        2: {0: -2},
    }
    assert (
        "rangepartitioning"
        in bitmaps_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert drop_common_lines(create_documents_df(spark, [])).collect() == []

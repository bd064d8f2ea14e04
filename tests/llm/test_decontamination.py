"""Test that decontamination detects verbatim and reparameterised benchmark items without flagging near misses."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    random_words,
)
from tests.support import row_multiset
from tidemill.llm import queries
from tidemill.llm.decontamination import (
    MAX_BROADCAST_HASHES,
    contamination_report,
    drop_contaminated,
    find_contamination,
)

# All questions are synthetic test data.
TRIP_TEMPLATE = "{} drives {} {} to the market, where {} is waiting. If {} then drives another {} {}, how far has she come?"
BENCHMARK_ITEMS = [
    (1, TRIP_TEMPLATE.format("Anna", 12, "km", "Bert", "Anna", 12, "km")),
    (2, "which river flows through the capital"),
    (7, "which river flows through the capital"),
    (3, "Sum: 3, 14, 15, 92, 65, 35, 89, 79, 32, 38, 46, 26, 43, 38"),
    (4, "too few tokens"),
    (5, None),
    (None, "an item that has lost its id is still looked for"),
]
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], [1], False),
    "other values": (
        TRIP_TEMPLATE.format("Zoë", "3.5", "miles", "Omar", "Zoë", "3.5", "miles"),
        [1],
        True,
    ),
    "number words": (
        TRIP_TEMPLATE.format("Anna", "nine", "km", "Bert", "Anna", "nine", "km"),
        [1],
        True,
    ),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), [1], False),
    "lower case and other punctuation": (
        BENCHMARK_ITEMS[0][1].lower().replace(" ", " -\n"),
        [1],
        False,
    ),
    "a long part": (BENCHMARK_ITEMS[0][1].split(" another")[0], [1], False),
    "a short item": ("which river flows through the capital?", [2], False),
    "the same numbers": (BENCHMARK_ITEMS[3][1], [3], False),
    "no id": (BENCHMARK_ITEMS[6][1], [], False),
    "a short part": (BENCHMARK_ITEMS[0][1].split(" is ")[0], None, False),
    "one number made two": (
        TRIP_TEMPLATE.format("Zoë", 5, "km", "Omar", "Zoë", 6, "km"),
        None,
        False,
    ),
    "two names made one": (
        TRIP_TEMPLATE.format("Omar", 5, "km", "Omar", "Omar", 5, "km"),
        None,
        False,
    ),
    "numbers for names": (
        TRIP_TEMPLATE.format(7, 12, "km", 8, 7, 12, "km"),
        None,
        False,
    ),
    "any other numbers": (
        "Total: " + ", ".join(map(str, range(100, 400))),
        None,
        False,
    ),
    "too short to tell": ("too few tokens", None, False),
}
ROWS = [
    (n, " ".join([*random_words(n, 250), text, *random_words(-n - 1, 20)]))
    for n, (text, _, _) in enumerate(CASES.values())
]


@pytest.fixture
def benchmark(frame):
    return frame("item_id bigint, text string", *BENCHMARK_ITEMS)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_broadcast_hashes", [MAX_BROADCAST_HASHES, 0])
def test_detects_contamination_by_template_and_slots(
    frame, benchmark, max_broadcast_hashes
):
    docs = documents(frame, [*ROWS, *EDGE_CASE_ROWS])
    matches_df = find_contamination(
        docs, benchmark, max_broadcast_hashes=max_broadcast_hashes
    )
    report = contamination_report(docs, matches_df).collect()
    assert len(report) == len(ROWS) + len(EDGE_CASE_ROWS)
    actual = {
        list(CASES)[row.doc_id]: (row.item_ids, row.reparameterised)
        for row in report
        if row.contaminated
    }
    assert actual == {
        name: case[1:] for name, case in CASES.items() if case[1] is not None
    }


def test_drops_only_contaminated_rows(frame, benchmark):
    contaminated = [
        (9007, BENCHMARK_ITEMS[0][1]),
        (None, BENCHMARK_ITEMS[0][1] * 50),
        *[(1, BENCHMARK_ITEMS[1][1])] * 3,
    ]
    assert row_multiset(
        collect_ids_and_texts(
            drop_contaminated(
                documents(frame, [*contaminated, *EDGE_CASE_ROWS]), benchmark
            )
        )
    ) == row_multiset(EDGE_CASE_ROWS)


def test_empty_benchmark_drops_no_rows(frame, benchmark):
    assert drop_contaminated(documents(frame, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_query_finds_all_verbatim_items_with_few_extra_matches(spark, typical):
    report = queries.benchmark_contamination(spark, typical.folder).collect()
    matches = {(row.doc_id, item_id) for row in report for item_id in row.item_ids}
    verbatim = set(
        typical.rows(
            "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
        )
    )
    assert verbatim and verbatim <= matches
    assert len({doc_id for doc_id, _ in matches}) <= 1.25 * len(verbatim)

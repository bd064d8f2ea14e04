"""Small test corpora and naive reference implementations for computing expected operator output."""

import random
import re
from itertools import combinations

# Synthetic rows that simulate worst-case web crawl data.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "\nÜBER  Größe nbsp  em\x1cfs 😀 漢字 \x00nul it's  <|endoftext|> end \n\n"),
    (9006, "a repeated row with the same id and the very same text"),
    (9006, "a repeated row with the same id and the very same text"),
    (9007, "one id with a first text of its own"),
    (9007, "but also something wholly different in a second row"),
    (None, "this row has no id at all"),
    (None, None),
    (-1, "x" * 20_000),
    (9008, " ".join(f"long{i * 7919 % 30_011}" for i in range(40_000))),
]

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "document",
    "text_hash",
    "row",
    "flips",
    "words",
    "n_dropped",
    "key",
    "piece",
    "score",
    "a.b c",
]


def documents(frame, rows, n_partitions=3):
    """Build a documents DataFrame in which each clashing column holds its own name as a sentinel value."""
    schema = "doc_id bigint, text string, " + ", ".join(
        f"`{name}` string" for name in CLASHING_COLUMNS
    )
    return frame(schema, *((*row, *CLASHING_COLUMNS) for row in rows)).repartition(
        n_partitions
    )


def collect_ids_and_texts(df):
    """Collect ``(doc_id, text)`` pairs, asserting that all other columns are unchanged."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert all(list(row[2:]) == CLASHING_COLUMNS for row in rows)
    return [tuple(row[:2]) for row in rows]


def random_words(seed, count):
    """Generate random words, so that texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdklmnrstaeiou", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def replace_words(words, positions, prefix):
    return [
        f"{prefix}at{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text):
    return split_words((text or "").encode().lower().decode())


def shingles(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left, right, percent=80):
    intersection_size = len(left & right)
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )


def brute_force_components(sets, percent=80):
    """Compare all pairs of sets and label each set with the lowest index in its connected component."""
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and meets_jaccard_threshold(sets[a], sets[b], percent)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

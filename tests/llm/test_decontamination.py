"""Test decontamination against brute-force n-gram matching. Questions and answers are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    ascii_lower,
    executed_plan,
    random_text,
    table,
    words_of,
)
from tickloom.llm.decontamination import (
    WINDOWS_PER_PASSAGE,
    drop_contaminated,
    find_contamination,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force(text, items, window_size):
    word_matches = list(re.finditer(WORD_PATTERN, ascii_lower(text)))
    words = [match[0] for match in word_matches]
    hit_indices = set()
    item_ids = set()
    for item_id, item in items:
        item = words_of(item, WORD_PATTERN)
        width = min(window_size, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_indices.update(range(i, i + width))
                item_ids.add(item_id)
    starts = [
        word_matches[i].start() for i in sorted(hit_indices) if i - 1 not in hit_indices
    ]
    ends = [
        word_matches[i].end() for i in sorted(hit_indices) if i + 1 not in hit_indices
    ]
    spans = list(zip(starts, ends))
    contaminated = bool(hit_indices) and 20 * len(hit_indices) >= len(words)
    return (
        len(words),
        len(hit_indices),
        spans,
        sorted(map(str, item_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("pattern_bytes", [10**6, 700])
def test_matches_brute_force_on_random_texts(spark, pattern_bytes):
    rng = random.Random(6)

    def make_text(num_words):
        words = rng.choices(["a", "B", "é", "ab", "😀", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)[:-1]

    items = [(item_id, make_text(rng.randint(2, 12))) for item_id in range(25)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "b b b"),
        (101, None),
        (102, "..."),
        (103, "x"),
    ]
    texts = (
        [make_text(rng.randint(0, 90)) for _ in range(150)]
        + [item for _, item in items]
        + EDGE_CASE_TEXTS
    )
    result_df = find_contamination(
        make_documents(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        window=4,
        pattern_bytes=pattern_bytes,
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and not re.search(
        r"\bExchange", executed_plan(result_df)
    )
    for row in rows:
        assert tuple(row)[2:] == brute_force(row.text, items, 4), row.text


def test_spans_locate_questions_and_answers_in_original_text(spark):
    benchmark = table(
        spark,
        [("q1", "Which café is oldest?", "the green one")],
        "id string, q string, a string",
    )
    text = "😀 WHICH   café—no: which café, is... OLDEST?! Not 'The Green One', nor the green ones."
    result_df = find_contamination(
        make_documents(spark, [text]), benchmark, item_id="id", item_texts="qa"
    )
    row = result_df.first()
    assert [text[start:end] for start, end in row.spans] == [
        "which café, is... OLDEST",
        "The Green One",
    ]
    assert row.item_ids == ["q1"]


def test_flags_contamination_by_matched_word_ratio(spark):
    item = " ".join(f"w{i}" for i in range(14))
    window = item.rsplit(" ", 1)[0]
    partial_window = item.rsplit(" ", 2)[0]
    long_text = random_text(random.Random(7), 500_000)
    texts = [
        window + " z" * 247,
        window + " z" * 248,
        partial_window,
        f"{long_text} {item}",
    ]
    rows = collect_by_id(
        find_contamination(
            make_documents(spark, texts), table(spark, [(1, item)], ITEMS_SCHEMA)
        )
    )
    assert [(rows[n].n_hit, rows[n].contaminated) for n in range(4)] == [
        (13, True),
        (13, False),
        (0, False),
        (14, False),
    ]


def test_splitting_long_item_preserves_all_windows(spark):
    words = [f"w{i}" for i in range(2 * WINDOWS_PER_PASSAGE + 13)]
    texts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    benchmark = table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    result_df = find_contamination(make_documents(spark, texts), benchmark)
    assert result_df.select("n_hit", "item_ids").distinct().collect() == [(13, ["1"])]


def test_large_benchmark_is_matched_in_single_scan(spark):
    rng = random.Random(8)
    items = [(item_id, random_text(rng, 100)) for item_id in range(5000)]
    texts = [f"{random_text(rng, 50)} {items[4321][1]}", random_text(rng, 150)]
    result_df = find_contamination(
        make_documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    )
    rows = collect_by_id(result_df)
    assert [(rows[n].n_hit, rows[n].item_ids) for n in range(2)] == [
        (100, ["4321"]),
        (0, []),
    ]
    assert "Join" not in executed_plan(result_df)


def test_handles_empty_tables_and_column_name_collisions(spark):
    rows = [("a b", "x", "y", "z"), ("c", "x", "y", "z"), (None, None, None, None)]
    docs = table(
        spark, rows, "text string, n_hit string, contaminated string, row string"
    )
    benchmark = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert [row.n_hit for row in find_contamination(docs, benchmark).collect()] == [
        2,
        0,
        0,
    ]
    assert drop_contaminated(docs, benchmark).collect() == rows[1:]
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == rows
    assert find_contamination(docs.limit(0), benchmark).collect() == []

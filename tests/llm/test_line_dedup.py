import random
from collections import Counter

import pytest

from quayside.llm import queries
from quayside.llm.line_dedup import dedup_lines
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches, values


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_deduplicate(
    texts: list[str], max_edits: int, min_chars: int
) -> list[str]:
    def is_duplicate(line, seen_line):
        threshold = max_edits if min(len(line), len(seen_line)) >= min_chars else 0
        return (
            abs(len(line) - len(seen_line)) <= threshold
            and edit_distance(line, seen_line) <= threshold
        )

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.add(line)
        results.append("\n".join(retained_lines))
    return results


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aaé😀", k=rng.randint(1, 24))) for _ in range(40)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)), max_edits, min_chars=4)
    expected = brute_force_deduplicate(texts, max_edits, min_chars=4)
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_dedup_lines_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "shared\n\n \nown\nown\n"),
        (None, "shared"),
        (4, "twice\nshared"),
        (4, "twice\nshared"),
        (5, "\n \nshares"),
        (6, "own"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = dedup_lines(docs, count_as="removed")
    assert deduped_df.columns == [*docs.columns, "removed"]
    assert values(deduped_df, "doc_id", "text", "n_chars", "removed", "document") == [
        (None, "shared", 6, 0, "extra"),
        (1, None, None, 0, "extra"),
        (2, "", 0, 0, "extra"),
        (3, "\n \nown\n", 7, 2, "extra"),
        (4, "twice", 5, 1, "extra"),
        (4, "twice", 5, 1, "extra"),
        (5, "\n \nshares", 9, 0, "extra"),
        (6, "", 0, 1, "extra"),
    ]


def test_dedup_lines_handles_very_long_lines_and_texts(spark):
    line = generate_text(random.Random(0), 60_000)
    multiline_text = "\n".join(map(str, range(50_000)))
    texts = [
        line,
        line[:99_999] + line[100_000:],
        "x" * 300_000,
        "x" * 300_001,
        f"!{line}!",
    ]
    deduped_df = dedup_lines(
        documents(spark, enumerate([*texts, f"{multiline_text}\n{multiline_text}"])),
        count_as="n",
    )
    assert [count for _, count in values(deduped_df, "doc_id", "n")] == [
        0,
        1,
        0,
        1,
        0,
        50_000,
    ]


def test_large_near_duplicate_cluster_keeps_only_first_line(spark):
    texts = [f"one line in very many forms: {chr(0x4E00 + i)}" for i in range(5000)]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)))
    assert Counter(values(deduped_df, "text")) == {texts[0]: 1, "": 4999}


def test_empty_input_returns_no_rows(spark):
    assert not dedup_lines(documents(spark, [])).collect()


def test_query_matches_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    result_df = queries.deduplicated_lines(spark, tables_dir)
    assert_matches(
        result_df.columns,
        result_df.collect(),
        tables_dir,
        queries.DEDUPLICATED_LINES_SQL,
    )

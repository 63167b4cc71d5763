"""Tests for landed file checks, using small inputs with hand-computed expected results."""

from quayside.operators.file_checks import resent_files
from quayside.session import create_local_dataframe
from tests.support import values


def test_resent_files_require_identical_data_lines_in_same_order(spark):
    files = {
        "first": ["id", "a", "b"],
        "other header and blanks": ["key", "a", "", "  ", "b"],
        "reordered": ["id", "b", "a"],
        "repeated": ["id", "a", "b", "b"],
        "capitals": ["id", "A", "B"],
        "header only": ["id"],
        "header only too": ["id"],
    }
    rows = [
        (key, *line)
        for key, lines in files.items()
        for line in enumerate(lines, len(key))
    ]
    result_df = resent_files(
        create_local_dataframe(spark, rows, "s3_key string, line_no long, line string")
    )
    assert values(result_df) == [
        ("first", "first", 2, 2),
        ("other header and blanks", "first", 2, 2),
    ]

import gzip

import pytest
from pyspark.sql import functions as F

from quayside.operators.validation import number_lines
from quayside.schemas import LINES, LISTING
from quayside.sources import landing, scans
from quayside.sources.text_files import set_modification_times, write_text_files
from tests.support import at, frame, land, session_settings, values, version

NAMES = [
    "a b+c%20.csv",
    "g[1]{x}*.csv",
    "_hidden",
    ".dot",
    "12:30",
    "a/b/c/d/e/f/deep.csv",
]


def test_scan_objects_lists_all_files_with_exact_keys(spark, tmp_path):
    root = land(tmp_path, {name: "ü" * index for index, name in enumerate(NAMES)})
    versions = [
        version(name, at(10, 0, 0.25), 2 * index) for index, name in enumerate(NAMES)
    ]
    set_modification_times(frame(spark, LISTING, versions), root)
    assert values(landing.scan_objects(spark, root)) == values(
        frame(spark, LISTING, versions)
    )
    assert values(landing.scan_objects(spark, root, "incoming/a/"), "s3_size") == [10]
    assert values(landing.scan_objects(spark, f"{root}/absent")) == []


def test_lookup_returns_only_files_under_root(spark, tmp_path):
    land(tmp_path, {"outside": "x"})
    root = land(tmp_path / "bucket", {"a/b": "x"})
    keys = [
        "a/b",
        "a/b",
        "a",
        "a/",
        "a/b/",
        "a/b/c",
        "a//b",
        "../../incoming/outside",
        "n" * 300,
    ]
    requested_df = frame(spark, LISTING, [version(key, at(1)) for key in keys])
    assert values(landing.look_up_objects(requested_df, root), "s3_key") == [
        "incoming/a/b"
    ]
    inspected_df = landing.inspect_files(requested_df.select("s3_key"), root)
    assert values(inspected_df, "s3_size") == [*[None] * 7, 1, 1]


def test_read_lines_reads_files_with_special_names_once_without_trimming(
    spark, tmp_path
):
    files = {
        name: f"{name}\nb\rc\r\n" for name in [*NAMES, "p.deflate", "p.lz4", "p.GZ"]
    }
    gzip_files = {
        name: gzip.compress(f"{name}\nb\rc\r".encode()) for name in ("z.gz", "_z.gz")
    }
    root = land(tmp_path / "ro[o]t %41", files | gzip_files)
    keys = [f"incoming/{name}" for name in files | gzip_files]
    lines_df = scans.read_lines(spark, root, keys * 2, str(tmp_path / "scratch"))
    assert values(lines_df, "s3_key", "line") == sorted(
        (key, line)
        for key in keys
        for line in (key.removeprefix("incoming/"), "b\rc\r")
    )


def test_folder_scan_numbers_lines_across_input_splits(spark, tmp_path):
    text = "".join(f"{number}\n" for number in range(1, 901))
    names = ["in/.c", "in/12:30", "in/_d/e", "in/a", "in/b.deflate", "in/x/b"]
    root = land(tmp_path, dict.fromkeys([*names, "in/f._COPYING_", "out/c"], text))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = number_lines(scans.scan_folder(spark, root, "incoming/in/"))
    keys = [f"incoming/{name}" for name in names]
    assert values(lines_df) == [(key, n, str(n)) for key in keys for n in range(1, 901)]


def test_multi_task_write_preserves_line_order(spark, tmp_path, as_if_large):
    id_col = F.col("id")
    lines_df = spark.range(3000).select(
        F.when(id_col % 10 == 0, "x/small").otherwise("big").alias("s3_key"),
        (-id_col).alias("line_no"),
        F.concat(F.lit("é"), id_col).alias("line"),
    )
    write_text_files(lines_df, str(tmp_path))
    expected = "".join(
        f"é{number}\n" for number in reversed(range(3000)) if number % 10
    )
    assert (tmp_path / "big").read_text() == expected
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["big", "small", "x"]


def test_write_rejects_paths_outside_root(spark, tmp_path):
    lines_df = frame(
        spark, LINES, [{"s3_key": "../escaped", "line_no": 1, "line": "x"}]
    )
    with pytest.raises(Exception, match="not a path inside"):
        write_text_files(lines_df, str(tmp_path / "root"))
    assert not (tmp_path / "escaped").exists()

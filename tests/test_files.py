"""Tests for reading delimited text and JSON files. The malformed files are synthetic."""

import pytest
from cupel.sources.files import read_files, get_line_stats
from cupel.titles.exports import read_exports
from tests.support import assert_rows, write_files

HEADER = ("tconst", "primary_title", "start_year", "average_rating")
PAGE = '{"pagina": 1, "data": [{"id": 1, "title": {"native": "\\u6708"}, "genres": ["a"]}, null]}'


def test_reads_gzipped_tsv_with_ragged_rows_and_unclosed_quotes(spark, tmp_path):
    lines = [
        "\t".join(HEADER),
        'a\t"x\t""y"""\t\\N\t 7 \textra',
        "",
        'b\t"open\t1\t2',
        "c\t\t3",
    ]
    base_dir = write_files(tmp_path, {"titles/one.tsv.gz": "\n".join(lines)})
    assert_rows(
        read_exports(spark, base_dir, "tabs").drop("file_path"),
        [
            ("a", 'x\t"y"', "\\N", " 7 "),
            ("b", "open\t1\t2", None, None),
            ("c", None, "3", None),
        ],
    )


def test_csv_backslash_escapes_apply_only_inside_quotes(spark, tmp_path):
    header = ",".join(HEADER)
    files = {
        "titles/one.csv": f'{header}\r\na,"x, \\"y\\" \\\\",1,2\r\n',
        "titles/two + 100%.csv": f"{header}\nb,c:\\d\n",
    }
    assert_rows(
        read_exports(spark, write_files(tmp_path / "a folder", files), "commas"),
        [
            ("titles/one.csv", "a", 'x, "y" \\', "1", "2"),
            ("titles/two + 100%.csv", "b", "c:\\d", None, None),
        ],
    )


def test_explicit_reader_options_override_defaults(spark, tmp_path):
    text = ";".join(HEADER) + '\na;"two\nlines; ""quoted""";\\N;\n\n'
    base_dir = write_files(
        tmp_path, {"titles/one.txt": text, "piped.gz": 'a|b\n"1|2\n'}
    )
    semicolon_df = read_exports(spark, base_dir, "semicolons").drop("file_path")
    assert_rows(semicolon_df, [("a", 'two\nlines; "quoted"', None, None)])
    pipe_df = read_files(spark, base_dir, "piped.gz", options={"sep": "|", "quote": ""})
    assert_rows(pipe_df, [('"1', "2")])


def test_preserves_quoted_line_endings_and_skips_blank_records(spark, tmp_path):
    records = [
        'a;"x\r\ny\nz";1;"2"',
        "  ",
        "",
        "b;;\\N",
        "c;1;2;3;4",
        " ;",
        'd;"e\r";1;',
    ]
    base_dir = write_files(
        tmp_path, {"titles/one.txt": "\r\n".join([";".join(HEADER), *records, ""])}
    )
    assert_rows(
        read_exports(spark, base_dir, "semicolons").drop("file_path"),
        [
            ("a", "x\r\ny\nz", "1", "2"),
            ("b", None, None, None),
            ("c", "1", "2", "3"),
            (" ", None, None, None),
            ("d", "e\r", "1", None),
        ],
    )


def test_merges_schemas_across_json_files(spark, tmp_path):
    files = {
        "p1.json": '{"a": {"x": 1}}',
        "p2.json": '{"a": {"y": "z"}}',
        "side.json": '{"b": 1}',
    }
    base_dir = write_files(tmp_path, files)
    assert_rows(
        read_files(spark, base_dir, "p*.json", "json").select("a.*"),
        [(1, None), (None, "z")],
    )
    merged_df = read_files(
        spark,
        base_dir,
        "p*.json",
        "json",
        schema="a struct<x: int>, c date",
        keep_new_fields=True,
    )
    assert merged_df.dtypes == [("a", "struct<x:bigint,y:string>"), ("c", "date")]


def test_unknown_formats_and_missing_files_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown source format"):
        read_files(spark, str(tmp_path), "a.xls", "xls")
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path), "*.csv", "csv")
    assert_rows(read_exports(spark, str(tmp_path), "commas"), [])


def test_glob_matches_full_paths_case_sensitively(spark, tmp_path):
    unmatched_paths = [
        "a/Year_1.json",
        "a/year_1.json.tmp",
        "a/old/year_1.json",
        "b/a/year_1.json",
    ]
    files = {
        "a/year_1.json": "é\r\n \nb\rc",
        "a/year_2.json": " \n",
        **dict.fromkeys(unmatched_paths, "x"),
    }
    stats_df = get_line_stats(
        spark, write_files(tmp_path, files), ["a/year_*.json", "none/*"]
    )
    assert_rows(stats_df, [("a/year_1.json", "a/year_*.json", 3, 9)])

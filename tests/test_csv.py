"""Tests for reading CSV files and raw lines from the landing table. All file contents are synthetic."""

import csv
import gzip
import io
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from loanloom.schemas import ID, TEXT, struct
from loanloom.sources import csv_lines, csv_records, queries
from loanloom.sources.csv_files import MissingColumnsError, read_csv, write_csv
from loanloom.sources.csv_records import MalformedCsvError
from tests.support import (
    get_executed_plan,
    frame,
    largest_partition_share,
    collect_rows,
    settings,
)

SCHEMA = struct(id=ID, label=TEXT)
LINE_ENDS = ["\n", "\r\n", "\r"]
# Force sixteen input splits, even for the smallest file.
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.files.openCostInBytes": "1",
}

with_single_and_multiple_splits = pytest.mark.usefixtures("in_one_split_or_many")


@pytest.fixture(params=[{}, TINY_SPLIT_SETTINGS], ids=["small", "large"])
def in_one_split_or_many(request, spark):
    with settings(spark, request.param):
        yield


def read(spark, path):
    return collect_rows(read_csv(spark, str(path), SCHEMA))


def parse_csv_lines(spark, lines):
    numbered_lines = [(1, n, line) for n, line in enumerate(lines, 1)]
    lines_df = frame(
        spark, "file_id long, line_no long, line_text string", numbered_lines
    )
    headers = csv_lines.read_headers(lines_df, SCHEMA.names)
    return dict(
        csv_lines.read_records(lines_df, headers, SCHEMA.names)
        .drop("file_id")
        .collect()
    )


@with_single_and_multiple_splits
def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,LABEL\n1,one\n\n2\n")
    (tmp_path / "b [2].csv").write_bytes(
        '\ufeff"Label",extra,id\r\ntwo,x,3,surplus\r\nNA,,4.0'.encode()
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "c.csv.gz").write_bytes(
        gzip.compress(b'label,id\n"a\nb",5\n')
    )
    (tmp_path / "header_only.csv").write_text("id,label")
    (tmp_path / "_SUCCESS").write_text("not data")
    assert read(spark, tmp_path) == [
        (1, "one"),
        (2, None),
        (3, "two"),
        (4, None),
        (5, "a\nb"),
    ]


@with_single_and_multiple_splits
def test_ignores_extra_columns_with_arbitrary_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ',ID,a.b,`,label,,LABEL,"two\nlines"\n0,1,2,3,first,5,second,7\n'
    )
    assert read(spark, tmp_path) == [(1, "first")]


@with_single_and_multiple_splits
def test_round_trip_preserves_text(spark, tmp_path):
    labels = ["a,b", '"', '""', 'x "y', " padded ", "\\", '\\"', "#1", "É😀"]
    labels += ["\t", "a\nb", "a\r\nb", "\r", "\0"]
    write_csv(
        frame(spark, "id bigint, label string", enumerate(labels)),
        str(tmp_path / "files"),
    )
    assert read(spark, tmp_path / "files") == list(enumerate(labels))


@given(
    st.lists(st.text('a,"\n\r ', min_size=1, max_size=40), max_size=12),
    st.sampled_from(LINE_ENDS),
)
@example(['"\n' * 30, "\n" * 60, 'a\n2,"b"\n3,c'], "\n")
def test_reads_multiline_records_across_split_boundaries(
    spark, tmp_path_factory, labels, line_ending
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [SCHEMA.names, *enumerate(labels)]
    )
    path = tmp_path_factory.mktemp("csv") / "large.csv"
    path.write_bytes(buffer.getvalue().encode())
    with settings(spark, TINY_SPLIT_SETTINGS):
        assert read(spark, path) == list(enumerate(labels))


@with_single_and_multiple_splits
def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,label\n1,5" disk\n2,"two\nlines"\n3,last\n')
    assert read(spark, tmp_path) == [(1, '5" disk'), (2, "two\nlines"), (3, "last")]


@pytest.mark.parametrize("label", ["plain", '"two\nlines"'])
def test_large_file_is_split_across_partitions(spark, tmp_path, as_if_large, label):
    (tmp_path / "a.csv").write_text(
        "id,label\n" + "".join(f"{n},{label}\n" for n in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert largest_partition_share(read_csv(spark, str(tmp_path), SCHEMA)) < 0.25


@with_single_and_multiple_splits
def test_reads_files_with_mixed_line_endings(spark, tmp_path):
    file_contents = [
        b"id,label\r\n1,-3\n2,-4\n3,-5\n",
        b"id,label\n4,-3\r\n5,-4\r6,-5\r\n",
        b'id,label\r7,"two\nlines"\r8,"and\r\ntwo\r"\r9,last\n10,x',
        b'id,label\n11,"10"5\n12,"a\nb"\r13,"c\nd"\nid,label\n',
    ]
    for n, content in enumerate(file_contents):
        (tmp_path / f"{n}.csv").write_bytes(content)
    labels = [
        *["-3", "-4", "-5"] * 2,
        "two\nlines",
        "and\r\ntwo\r",
        "last",
        "x",
        '"10"5',
        "a\nb",
        "c\nd",
    ]
    assert read(spark, tmp_path) == list(enumerate(labels, 1))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('id,label\n1,"open\n2,lost\n', "ends inside"),
        ("id,label," + "x," * 2**20, "no complete header"),
    ],
    ids=["unclosed quote", "endless header"],
)
def test_malformed_csv_raises(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(MalformedCsvError, match=complaint):
        read(spark, tmp_path)


@pytest.mark.parametrize("label", ["plain", "two\nlines"])
def test_file_is_not_reread_after_parsing(spark, tmp_path, label):
    (tmp_path / "a.csv").write_text(f'id,label\n1,"{label}"\n')
    df = read_csv(spark, str(tmp_path), SCHEMA)
    (tmp_path / "a.csv").write_text("Deliberately made unreadable for the test.")
    assert collect_rows(df) == [(1, label)]


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,label\n1,x\n")
    (tmp_path / "b.csv").write_text("id,name\n2,y\n")
    with pytest.raises(
        MissingColumnsError, match=r"b\.csv lacks the columns \['label'\]"
    ):
        read(spark, tmp_path)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "nowhere.csv")


@pytest.mark.parametrize("text", ["seven", "1.5"])
def test_non_integer_id_raises(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(f"id,label\n{text},x\n")
    with pytest.raises(PySparkException, match=f"no integer: {text}"):
        read(spark, tmp_path)


def test_line_parser_preserves_text_after_closing_quote(spark):
    assert parse_csv_lines(spark, ["LABEL,ID", '"10"5,1']) == {"1": '"10"5'}


def test_line_parser_handles_special_characters_and_extra_fields(spark):
    labels = [
        "".join(chars) for chars in product('1," \\#\0\r\n\ufeff\ufffe\uffff', repeat=3)
    ]
    unquoted = [label for label in labels if "," not in label and '"' not in label]
    fields = ['"' + label.replace('"', '""') + '"' for label in labels] + unquoted
    lines = [f"{field},{n}" for n, field in enumerate(fields)]
    lines[0] += ",surplus" * 30_000
    assert parse_csv_lines(spark, ["LABEL,ID", *lines]) == {
        str(n): text for n, text in enumerate(labels + unquoted)
    }


def test_csv_scan_reports_files_with_invalid_headers(spark, awkward_dir, warehouse):
    records_df = queries.csv_scan(spark, awkward_dir, warehouse)
    rejected_files = dict(warehouse["rejected_files"].collect())
    assert {file_id: len(columns) for file_id, columns in rejected_files.items()} == {
        3: 8,
        4: 1,
        5: 8,
        6: 8,
    }
    assert rejected_files[4] == ["SK_ID_CURR"]
    assert collect_rows(
        records_df.filter("file_id = 1").drop("file_id").distinct()
    ) == [
        ("\t", None, None, None, None, None, None, None),
        ("1", "F", " 12 ", None, None, 'a,"b"', "c\\", None),
        ("2", "M", "1", "0", "-5", '"', None, "None "),
        (None, "M", None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("limit", ["128k", "160k", "256k"])
def test_large_multiline_input_is_not_broadcast(spark, tmp_path, limit):
    (tmp_path / "a.csv").write_text(
        "id,label\n" + "".join(f'{n},"a\nb"\n' for n in range(20_000))
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}),
        patch.object(csv_records, "spool", wraps=csv_records.spool) as spool_spy,
    ):
        assert read(spark, tmp_path) == [(n, "a\nb") for n in range(20_000)]
        assert "BroadcastExchange" not in get_executed_plan(spool_spy.call_args.args[0])

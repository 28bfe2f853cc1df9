"""Records of large CSV files, read by many tasks.

A cell may hold line breaks, so a line alone does not show whether it starts
a record: that depends on every quote before it in the file.  The file is
read as lines in splits.  A first pass finds, for each split, whether a
quoted cell is open at its end, both if one was open at its start and if
none was.  Chained from split to split, this gives the true state at each
start, and then each split yields the records that begin in it.  Only the
first lines of a split that complete the record before it travel apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import SparkSession

#: A line with its place in the file, in bytes.
Line = tuple[int, str]


class Split(NamedTuple):
    """What a split needs to know of the rest of its file."""

    quoted: bool  # a quoted cell is open at its start
    crlf: bool  # lines of the file end in CR LF
    rest: list[str]  # lines after it that complete its last record


def open_after(line: str, quoted: bool) -> bool:
    """Whether a quoted cell is open after ``line``, if one was (``quoted``)
    or was not open before it.  Only a quote that starts a cell opens it."""
    at = 0
    if not quoted and line.startswith('"'):
        quoted, at = True, 1
    while True:
        if not quoted:
            at = line.find(',"', at) + 2
            if at == 1:
                return False
        end = line.find('"', at)
        while end >= 0 and line.startswith('"', end + 1):  # a doubled quote is text
            end = line.find('"', end + 2)
        if end < 0:
            return True
        quoted, at = False, end + 1


def _line_end(header: str) -> str:
    at = header.find("\r")
    return "\n" if at < 0 else "\r\n" if at == len(header) - 1 else "\r"


def _survey(lines: Iterable[Line]) -> Iterator[tuple[str | None, bool, bool]]:
    """The line end of the file that starts here, if one does, and whether a
    cell is open at the end, if none was and if one was open at the start."""
    line_end, plain, quoted = None, False, True
    for offset, line in lines:
        if offset == 0:
            line_end, quoted = _line_end(line), False
        if '"' in line:
            same = plain == quoted
            plain = open_after(line, plain)
            quoted = plain if same else open_after(line, quoted)
    yield line_end, plain, quoted


def _completing(lines: Iterable[Line]) -> tuple[list[str], bool]:
    """The first lines, up to the end of the record that is open at the
    start, and whether it ends here."""
    found = []
    for _, line in lines:
        found.append(line)
        if not open_after(line, True):
            return found, True
    return found, False


def _records(lines: Iterable[Line], split: Split) -> Iterator[tuple[str]]:
    """Records that begin in the split, without the file's header and empty lines."""

    def text(record: list[str]) -> str:
        return "\n".join(x.removesuffix("\r") for x in record) if split.crlf else "\n".join(record)

    quoted, header = split.quoted, False
    record: list[str] | None = None if quoted else []  # None: it began before the split
    for offset, line in lines:
        header = header or offset == 0
        if '"' in line:
            quoted = open_after(line, quoted)
        if record is not None:
            record.append(line)
        if not quoted:
            if record and (found := text(record)):
                if not header:
                    yield (found,)
                header = False
            record = []
    if record and not header:
        yield (text(record + split.rest),)


def csv_records(spark: SparkSession, path: str, split_bytes: int) -> RDD | None:
    """The text of every record below ``path`` as a tuple of one, line ends
    between lines of a record as ``\\n``.  None if lines end in CR alone:
    such a file cannot be read in splits.
    """
    lines = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "mapreduce.input.fileinputformat.inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
            "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes),
            "textinputformat.record.delimiter": "\n",
        },
    )
    quoted, crlf, starts = False, False, []
    for line_end, after_plain, after_quoted in lines.mapPartitions(_survey).collect():
        if line_end == "\r":
            return None
        if line_end:
            quoted, crlf = False, line_end == "\r\n"
        starts.append((quoted, crlf))
        quoted = after_quoted if quoted else after_plain

    def completing(i: int, part: Iterable[Line]) -> Iterator[tuple[int, tuple[list[str], bool]]]:
        if starts[i][0]:
            yield i, _completing(part)

    begun = dict(lines.mapPartitionsWithIndex(completing).collect())
    splits, rest = [], []
    for i in reversed(range(len(starts))):
        first, ends = begun.get(i, ([], True))
        # A split that lies within one record begins none, so it needs no rest.
        splits.append(Split(*starts[i], rest if ends else []))
        rest = first if ends else first + rest
    splits.reverse()
    return lines.mapPartitionsWithIndex(lambda i, part: _records(part, splits[i]))

"""Reading delivered text files into line tables, and the command line around it."""

from __future__ import annotations

import os

from ratehop.cli import main
from ratehop.sources.tables import read_text_lines
from ratehop.sources.titles import parse_titles


def write_bytes(path: str, data: bytes) -> str:
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_text_lines_keep_bytes_and_numbers(spark, workdir):
    path = write_bytes(os.path.join(workdir, "titles.csv"), b"1,1999,Caf\xe9\n2,NULL,Red, White\n3,2001,Plain\n")
    df = read_text_lines(spark, path, binary=True, line_numbers=True)
    rows = sorted((r.line_no, bytes(r.line)) for r in df.collect())
    assert rows == [(1, b"1,1999,Caf\xe9"), (2, b"2,NULL,Red, White"), (3, b"3,2001,Plain")]
    titles = {r.movie_id: r.title for r in parse_titles(df, encoding="latin-1").collect()}
    assert titles == {1: "Caf\xe9", 2: "Red, White", 3: "Plain"}


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "ranked_titles" in out and "shortest_distances" in out

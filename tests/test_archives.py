"""ZIP members read on executors equal the member's lines; bad input fails the job."""

import zipfile

import pytest

from linkedcare.sources.archives import read_zip_members


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return f"file://{path}"


def test_member_lines_round_trip(spark, tmp_path):
    # Made-up postcode rows for the test.
    text = "pcd,lat\nAB1 0AA,57.1\r\nAB1 0AB,57.2\nZE3 9JZ,59.9\n"
    a = _zip(tmp_path / "a.zip", {"data.csv": text, "readme.txt": "x"})
    b = _zip(tmp_path / "b.zip", {"other.csv": "h\n1\n"})
    df = spark.createDataFrame([(a, "data.csv"), (b, "other.csv")], "path string, member string")
    rows = sorted((r.path, r.line_no, r.line) for r in read_zip_members(df).collect())
    assert [r[2] for r in rows if r[0] == a] == text.replace("\r\n", "\n").splitlines()
    assert [r[1] for r in rows if r[0] == b] == [1, 2]


@pytest.mark.parametrize("case", ["missing", "empty", "bad"])
def test_bad_archives_fail(spark, tmp_path, case):
    if case == "bad":
        (tmp_path / "x.zip").write_bytes(b"not a zip")
        path = f"file://{tmp_path / 'x.zip'}"
    else:
        members = {"m.csv": ""} if case == "empty" else {"n.csv": "a"}
        path = _zip(tmp_path / "x.zip", members)
    df = spark.createDataFrame([(path, "m.csv")], "path string, member string")
    with pytest.raises(Exception):
        read_zip_members(df).collect()

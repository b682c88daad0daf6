"""Patient documents read from folders of JSON files."""

from linkedcare.sources.documents import read_patient_files


def test_files_are_read_in_whatever_folder_they_lie(spark, tmp_path):
    bodies = {"a.json": '{"patient_id": 1,\n "dob": "Zoë"}\n', "b 1.json": "", "c.json": "not JSON", "d.json": "[]"}
    for folder, (name, body) in zip(["", "x", "x/y", "z"], bodies.items()):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / name).write_bytes(body.encode())
    (tmp_path / "x" / "_SUCCESS").write_text("left out")
    (tmp_path / "x" / ".hidden.json").write_text("left out")
    for path in (str(tmp_path), f"file://{tmp_path}"):
        assert {r.file_name: r.body for r in read_patient_files(spark, path).collect()} == bodies

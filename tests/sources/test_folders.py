import pytest

from tallyhouse.sources.folders import move_file, move_files


def test_bulk_move_does_not_overwrite_existing_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    inbox.mkdir()
    archive.mkdir()
    names = [f"Sales {index}.csv" for index in range(100)]
    for name in names:
        (inbox / name).write_text(name)
    existing_name = names[7]
    (archive / existing_name).write_text("earlier")

    skipped = move_files(
        spark, {str(inbox / name): str(archive / name) for name in names}
    )

    assert (
        skipped
        == [str(path) for path in inbox.iterdir()]
        == [str(inbox / existing_name)]
    )
    archived = {path.name: path.read_text() for path in archive.iterdir()}
    assert archived == {name: name for name in names} | {existing_name: "earlier"}
    with pytest.raises(FileExistsError):
        move_file(spark, str(inbox / existing_name), str(archive / existing_name))


def test_move_files_with_empty_input_is_noop(spark):
    assert move_files(spark, {}) == []

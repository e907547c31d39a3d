"""Loading comment files; the comments are made up for the test."""

from creditlens.plans.comment_files import comment_file_report, load_comment_files


def test_blank_new_and_repeated_lines_are_told_apart(spark, tmp_path):
    (tmp_path / "2025-01.txt").write_bytes("Good service\n \t\n Good service\t\ngood service\n\n\n".encode())
    (tmp_path / "2025-02.txt").write_bytes("Good service\nHidden fees\nHidden fees\n\u00a0\n".encode())
    (tmp_path / "2025-03.txt").write_bytes(b"\n")
    (tmp_path / "2025-04.txt").write_bytes(b"")
    comments = load_comment_files(spark, str(tmp_path))
    assert comments.select("comment_no").distinct().count() == comments.count() == 11
    found = {tuple(row) for row in comment_file_report(comments).collect()}
    assert found == {("2025-01", 6, 3, 2, 1), ("2025-02", 4, 0, 2, 2), ("2025-03", 1, 1, 0, 0)}

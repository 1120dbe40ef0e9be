"""A small synthetic log, its expected outputs, and helpers for inspecting a run's output files."""

from datetime import date
from pathlib import Path

from tests.made_up import make_read_line

FIRST = date(2019, 2, 27)
SECOND = date(2019, 2, 28)
THIRD = date(2019, 3, 1)
TEN_MEMBER_LIST = "{]".join(map(str, range(10)))
SIMILARITY_LINES = [
    "i_1\ti_1\t1.0",
    "i_1\ti_2\t0.25",
    "i_2\ti_1\t0.25",
    "i_2\ti_2\t1.0",
]
BOOK_LIST_LINES = [
    "(i_1,i_1|0.25{]i_1|1.0{]i_2|0.25)",
    "(i_2,i_1|0.25{]i_2|0.25{]i_2|1.0)",
]


def write_text_folder(path, lines):
    path.mkdir(parents=True)
    (path / "part-0").write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def written(path):
    assert (Path(path) / "_SUCCESS").exists()
    return sorted(
        line
        for part in Path(path).glob("part-*")
        for line in part.read_text().splitlines()
    )


def snapshot_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def write_small_log(root):
    """Write three daily log partitions: book 1 has readers r00-r09, book 2 has r05-r19, and book 3 has only r00."""
    write_text_folder(
        root / f"ds={FIRST}", [make_read_line(f"r{i:02d}", 1) for i in range(10)] * 2
    )
    write_text_folder(
        root / f"ds={SECOND}", [make_read_line(f"r{i:02d}", 2) for i in range(5, 20)]
    )
    write_text_folder(root / f"ds={THIRD}", [make_read_line("r00", 3), ""])
    return str(root)

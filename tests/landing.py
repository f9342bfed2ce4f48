"""Helpers for writing CSV files to a lake's landing area and verifying that data files are skipped."""

from contextlib import contextmanager
from pathlib import Path

from riskloom.sources.lake import Lake, DataFile


def write_landing_file(
    lake: Lake,
    run_date: str | None,
    feed: str,
    filename: str,
    *lines: str,
    line_end: str = "\n",
) -> None:
    """Write a file to a run date partition, or to the undated landing directory if no date is given."""
    feed_dir = Path(
        lake.landing.removeprefix("file:"),
        f"run_date={run_date}" if run_date else "",
        f"feed={feed}",
    )
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / filename).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )


@contextmanager
def unreadable(data_files: list[DataFile]):
    """Temporarily corrupt the given data files so that reading them fails."""
    original_contents = {
        (path := Path(data_file.file.removeprefix("file:"))): path.read_bytes()
        for data_file in data_files
    }
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)

"""Test that scanning token files for separators recovers the original document lengths."""

import numpy as np
import pytest

from tests.llm.corpus import table
from tickloom.llm.token_counts import count_tokens, list_token_files

SEPARATOR_ID = 258


def collect_token_counts(spark, token_dir, **options):
    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)), SEPARATOR_ID, **options
    )
    return sorted(
        (row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), (">u2", 7), ("<u4", 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr("tickloom.llm.frames.SCAN_FAN_IN", 5)
    lengths = [
        0,
        0,
        6,
        7,
        13,
        400,
        1,
        0,
        *np.random.default_rng(2).integers(0, 30, 40).tolist(),
    ]
    # Adjacent tokens 513 and 257 would decode as the separator if a read were misaligned by one byte.
    token_ids = [
        x for length in lengths for x in [*([513, 257] * length)[:length], SEPARATOR_ID]
    ]
    np.array(token_ids, dtype).tofile(tmp_path / "a b#1.bin")
    start_offsets = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    assert collect_token_counts(
        spark, tmp_path, dtype=dtype, block_tokens=block_tokens
    ) == [
        ("a b#1.bin", index, start_offsets[index], length, True)
        for index, length in enumerate(lengths)
    ]


def test_handles_unterminated_truncated_and_empty_files(spark, tmp_path):
    (tmp_path / "cut").write_bytes(
        np.array([1, SEPARATOR_ID, 2, 3], "<u2").tobytes() + b"\x02"
    )
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "half").write_bytes(b"\x02")
    np.ones(3_000_000, "<u2").tofile(tmp_path / "long")
    assert collect_token_counts(spark, tmp_path, block_tokens=1 << 18) == [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 2, False),
        ("long", 0, 0, 3_000_000, False),
    ]


def test_handles_null_and_duplicate_entries_and_empty_file_list(spark, tmp_path):
    path = str(tmp_path / "tokens")
    np.array([5, SEPARATOR_ID], "<u2").tofile(path)
    rows = [(path, 4, "x"), (path, 4, "y"), (path, None, None), (None, 4, "z")]
    files = table(spark, rows, "path string, length long, block string")
    assert count_tokens(files, SEPARATOR_ID).collect() == [(path, 0, 0, 1, True)]
    assert count_tokens(files.limit(0), SEPARATOR_ID).count() == 0

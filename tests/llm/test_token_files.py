import numpy as np
import pytest

from coverbook.llm.token_files import count_tokens
from tests.compare import collect_rows


def iter_document_spans(tokens, separator):
    start = 0
    for ordinal, end in enumerate(
        [*np.flatnonzero(np.array(tokens) == separator), len(tokens)]
    ):
        if start < len(tokens):
            yield ordinal, start, end - start, end < len(tokens)
        start = end + 1


@pytest.mark.parametrize(
    ("dtype", "separator", "block_tokens"),
    [("<u2", 0x0100, 7), (">u4", 70_000, 1), ("<i4", 0, 999)],
)
def test_merges_document_spans_across_block_boundaries(
    spark, tmp_path, dtype, separator, block_tokens
):
    # In the first case, two adjacent tokens with ID 1 contain the separator's bytes, misaligned by one byte.
    files = {
        "random 100%.bin": np.random.default_rng(0)
        .choice([1, 1, 1, 2, 3, separator], 300)
        .tolist(),
        "nested/long.bin": [1] * 100 + [separator] * 3 + [2] * 23,
        "no_separator.bin": [5] * 14,
        "only_separator.bin": [separator],
        "empty.bin": [],
    }
    (tmp_path / "nested").mkdir()
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x01")
    actual = collect_rows(
        count_tokens(spark, str(tmp_path), separator, dtype, block_tokens)
    )
    expected = [
        (name, *row)
        for name, tokens in files.items()
        for row in iter_document_spans(tokens, separator)
    ]
    assert sorted(
        (file.removeprefix(f"file:{tmp_path}/"), *rest) for file, *rest in actual
    ) == sorted(expected)


def test_counts_tokens_on_hadoop_only_filesystem(spark, tmp_path):
    tokens = np.random.default_rng(1).choice([1, 1, 1, 2, 3, 0x0100], 200).tolist() + [
        1
    ]
    (tmp_path / "tokens.bin").write_bytes(np.array(tokens, "<u2").tobytes() + b"\x01")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./tokens", tmp_path.as_uri()
    )
    counts_df = count_tokens(spark, "viewfs://corpus/tokens", 0x0100, block_tokens=7)
    assert sorted(collect_rows(counts_df.drop("file"))) == list(
        iter_document_spans(tokens, 0x0100)
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 2).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(spark, str(tmp_path), 70_000)

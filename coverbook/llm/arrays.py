"""Array helpers for the steps that run inside tasks. None of them loops over rows or words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """The words or lines of several texts, end to end, as `numbers` into the `distinct` ones."""

    distinct: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray

    def totals(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """For each text, the sum over its pieces of a value that is given per distinct piece."""
        values = np.asarray(values)
        return segment_reduce(
            values.astype(np.result_type(values, np.int64))[self.numbers], self.lengths
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space. A null text has none."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """The lines that hold a word."""
    return _dictionary_encode(pc.split_pattern(texts.fill_null(""), "\n"))


def _dictionary_encode(lists: pa.ListArray) -> TokenizedTexts:
    encoded = pc.dictionary_encode(lists.flatten())
    numbers = np.asarray(encoded.indices)
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)))[
            numbers
        ]
        > 0
    )
    lengths = segment_reduce(
        has_word.astype(np.int64), np.asarray(lists.value_lengths())
    )
    return TokenizedTexts(encoded.dictionary, numbers[has_word], lengths)


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `limit` bytes of `text`. A longer text is never cut."""
    held, room = [], limit
    for batch in batches:
        ends = segment_offsets(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0)) + 8
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch[start:stop])
            room = room - (ends[stop] - ends[start])
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
    if held:
        yield pa.concat_batches(held)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each element, its place in its run."""
    starts = segment_offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def segment_reduce(
    values: np.ndarray, lengths: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """The values of each run, combined; 0 for an empty run."""
    totals = np.zeros(len(lengths), values.dtype)
    totals[lengths > 0] = combine.reduceat(
        values, segment_offsets(lengths)[:-1][lengths > 0]
    )
    return totals


def factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct pairs of two arrays of small numbers. Returns each pair's number and each number's count."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return np.unique(pairs, return_inverse=True, return_counts=True)[1:]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits mixed, by the finaliser of SplitMix64."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `data`, cut into one value between every two offsets."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of all binary or string values, end to end."""
    values = pa.chunked_array(values).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def encode_varints(numbers: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Non-negative numbers at seven bits a byte, cut into one binary value between every two places in `cuts`."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), numbers, side="right")
    offsets = segment_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    at = offsets[:-1]
    while len(at):
        goes_on = numbers > 127
        data[at] = numbers & 127 | goes_on << 7
        at = at[goes_on] + 1
        numbers = numbers[goes_on] >> 7
    return to_binary(data, offsets[cuts])


def decode_varints(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = from_binary(values)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    numbers = data[ends].astype(np.int64)
    for back in range(1, widths.max(initial=0)):
        longer = np.flatnonzero(widths > back)
        numbers[longer] = numbers[longer] << 7 | data[ends[longer] - back] & 127
    return numbers

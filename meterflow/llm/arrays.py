"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, megabytes: float = 4
) -> Iterator[Rows]:
    """Slices of a few megabytes, or of one larger row, which bound a task's working memory."""
    if len(rows) <= 1 or rows.nbytes <= megabytes * (1 << 20):
        yield rows
    else:
        yield from iter_chunks(rows[: len(rows) // 2], megabytes)
        yield from iter_chunks(rows[len(rows) // 2 :], megabytes)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some adjacent runs begins, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and how long it is."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def run_sums(values: np.ndarray, lengths) -> np.ndarray:
    """The sum of each of some adjacent runs of whole numbers. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The number of items in each list; a null list has none."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """For each item of some lists, the number of its list."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_list_array(values, lengths) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_lists(columns: Sequence[pa.ListArray]) -> pa.ListArray:
    """For each row, the items of its lists in all columns."""
    owners = np.concatenate([list_parent_indices(lists) for lists in columns])
    items = pa.concat_arrays([lists.flatten() for lists in columns])
    return to_list_array(
        items.take(np.argsort(owners, kind="stable")), sum(map(list_lengths, columns))
    )


def pack_blobs(values: np.ndarray, lengths) -> pa.BinaryArray:
    """Cut ``values`` into runs of the given lengths and give the bytes of each."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def concat_blobs(blobs: pa.Array, lengths) -> pa.BinaryArray:
    """Join each run of blobs into one."""
    return pc.binary_join(to_list_array(blobs.cast(pa.binary()), lengths), b"")


def unpack_blobs(blobs: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`blobs_of`: all values in order, and how many each blob holds."""
    values = np.frombuffer(concat_blobs(blobs, [len(blobs)])[0].as_buffer(), kind)
    return values, pc.binary_length(blobs).to_numpy() // values.itemsize


def to_bytes(arrays: Iterable[np.ndarray]) -> bytes:
    """Some numeric arrays with their shapes and types, as one value for a table."""
    file = BytesIO()
    for array in arrays:
        np.save(file, array, allow_pickle=False)
    return file.getvalue()


def from_bytes(blob: bytes) -> Iterator[np.ndarray]:
    """The inverse of :func:`to_bytes`."""
    file = BytesIO(blob)
    while file.tell() < len(blob):
        yield np.load(file)


def character_ngrams(texts: pa.Array, length: int) -> pa.ListArray:
    """Every run of ``length`` code points in each text, in order."""
    data, _ = unpack_blobs(texts, np.uint8)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    characters = pack_blobs(data, np.diff(starts, append=len(data))).view(pa.string())
    n_characters = pc.utf8_length(texts).to_numpy()
    n_grams = np.maximum(n_characters - length + 1, 0)
    skipped = lengths_to_offsets(n_characters - n_grams)[:-1]
    firsts = np.arange(n_grams.sum()) + np.repeat(skipped, n_grams)
    spelled = (characters.take(firsts + step) for step in range(length))
    return to_list_array(pc.binary_join_element_wise(*spelled, ""), n_grams)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and the number of words in each text.

    Words are separated by ASCII white space, and A to Z are lower-cased.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    owners = np.repeat(np.arange(len(texts)), list_lengths(lists))[is_word]
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)
    return hashes[coded.indices.to_numpy()[is_word]], np.bincount(
        owners, minlength=len(texts)
    )

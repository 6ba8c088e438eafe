"""Splitting and hashing one Arrow batch of texts, none of them null, inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20
_FULL_WIDTH_STOPS = "。！？"


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Whole texts, about ``SLICE_BYTES`` at a time, which bounds a task's working memory."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (texts[start:stop] for start, stop in pairwise([0, *cuts, len(texts)]))


def split_sentences(texts: pa.Array) -> pa.LargeListArray:
    """Cut each text after line breaks, full-width stops, and ``.!?`` before white space."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    ends = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    ends[:-1] &= data[1:] <= ord(" ")
    ends |= data == ord("\n")
    for first, second, third in map(str.encode, _FULL_WIDTH_STOPS):
        ends[2:] |= (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)

    cuts = np.sort(np.r_[bounds, bounds[0] + 1 + np.flatnonzero(ends)])
    sentences = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), content
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(cuts, bounds), sentences)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorts in place, and needs far less memory than ``unique``."""
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of anything but ASCII white space, and for each the position of its text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    present = pc.not_equal(words, "")
    owners = pc.list_parent_indices(lists).filter(present)
    return words.filter(present).dictionary_encode(), owners.to_numpy()


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(
    texts: pa.Array, fold_case: Callable[[pa.Array], pa.Array], *widths: int
) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of all its word n-grams of the given widths.

    A text with fewer words than a width has all of them as one n-gram, and without words none.
    """
    padding = max(widths) - 1
    for part in slices(texts):
        words, owners = split_words(fold_case(part))
        padded = np.zeros(len(words) + padding * (len(part) + 1), np.uint64)
        hashes = string_hashes(words.dictionary)[words.indices.to_numpy()]
        padded[np.arange(len(words)) + padding * owners] = hashes
        grams = {1: padded}
        for width in range(2, padding + 2):
            grams[width] = mix64(grams[width - 1][:-1]) + padded[width - 1 :]

        start = 0
        for size in np.bincount(owners, minlength=len(part)).tolist():
            counts = {width: size and max(size - width + 1, 1) for width in widths}
            yield np.concatenate(
                [grams[w][start : start + count] for w, count in counts.items()]
            )
            start += size + padding

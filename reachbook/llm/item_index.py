"""Approximate string matching of items against texts, using a pigeonhole filter.

An item allowed ``k`` edits is split into ``k + 1`` non-overlapping segments. Any match must contain
at least one segment unchanged, so a single scan for exact segment hits has no false negatives. Hits
are then verified hierarchically with Myers' algorithm (Navarro and Baeza-Yates, IPL 1999): by the
same argument, some *group* of ``g`` adjacent segments has fewer than ``g`` edits. Spurious hits are
rejected after a few characters, and only the remaining ones are compared with the full item.

Any ``k + 1`` segments work, so they are chosen to avoid text common to many items, such as an
instruction. A document quoting that text then triggers no per-item work. If this leaves only
*narrow* (short) segments, which would match throughout a corpus, the item is also split evenly. Its
frequent segments act as *gates*: narrow segments are searched for only near a gate hit.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from reachbook.llm.arrays import offsets_from, find_runs
from reachbook.llm.characters import code_points
from reachbook.llm.edit_distance import (
    Spans,
    infix_distances,
    pack_symbols,
    levenshtein_distance,
    within_one_edit,
)
from reachbook.llm.gram_table import NgramTable, ngram_hashes

# Performance tuning parameters. They never affect results.
MAX_SEGMENT_LENGTH = 16
SHORT_SEGMENT_LENGTHS = range(3, 8)
GROUP_SIZES = (4, 12)
# An n-gram is frequent above both this count and one occurrence per interval (keyed by its length).
FREQUENT_NGRAM_COUNT = 32
FREQUENT_NGRAM_INTERVALS = {8: 1_000, 24: 200_000}

_CODE_POINTS = 0x110000
_HITS_PER_STEP = 1 << 18
_NO_SEGMENTS = np.zeros(0, int), 0

# Start offsets of an item's segments in the concatenated item symbols, and the segment length.
Segmentation = tuple[np.ndarray, int]


class ItemIndex:
    """Fuzzy search index of non-empty items, each allowed ``error_rate`` times its length in edits.

    Items and texts are padded with a space at both ends, so a match ending mid-word costs an edit.
    With ``whole``, an item must match the entire text. Memory use is about 5 bytes per character.
    """

    def __init__(self, items: Sequence[str], error_rate: float, whole: bool = False):
        self._whole = whole
        self._budgets = np.array(
            [round(len(item) * error_rate, 9) for item in items], int
        )
        self._alphabet = code_points("".join(sorted(set(" ").union(*items))))
        self._symbols, self._offsets = self._encode(items)
        is_frequent = _frequent_ngram_mask(self._symbols)
        wide, narrow = [], []
        for start, end, max_edits in zip(
            self._offsets, self._offsets[1:], self._budgets
        ):
            even = _split_into_segments(
                np.array([start]), np.array([end]), max_edits + 1
            )
            rare = _split_into_segments(
                *start + np.array(find_runs(~is_frequent[start:end], [])), max_edits + 1
            )
            wide.append(
                rare if rare[1] >= min(SHORT_SEGMENT_LENGTHS.stop, even[1]) else even
            )
            narrow.append(
                rare
                if wide[-1] is even and rare[1] in SHORT_SEGMENT_LENGTHS
                else _NO_SEGMENTS
            )
        self._wide = _Pieces(wide)
        self._narrow = _Pieces(narrow)

        has_narrow = np.array([length > 0 for _, length in narrow], bool)
        starts, ends = self._wide.starts, self._wide.ends
        is_gate = (
            has_narrow[self._wide.items] & is_frequent[starts] & is_frequent[ends - 1]
        )
        self._gates = NgramTable(
            self._symbols, starts[is_gate], (ends - starts)[is_gate]
        )
        items = self._wide.items[is_gate]
        extents = (
            starts[is_gate] - self._offsets[items],
            self._offsets[items + 1] - starts[is_gate],
        )
        self._reach = [
            (extent + self._budgets[items]).max(initial=0) for extent in extents
        ]
        self._wide.look_for(self._symbols, ~is_gate)
        self._narrow.look_for(self._symbols, has_narrow[self._narrow.items])

    def __len__(self) -> int:
        return len(self._budgets)

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """For each text, map the index of every matching item to its minimum edit distance."""
        results = [{} for _ in texts]
        text, offsets = self._encode(texts)
        for segments, positions, segment_ids in self._hits(text):
            for size in GROUP_SIZES:
                passed = self._group_occurs(
                    segments, size, text, positions, segment_ids
                )
                positions = positions[passed]
                segment_ids = segment_ids[passed]
            rows = np.searchsorted(offsets, positions, "right") - 1
            items = segments.items[segment_ids]
            shifts = positions - segments.starts[segment_ids]
            for row, item, distance in self._matches(
                text, offsets, rows, items, shifts
            ):
                results[row][item] = min(distance, results[row].get(item, distance))
        return results

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated texts as 1-based alphabet indices (0 if unknown), with offsets."""
        table = np.zeros(_CODE_POINTS, np.min_scalar_type(len(self._alphabet)))
        table[self._alphabet] = np.arange(len(self._alphabet)) + 1
        padded = [f" {text} " for text in texts]
        return table[code_points("".join(padded))], offsets_from(list(map(len, padded)))

    def _hits(
        self, text: np.ndarray
    ) -> Iterator[tuple["_Pieces", np.ndarray, np.ndarray]]:
        yield from self._paired(self._wide, text, self._wide.hits(text))
        if len(gate_hits := self._gates.places(text)):
            before, after = self._reach
            nearby = np.flatnonzero(
                _interval_mask(gate_hits - before, gate_hits + after, len(text))
            )
            hits = (
                (nearby[positions], ids)
                for positions, ids in self._narrow.hits(text[nearby])
            )
            yield from self._paired(self._narrow, text, hits)

    def _paired(
        self,
        segments: "_Pieces",
        text: np.ndarray,
        hits: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple["_Pieces", np.ndarray, np.ndarray]]:
        """Yield batches of hits whose segment pair may match, using a cheap bitwise prefilter."""
        packed_items, packed_text, buffer = (
            pack_symbols(self._symbols),
            pack_symbols(text),
            [],
        )
        for positions, segment_ids in hits:
            starts, sides = segments.starts[segment_ids], segments.sides[segment_ids]
            lengths = segments.ends[segment_ids] - starts
            steps = (lengths + 8) * (sides > 0)
            adjacent = packed_items[starts + steps], packed_text[positions + steps]
            oriented = (
                np.where(sides < 0, symbols.byteswap(), symbols) for symbols in adjacent
            )
            passed = within_one_edit(*oriented, np.minimum(lengths, 7) * abs(sides))
            buffer.append([positions[passed], segment_ids[passed]])
            if sum(len(chunk) for chunk, _ in buffer) >= _HITS_PER_STEP:
                yield segments, *np.hstack(buffer)
                buffer = []
        if buffer:
            yield segments, *np.hstack(buffer)

    def _group_occurs(
        self, segments: "_Pieces", size: int, text: np.ndarray, *hits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits whose segment group also matches within its edit budget."""
        positions, segment_ids = hits
        first, last = segments.groups(segment_ids, size)
        text_starts = positions - segments.starts[segment_ids] + segments.starts[first]
        # An exact group match produces a hit for every segment. Deduplicate to verify it only once.
        _, unique_idx, inverse = np.unique(
            text_starts << 32 | first, return_index=True, return_inverse=True
        )
        first = first[unique_idx]
        last = last[unique_idx]
        text_starts = text_starts[unique_idx]
        starts = segments.starts[first]
        ends = segments.ends[last]
        max_edits = last - first
        windows = Spans(
            text,
            (text_starts - max_edits).clip(0),
            text_starts + ends - starts + max_edits,
        )
        return (
            infix_distances(Spans(self._symbols, starts, ends), windows) <= max_edits
        )[inverse]

    def _matches(
        self, text: np.ndarray, offsets: np.ndarray, *candidates: np.ndarray
    ) -> list[list[int]]:
        """Return (row, item, distance) per verified candidate. Nearby shifts share one window."""
        rows, items, shifts = candidates
        shifts = shifts - shifts % (self._budgets[items] + 1)
        ordered = np.array([rows, items, shifts])[
            :, np.lexsort([shifts, rows << 32 | items])
        ]
        rows, items, shifts = ordered[:, np.diff(ordered, prepend=-1).any(axis=0)]
        patterns = Spans(self._symbols, self._offsets[items], self._offsets[items + 1])
        max_edits = self._budgets[items]
        bounds = (offsets[rows], offsets[rows + 1])
        if self._whole:
            texts = Spans(text, *bounds)
            distances = [
                levenshtein_distance(patterns.one(i), texts.one(i))
                for i in range(len(rows))
            ]
        else:
            starts = patterns.starts + shifts - max_edits
            ends = patterns.ends + shifts + 2 * max_edits
            windows = Spans(text, starts.clip(*bounds), ends.clip(*bounds))
            distances = infix_distances(patterns, windows)
        return (
            np.array([rows, items, distances], int).T[distances <= max_edits].tolist()
        )


class _Pieces:
    """Segment ``starts``, ``ends`` and owning ``items``, built from one segmentation per item.

    ``sides`` locates the other segment in each pair: 1 if after, -1 if before, 0 if unpaired.
    """

    def __init__(self, segmentations: Sequence[Segmentation]):
        counts = [len(starts) for starts, _ in segmentations]
        self._firsts = offsets_from(counts)
        self.items = np.repeat(np.arange(len(segmentations), dtype=np.int32), counts)
        self.starts = np.concatenate(
            [starts for starts, _ in (_NO_SEGMENTS, *segmentations)], dtype=np.int32
        )
        self.ends = (
            self.starts
            + np.array([length for _, length in segmentations], np.int32)[self.items]
        )
        local_idx = np.arange(len(self.items)) - self._firsts[self.items]
        self.sides = np.where(
            local_idx % 2, -1, local_idx + 1 < np.repeat(counts, counts)
        ).astype(np.int8)

    def look_for(self, symbols: np.ndarray, mask: np.ndarray) -> None:
        """Index the segments selected by ``mask``. Only these are reported by ``hits``."""
        self._chosen = np.flatnonzero(mask).astype(np.int32)
        self._table = NgramTable(
            symbols, self.starts[mask], (self.ends - self.starts)[mask]
        )

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text positions and the ids of the segments that start there."""
        return (
            (positions, self._chosen[indices])
            for positions, indices in self._table.hits(text)
        )

    def groups(
        self, segment_ids: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's first and last segment. An item's last group takes the remainder."""
        start = self._firsts[self.items[segment_ids]]
        end = self._firsts[self.items[segment_ids] + 1]
        last_group_start = start + np.maximum((end - start) // size - 1, 0) * size
        first = np.minimum(segment_ids - (segment_ids - start) % size, last_group_start)
        return first, np.where(first == last_group_start, end, first + size) - 1


def _split_into_segments(
    starts: np.ndarray, ends: np.ndarray, count: int
) -> Segmentation:
    """Return the longest ``count`` equal-length segments that fit in the given intervals."""
    intervals = list(zip(starts.tolist(), ends.tolist()))
    for length in range(min((ends - starts).sum() // count, MAX_SEGMENT_LENGTH), 0, -1):
        positions = [
            i
            for start, end in intervals
            for i in range(start, end - length + 1, length)
        ]
        if len(positions) >= count:
            return np.array(positions[:count]), length
    return _NO_SEGMENTS


def _frequent_ngram_mask(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols in n-grams that occur far more often than expected by chance."""
    mask = np.zeros(len(symbols), bool)
    for length, hashes in ngram_hashes(symbols, FREQUENT_NGRAM_INTERVALS):
        cutoff = max(
            FREQUENT_NGRAM_COUNT, len(symbols) // FREQUENT_NGRAM_INTERVALS[length]
        )
        sorted_hashes = np.sort(hashes)
        if len(
            frequent := np.unique(
                sorted_hashes[cutoff:][
                    sorted_hashes[cutoff:] == sorted_hashes[:-cutoff]
                ]
            )
        ):
            is_start = (
                frequent.take(np.searchsorted(frequent, hashes), mode="clip") == hashes
            )
            for offset in range(length):
                mask[offset : offset + len(is_start)] |= is_start
    return mask


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any interval."""
    opened, closed = (
        np.bincount(pos.clip(0, size), minlength=size + 1) for pos in (starts, ends)
    )
    return np.cumsum(opened - closed)[:size] > 0

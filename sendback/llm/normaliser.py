"""SentencePiece text normalisation that tracks the source offset of each normalised byte.

Text is split left to right into *units*: the longest prefix that is a protected symbol or matches
a rule in the character map, falling back to a single character. Each unit is replaced, and every
byte of the replacement is aligned to the unit's first byte in the source.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sendback.llm.batches import concatenated_ranges

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

_SPACE = ord(" ")


class AlignedBytes(NamedTuple):
    """Bytes with a source offset for each, plus a final offset marking the end of the source."""

    data: np.ndarray
    origins: np.ndarray


class CharacterMap(NamedTuple):
    """A compiled character map: a byte-level double-array trie whose leaves index a string pool."""

    units: np.ndarray
    pool: np.ndarray

    @classmethod
    def parse(cls, blob: bytes) -> "CharacterMap":
        """Parse a model's blob: the trie size in bytes, the trie, then null-terminated strings."""
        trie_end = 4 + int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob[4:trie_end], "<u4").astype(np.int64)
        return cls(units, np.frombuffer(blob[trie_end:], np.uint8))

    def longest_matches(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Find the longest prefix match at each of ``starts`` in one vectorised trie traversal.

        The result has three rows: the match length (0 if there is no match), the offset of its
        replacement in the pool, and the length of that replacement.
        """
        matches = np.zeros((3, len(starts)), np.int64)
        if len(self.units) == 0:
            return matches
        active, depth = np.arange(len(starts)), 0
        children = np.full(len(starts), _child_offset(self.units[0]))
        while len(active):
            labels = data[starts[active] + depth]
            depth = depth + 1
            units = self.units[children ^ labels]
            children ^= labels ^ _child_offset(units)
            matched = units & 0x800000FF == labels
            has_rule = matched & (units & 0x100 > 0)
            matches[0, active[has_rule]] = depth
            matches[1, active[has_rule]] = self.units[children[has_rule]] & 0x7FFFFFFF
            can_advance = matched & (starts[active] + depth < len(data))
            active = active[can_advance]
            children = children[can_advance]
        terminators = np.flatnonzero(self.pool == 0)
        matches[2] = terminators[np.searchsorted(terminators, matches[1])] - matches[1]
        return matches


@dataclass(frozen=True)
class Normaliser:
    """The normalisation settings of a model.

    Attributes:
        characters: Replacement rules, such as NFKC. If empty, characters are left unchanged.
        protected: User-defined symbols that are exempt from the replacement rules.
        add_space: Prepend a space so that the first word is tokenized like any other.
        space_last: Append that space instead of prepending it.
        squeeze_spaces: Strip leading and trailing spaces, and collapse repeated ones.
        mark_spaces: Escape spaces as ``SPACE_MARK``.
    """

    characters: CharacterMap
    protected: tuple[bytes, ...] = ()
    add_space: bool = True
    space_last: bool = False
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    def normalise(self, text: bytes) -> AlignedBytes:
        """Normalise ``text``, which must be valid UTF-8."""
        if not text:
            return AlignedBytes(np.empty(0, np.uint8), np.zeros(1, np.int64))
        aligned, content_start = self._replaced(text)
        start = content_start if self.squeeze_spaces else 0
        needs_space = self.add_space and start < len(text)
        if self.squeeze_spaces:
            aligned = _collapse_spaces(aligned)
        if needs_space and not self.space_last:
            aligned = _insert_space(aligned, 0, start)
        if self.mark_spaces:
            aligned = _escape_spaces(aligned)
        if self.squeeze_spaces:
            aligned = _strip_trailing_spaces(
                aligned, SPACE_MARK if self.mark_spaces else b" "
            )
        if needs_space and self.space_last:
            aligned = _insert_space(aligned, len(aligned.data), aligned.origins[-1])
            return _escape_spaces(aligned) if self.mark_spaces else aligned
        return aligned

    def _replaced(self, text: bytes) -> tuple[AlignedBytes, int]:
        """Replace all units; also return the offset of the first not mapped to a single space."""
        data = np.frombuffer(text, np.uint8)
        pool = self.characters.pool
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        if len(pool) == 0 and not self.protected:
            content_start = len(text) - len(text.lstrip(b" "))
            return (
                AlignedBytes(data, np.append(starts.repeat(widths), len(data))),
                content_start,
            )

        # A unit with no rule maps to itself, read from a copy of the text appended to the pool.
        rules = self.characters.longest_matches(data, starts)
        for start, length in self._protected_spans(text):
            index = np.searchsorted(starts, start)
            rules[0, index], widths[index] = 0, length
        units = np.where(rules[0] > 0, rules, [widths, len(pool) + starts, widths])
        selected = _greedy_cover(starts, units[0])
        buffer = np.concatenate([pool, data])
        starts, (_, offsets, sizes) = starts[selected], units[:, selected]
        origins = np.append(starts.repeat(sizes), len(data))
        content_start = starts[(sizes != 1) | (buffer[offsets] != _SPACE)].min(
            initial=len(data)
        )
        return (
            AlignedBytes(buffer[concatenated_ranges(offsets, sizes)], origins),
            content_start,
        )

    def _protected_spans(self, text: bytes) -> list[tuple[int, int]]:
        if not self.protected:
            return []
        patterns = map(re.escape, sorted(self.protected, key=len, reverse=True))
        matches = re.finditer(b"(?=(%s))" % b"|".join(patterns), text)
        return [(match.start(), len(match[1])) for match in matches]


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _greedy_cover(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the units selected by a greedy left-to-right scan.

    Only multi-character units can cause later units to be skipped.
    """
    selected = np.ones(len(starts), bool)
    next_index = np.searchsorted(starts, starts + lengths)
    for index in np.flatnonzero(next_index > np.arange(1, len(starts) + 1)):
        if selected[index]:
            selected[index + 1 : next_index[index]] = False
    return selected


def _collapse_spaces(aligned: AlignedBytes) -> AlignedBytes:
    """Drop leading spaces and spaces that continue a run started in an earlier unit."""
    data, origins = aligned
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | ((run_start > 0) & (origins[run_start] == origins[:-1]))
    return AlignedBytes(data[keep_mask], origins[np.append(keep_mask, True)])


def _insert_space(aligned: AlignedBytes, index: int, origin: int) -> AlignedBytes:
    data, origins = aligned
    return AlignedBytes(
        np.insert(data, index, _SPACE), np.insert(origins, index, origin)
    )


def _escape_spaces(aligned: AlignedBytes) -> AlignedBytes:
    data, origins = aligned
    widths = np.append(np.where(data == _SPACE, len(SPACE_MARK), 1), 1)
    escaped = np.frombuffer(data.tobytes().replace(b" ", SPACE_MARK), np.uint8)
    return AlignedBytes(escaped, origins.repeat(widths))


def _strip_trailing_spaces(aligned: AlignedBytes, space: bytes) -> AlignedBytes:
    length = len(aligned.data.tobytes().decode().rstrip(space.decode()).encode())
    return AlignedBytes(aligned.data[:length], aligned.origins[: length + 1])

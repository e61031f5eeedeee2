"""Detect short license notices in documents, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every
occurrence contains an exact seed match. One Aho-Corasick pass finds all seeds, and only a small window around
each hit is verified with the ``regex`` library's bounded-error matching.

Texts and notices are normalized to words: A-Z is lower-cased, and each run of non-alphanumeric ASCII
characters becomes one space. Matches start and end on word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerrisk.llm.batches import (
    SPACE,
    WORD_BYTE_TABLE,
    normalize_words,
    iter_text_slices,
)
from ledgerrisk.llm.frames import sanitize_text, with_struct_fields


class Notice(NamedTuple):
    """A license phrase, its label, and the maximum edit distance allowed for a match.

    ``look_alikes`` lists lower-case prefixes to exclude: they are within that distance but mean something else.
    """

    label: str
    phrase: str
    max_edits: int = 0
    look_alikes: tuple[str, ...] = ()


class Match(NamedTuple):
    """An occurrence of a notice. Word indices and code point offsets are zero-based, and ``end`` is exclusive."""

    first_word: int
    last_word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


# Distinctive phrases of common licenses. Phrases within a few edits of another license require an exact match.
NOTICES = (
    Notice("agpl", "affero general public license", 3),
    Notice("apache", "apache license version", 3),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "spdx license identifier apache"),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 1),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "general public license", 2),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("isc", "permission to use copy modify and or distribute this software", 6),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit"),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice(
        "reserved",
        "all rights reserved",
        2,
        ("all flights", "all lights", "all nights", "all sights"),
    ),
)

_MATCH_TYPE = pa.struct(
    {
        name: pa.string() if field_type is str else pa.int64()
        for name, field_type in Match.__annotations__.items()
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


class NoticeScanner:
    """Finds notices by exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        phrases = _iter_normalized_texts(
            pa.array([notice.phrase for notice in notices], pa.string())
        )
        self._notices = sorted(
            {
                notice._replace(phrase=phrase.strip(" "))
                for notice, phrase in zip(notices, phrases)
            }
        )
        if not notices or any(
            not 0 <= notice.max_edits < len(notice.phrase) for notice in self._notices
        ):
            raise ValueError(
                "give at least one notice, each with more characters than edits"
            )
        self._patterns = [
            [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits, _ in self._notices
        ]
        entries_by_seed = defaultdict(list)
        for notice_id, (_, phrase, max_edits, _) in enumerate(self._notices):
            for seed_start, seed_end in pairwise(
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ):
                entries_by_seed[phrase[seed_start:seed_end]].append(
                    (notice_id, seed_end)
                )
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Match]]]:
        """Yield the word count and the matches, ordered by position, for each non-null text."""
        for row, normalized in enumerate(_iter_normalized_texts(texts)):
            occurrences = sorted(self._occurrences(normalized))
            yield normalized.count(" ") - 1, (
                _resolve_match_offsets(occurrences, normalized, texts[row].as_py())
                if occurrences
                else []
            )

    def _occurrences(self, normalized: str) -> Iterator[tuple[int, int, Notice, int]]:
        """Yield the offsets of the spaces around each occurrence, with its notice and edit count.

        A fuzzy match is dropped if it overlaps a better match of the same notice.
        """
        candidates = {
            (notice_id, end + 1 - seed_end)
            for end, entries in self._seeds.iter(normalized)
            for notice_id, seed_end in entries
        }
        verified = {
            match
            for notice_id, start in candidates
            for match in self._verified(normalized, notice_id, start)
        }
        covered = defaultdict(set)
        for edits, span_start, span_end, notice_id in sorted(verified):
            if not edits or covered[notice_id].isdisjoint(range(span_start, span_end)):
                covered[notice_id].update(range(span_start, span_end))
                yield span_start, span_end, self._notices[notice_id], edits

    def _verified(
        self, normalized: str, notice_id: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the match with the fewest edits at each word starting within ``max_edits`` characters of ``start``."""
        _, phrase, max_edits, excluded_prefixes = self._notices[notice_id]
        for span_start in range(max(start - max_edits - 1, 0), start + max_edits):
            window = normalized[span_start : span_start + len(phrase) + max_edits + 2]
            may_match = window.startswith(" ") and not window.startswith(
                excluded_prefixes, 1
            )
            if may_match and self._patterns[notice_id][-1].match(window):
                attempts = enumerate(
                    pattern.match(window) for pattern in self._patterns[notice_id]
                )
                yield next(
                    (edits, span_start, span_start + match.end() - 1, notice_id)
                    for edits, match in attempts
                    if match
                )


def _iter_normalized_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as normalized words separated by single spaces, with a leading and a trailing space."""
    data, offsets = normalize_words(texts)
    return (
        " " + data[start:end].tobytes().decode() for start, end in pairwise(offsets)
    )


def _resolve_match_offsets(
    occurrences: list[tuple[int, int, Notice, int]], normalized: str, text: str
) -> list[Match]:
    """Map offsets in the normalized text to word indices and code point offsets in the original text."""
    space_offsets = np.flatnonzero(
        np.frombuffer(normalized.encode("utf-32-le"), "<u4") == SPACE
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (
        np.frombuffer(WORD_BYTE_TABLE, np.uint8)[np.minimum(code_points, 128)] != SPACE
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    matches = []
    for span_start, span_end, (label, phrase, *_), edits in occurrences:
        start_word, end_word = np.searchsorted(
            space_offsets, [span_start, span_end]
        ).tolist()
        matches.append(
            Match(
                start_word,
                end_word - 1,
                int(starts[start_word]),
                int(ends[end_word - 1]),
                label,
                phrase,
                edits,
            )
        )
    return matches


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``notices`` (every ``Match`` in ``text``), ``licenses`` and ``license_score``.

    ``licenses`` holds the sorted distinct labels. The score is 1 - edits / phrase length for the best match,
    or 0 if there is none. A null or empty text has no words and no notices. No shuffle is required.
    """
    scanner = NoticeScanner(notices)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(list(scanner.scan(texts)), _RESULT_TYPE)

    return with_struct_fields(docs, scan_udf(sanitize_text())).withColumns(
        {
            "licenses": F.expr("sort_array(array_distinct(notices.label))"),
            "license_score": F.expr(
                "coalesce(array_max(transform(notices, m -> 1 - m.edits / length(m.phrase))), 0D)"
            ),
        }
    )

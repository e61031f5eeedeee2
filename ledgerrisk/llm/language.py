"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's sample. With c phrases and a
sample of m bytes, c * log2(m) estimates the text's encoding cost in bits, and the language with the lowest
cost is predicted. A suffix automaton of the sample finds the longest matches in one step per byte.

Texts and samples are lower-cased, and every run of ASCII characters other than letters becomes one space.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.llm.batches import (
    WORD_BYTE_TABLE,
    RaggedArray,
    broadcast_model,
    sizes_to_offsets,
    normalize_words,
    iter_text_slices,
)
from ledgerrisk.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"
SAMPLE_BYTES = 48_000
SAMPLE_TEXTS = 512
MAX_LANGUAGES = 500
MAX_MODEL_BYTES = 2**29
# Block size for vectorized parsing. The result is identical to parsing the whole text sequentially.
BLOCK_BYTES = 512
# Scores use the average cost of this many bytes (about one word), so they are independent of text length.
SCORED_BYTES = 8

_WARMUP_BYTES = 256
_PASSAGE_CHARS = 200
_LETTER_BYTE_TABLE = WORD_BYTE_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
# Never occurs in UTF-8, so it is safe for padding a text's last block.
_PADDING = 0xFF
_UNSEEN_SYMBOL, _PADDING_SYMBOL = 0, 1


class Automaton(NamedTuple):
    """A language's suffix automaton, with fallback transitions that start a new phrase on a mismatch.

    ``symbols`` maps bytes to the columns of ``moves``, a flattened transition table storing states as row offsets.
    Row 0 is the root. The next ``width`` rows are entered on the first byte of a phrase, and only then.
    """

    lang: str
    sample_bytes: int
    symbols: bytes
    width: int
    moves: np.ndarray


def build_automaton(lang: str, sample: bytes) -> Automaton:
    """Build an ``Automaton`` that accepts the substrings of ``sample``."""
    columns = {
        byte: column
        for column, byte in enumerate(sorted(set(sample)), _PADDING_SYMBOL + 1)
    }
    symbols = bytes(
        (columns | {_PADDING: _PADDING_SYMBOL}).get(byte, _UNSEEN_SYMBOL)
        for byte in range(256)
    )
    width = len(columns) + 2
    root, *non_root_states = states = _build_suffix_automaton(sample.translate(symbols))
    phrase_start_states = [
        states[root[symbol]] if symbol in root else {} for symbol in range(width)
    ]
    transition_table = np.tile(
        np.arange(1, width + 1, dtype=np.int32), (width + len(states), 1)
    )
    for row, transitions in enumerate(phrase_start_states + non_root_states, 1):
        for symbol, target in transitions.items():
            transition_table[row, symbol] = target + width
    # Send padding to an arbitrary state that does not start a phrase.
    transition_table[:, _PADDING_SYMBOL] = width + 1
    return Automaton(
        lang, len(sample), symbols, width, transition_table.ravel() * np.int32(width)
    )


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions, one symbol at a time (Blumer et al., 1985). State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Lower-case texts and collapse each run of ASCII non-letters into one space."""
    return normalize_words(pc.utf8_lower(texts), _LETTER_BYTE_TABLE)


def count_phrases(automata: Sequence[Automaton], texts: RaggedArray) -> np.ndarray:
    """Return the phrase count for each text (row) and language (column)."""
    block_offsets = sizes_to_offsets(-(-texts.sizes // BLOCK_BYTES))
    padded = np.full(block_offsets[-1] * BLOCK_BYTES, _PADDING, np.uint8)
    for offset, start, end in zip(
        block_offsets * BLOCK_BYTES, texts.offsets, texts.offsets[1:]
    ):
        padded[offset : offset + end - start] = texts.values[start:end]
    blocks = RaggedArray(padded.reshape(-1, BLOCK_BYTES), block_offsets)
    per_block_counts = (
        _count_phrases_per_block(automaton, blocks) for automaton in automata
    )
    return np.column_stack(
        [
            np.diff(sizes_to_offsets(counts)[block_offsets])
            for counts in per_block_counts
        ]
    )


def _count_phrases_per_block(automaton: Automaton, blocks: RaggedArray) -> np.ndarray:
    """Count the phrases that start in each block, resuming from the previous block's end state.

    Greedy parses converge quickly from any starting point, so a block's trailing bytes nearly always predict that state.
    Blocks with a mispredicted start state are reparsed, taking the first such block of each text per iteration.
    """
    text_indices = blocks.owners
    continuations = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    start_states = np.zeros(len(text_indices), np.int32)
    start_states[continuations], _ = _parse(
        automaton,
        blocks.values[continuations - 1, -_WARMUP_BYTES:],
        start_states[continuations],
    )
    end_states, phrase_counts = _parse(automaton, blocks.values, start_states)
    while len(
        mismatched := continuations[
            start_states[continuations] != end_states[continuations - 1]
        ]
    ):
        to_reparse = mismatched[
            np.unique(text_indices[mismatched], return_index=True)[1]
        ]
        start_states[to_reparse] = end_states[to_reparse - 1]
        end_states[to_reparse], phrase_counts[to_reparse] = _parse(
            automaton, blocks.values[to_reparse], start_states[to_reparse]
        )
    return phrase_counts


def _parse(
    automaton: Automaton, rows: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end state of each row of bytes and the number of phrases that start in it."""
    phrase_counts = np.zeros_like(states)
    for symbols in np.frombuffer(
        rows.T.tobytes().translate(automaton.symbols), np.uint8
    ).reshape(rows.T.shape):
        states = automaton.moves.take(states + symbols)
        phrase_counts += states <= automaton.width**2
    return states, phrase_counts


def fit_languages(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    sample_texts: int = SAMPLE_TEXTS,
) -> list[Automaton]:
    """Fit one automaton per ``lang`` value from ``text``. Rows with a null language or no letters are ignored.

    Each language's sample is limited to ``sample_bytes`` of short passages from at most ``sample_texts`` distinct
    texts. Both texts and passages are sampled by hash, so duplicates and partitioning do not affect the result.
    """
    valid_df = (
        labelled_df.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .withColumn("ticket", F.xxhash64("text"))
    )
    min_hashes_df = valid_df.groupBy("lang", F.pmod("ticket", F.lit(sample_texts))).agg(
        F.min("ticket").alias("ticket")
    )
    sampled_keys = (
        min_hashes_df.select("lang", "ticket")
        .limit(MAX_LANGUAGES * sample_texts + 1)
        .toArrow()
    )
    if len(sampled_keys["lang"].unique()) > MAX_LANGUAGES:
        raise UnusableDataError(f"the labels name more than {MAX_LANGUAGES} languages")
    passages_df = (
        valid_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(sampled_keys)),
            ["lang", "ticket"],
            "left_semi",
        )
        .select(
            "lang",
            F.explode(
                F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
            ).alias("text"),
        )
        .filter(F.col("text").rlike(r"\p{L}"))
        .distinct()
    )
    window = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    samples_df = (
        passages_df.withColumn(
            "earlier",
            F.sum(F.octet_length("text")).over(window) - F.octet_length("text"),
        )
        .filter(F.col("earlier") < sample_bytes)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("text")))
    )
    automata = []
    for lang, texts in sorted(samples_df.collect()):
        automata.append(
            build_automaton(lang, normalize_letters(pa.array(texts)).values.tobytes())
        )
        if sum(automaton.moves.nbytes for automaton in automata) > MAX_MODEL_BYTES:
            raise UnusableDataError(
                "the automata are too large to broadcast; lower sample_bytes"
            )
    return automata


def identify_languages(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``bits_per_byte``, computed from ``text`` alone without a shuffle.

    The score is the predicted language's normalized weight, where each weight is 2 ** -(bits per ``SCORED_BYTES`` of
    text), so mixed and garbled texts score low. Ties go to the language that sorts first. Texts that are null or have
    no letters get ``und``, score 0 and null bits, as do all texts when ``automata`` is empty.
    """
    broadcast_automata = broadcast_model(
        docs.sparkSession, sorted(automata, key=lambda automaton: automaton.lang)
    )

    @F.arrow_udf("lang_pred string, lang_score double, bits_per_byte double")
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _identify_batch(broadcast_automata.value, texts)

    return with_struct_fields(docs, identify_udf(sanitize_text()))


def _identify_batch(automata: Sequence[Automaton], texts: pa.Array) -> pa.Array:
    is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    normalized = normalize_letters(texts)
    bits = np.zeros((len(texts), 1))
    if automata:
        bits = count_phrases(automata, normalized) * np.log2(
            [automaton.sample_bytes for automaton in automata]
        )
    bits = bits / np.maximum(normalized.sizes, 1)[:, None]
    min_bits = bits.min(axis=1)
    languages = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    columns = {
        "lang_pred": languages.take(
            np.where(is_identifiable, bits.argmin(axis=1), len(automata))
        ),
        "lang_score": pa.array(
            is_identifiable
            / np.exp2(SCORED_BYTES * (min_bits[:, None] - bits)).sum(axis=1)
        ),
        "bits_per_byte": pa.array(min_bits, mask=~is_identifiable),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))

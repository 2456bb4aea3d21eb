"""Token windows over verbatim text and over templates with typed placeholders for parameters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import (
    Tokens,
    holds,
    split_batches,
    split_tokens,
    hash_strings,
)

# A slot is the hash of its value, with its type in the two lowest bits. A plain word has slot 0.
WORD, NUMBER, UNIT, NAME = range(4)

# Bit offsets into a window's hash, one for each Bloom filter probe.
PROBE_SHIFTS = (0, 18, 36)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and other measures, without a plural s.
_UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile acre hectare
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    mph kph kmh knot
    cent dollar euro yen yuan rupee peso usd eur gbp
    % percent ° degree celsius fahrenheit kelvin calorie joule watt kw kwh volt kb mb gb tb
""".split()

# English words that are capitalised at the start of a sentence but are not proper nouns.
_SENTENCE_STARTERS = """
    a after an and as at before but by calculate does during each every find for from given he her
    his how i if in is it its later now of on she since so suppose that the their then there these
    they this to today we what when where which while who why with yesterday you
""".split()

# Punctuation is ignored, except for currency, percent, degree and arithmetic symbols.
_CONTENT_TOKEN_PATTERN = r"^[\pL\pN\p{Sc}%°+=<>^×÷]"

# Windows with fewer plain words, such as table rows, are too generic to identify their source.
_MIN_PLAIN_WORDS = 2


@dataclass(frozen=True)
class _TextView:
    """A verbatim or templated view of texts, with per-token match ``keys`` and their ``slots``."""

    templated: bool
    tokens: Tokens
    keys: np.ndarray
    slots: np.ndarray

    def windows(
        self, starts: np.ndarray, widths: np.ndarray, hashes: np.ndarray
    ) -> dict:
        return {
            "templated": np.full(len(starts), self.templated),
            "window": hashes.view(np.int64),
            "at": self.tokens.locate(starts)[1],
            "slots": arrays.to_list_array(
                self.slots[arrays.concat_ranges(starts, widths)], widths
            ),
        }


def _classify_tokens(
    original: pa.Array, lowercase: pa.Array, singular: pa.Array
) -> np.ndarray:
    def is_in(tokens: pa.Array, word_list: list[str]) -> np.ndarray:
        return holds(pc.is_in(tokens, pa.array(word_list)))

    initials = pc.utf8_slice_codeunits(original, 0, 1)
    is_number = holds(pc.utf8_is_numeric(initials)) | is_in(lowercase, _NUMBER_WORDS)
    is_currency = holds(pc.match_substring_regex(initials, r"\p{Sc}"))
    is_unit = is_currency | is_in(lowercase, _UNITS) | is_in(singular, _UNITS)
    is_name = holds(pc.utf8_is_upper(initials)) & ~is_in(lowercase, _SENTENCE_STARTERS)
    return np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD).astype(
        np.uint8
    )


def _iter_text_views(texts: pa.Array) -> Iterator[_TextView]:
    """Yield the lowercased verbatim view, then the templated view.

    Adjacent parameter tokens of the same type are merged into a single slot.
    """
    tokens = split_tokens(texts)
    is_content = holds(
        pc.match_substring_regex(tokens.vocabulary, _CONTENT_TOKEN_PATTERN)
    )
    follows_gap = np.roll(~is_content[tokens.ids], 1)[is_content[tokens.ids]]
    tokens = tokens.where(is_content[tokens.ids])
    lowercase = pc.utf8_lower(tokens.vocabulary)
    hashes = hash_strings(lowercase)
    yield _TextView(
        False, tokens, hashes[tokens.ids], np.zeros(len(tokens.ids), np.int64)
    )

    singular = pc.ascii_rtrim(lowercase, "s")
    types = _classify_tokens(tokens.vocabulary, lowercase, singular)
    hashes[types == UNIT] = hash_strings(singular.filter(types == UNIT))
    types = types[tokens.ids]
    hashes = hashes[tokens.ids]
    is_start = (types == WORD) | (types != np.roll(types, 1)) | follows_gap
    is_start[tokens.offsets[:-1][tokens.lengths > 0]] = True
    slot_starts = np.flatnonzero(is_start)
    types = types[slot_starts]
    values = hashes[slot_starts]
    np.add.at(
        values,
        slot_starts.searchsorted(np.flatnonzero(~is_start)) - 1,
        hashes[~is_start],
    )
    placeholders = arrays.mix64(np.arange(NAME + 1))
    keys = np.where(types == WORD, values, placeholders[types])
    slots = np.where(types == WORD, 0, values << 2 | types).view(np.int64)
    yield _TextView(True, tokens.where(is_start), keys, slots)


def item_windows(
    batches: Iterable[pa.RecordBatch], width: int, min_width: int
) -> Iterator[pa.RecordBatch]:
    """The windows of benchmark items. An item that is shorter than a window is one."""
    for chunk in split_batches(batches):
        for view in _iter_text_views(chunk["text"]):
            lengths = view.tokens.lengths
            counts = np.maximum(lengths - width + 1, lengths >= min_width)
            starts = arrays.concat_ranges(view.tokens.offsets[:-1], counts)
            items = arrays.parent_indices(counts)
            widths = np.minimum(lengths, width)[items]
            n_plain = arrays.lengths_to_offsets(view.slots == 0)
            is_eligible = n_plain[starts + widths] - n_plain[starts] >= _MIN_PLAIN_WORDS
            starts = starts[is_eligible]
            items = items[is_eligible]
            widths = widths[is_eligible]
            hashes = arrays.hash_spans(view.keys, starts, widths)
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(items),
                    "item_tokens": lengths[items],
                    **view.windows(starts, widths, hashes),
                }
            )


def document_windows(
    batches: Iterable[pa.RecordBatch], widths: Sequence[int], bloom: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield document windows of the given widths that pass the benchmark's Bloom filter."""
    for chunk in split_batches(batches):
        for view in _iter_text_views(chunk["text"]):
            for width in widths:
                starts = view.tokens.window_starts(width)
                hashes = arrays.hash_spans(view.keys, starts, width)
                for shift in PROBE_SHIFTS:
                    bits = (hashes.view(np.int64) >> shift) & (64 * len(bloom) - 1)
                    hits = np.flatnonzero((bloom[bits >> 6] >> (bits & 63)) & 1)
                    starts, hashes = starts[hits], hashes[hits]
                yield pa.record_batch(
                    {
                        "row": chunk["row"].take(view.tokens.locate(starts)[0]),
                        **view.windows(starts, np.full(len(starts), width), hashes),
                    }
                )

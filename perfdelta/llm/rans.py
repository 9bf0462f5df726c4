"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbols are split into blocks. Within a block, symbol ``i`` belongs to lane ``i % LANES``; each lane has its
own state, and all lanes share one stream of 32-bit words. A block's *checkpoint* stores its stream offset
and lane states, so each block can be decoded independently. Coding is vectorized across blocks: each
NumPy step processes one symbol per lane.
"""

import zlib
from typing import NamedTuple

import numpy as np

from perfdelta.llm.batches import sizes_to_offsets

PRECISION = 20
"""Frequencies sum to ``2 ** PRECISION``."""

LANES = 32
STEPS = 1024
BLOCK_SYMBOLS = LANES * STEPS

CHECKPOINT = np.dtype(
    [
        ("offset", "<u4"),
        ("n_symbols", "<u4"),
        ("crc32", "<u4"),
        ("states", "<i8", LANES),
    ]
)
WORD = np.dtype("<u4")

_TOTAL = 1 << PRECISION
_WORD_BITS = 32
_STATE_BITS = 63
_LOWEST_STATE = 1 << (_STATE_BITS - _WORD_BITS)


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum validation."""


class EncodedBlocks(NamedTuple):
    """Encoded symbols: one ``CHECKPOINT`` per block, and the stream of words."""

    checkpoints: np.ndarray
    words: np.ndarray


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize symbol counts to a frequency table, giving each observed symbol a frequency of at least 1."""
    observed = counts > 0
    if observed.sum() > _TOTAL:
        raise ValueError(f"a frequency table holds at most {_TOTAL} symbols")
    frequencies = observed + (
        counts / max(counts.sum(), 1) * (_TOTAL - observed.sum())
    ).astype(np.int64)
    if observed.any():
        frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
    return frequencies


def encode(symbols: np.ndarray, frequencies: np.ndarray) -> EncodedBlocks:
    """Encode a non-empty array of symbols, each of which must have a nonzero frequency."""
    if symbols.max() >= len(frequencies) or not frequencies[symbols].all():
        raise ValueError("a symbol is missing from the frequency table")
    blocks = np.split(symbols, range(BLOCK_SYMBOLS, len(symbols), BLOCK_SYMBOLS))
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    grid = np.full(
        (len(blocks), _step_count(len(blocks[0])), LANES), len(frequencies), np.int32
    )
    grid.reshape(-1)[: len(symbols)] = symbols
    padded_freqs = np.append(frequencies, _TOTAL)
    cum_freqs = np.append(sizes_to_offsets(frequencies)[:-1], 0)

    states = np.full((len(blocks), LANES), _LOWEST_STATE, np.int64)
    words = np.empty(grid.shape, WORD)
    emitted = np.empty(grid.shape, bool)
    for step in reversed(range(grid.shape[1])):
        freqs = padded_freqs.take(grid[:, step])
        needs_renorm = states >> (_STATE_BITS - PRECISION) >= freqs
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> (needs_renorm * _WORD_BITS), freqs)
        states = (quotient << PRECISION) + remainder + cum_freqs.take(grid[:, step])

    checkpoints = np.empty(len(blocks), CHECKPOINT)
    checkpoints["offset"] = sizes_to_offsets(emitted.sum(axis=(1, 2)))[:-1]
    checkpoints["n_symbols"] = [len(block) for block in blocks]
    checkpoints["crc32"] = [_checksum(block) for block in blocks]
    checkpoints["states"] = states
    return EncodedBlocks(checkpoints, words[emitted])


def decode(blocks: EncodedBlocks, frequencies: np.ndarray) -> np.ndarray:
    """Decode the blocks whose checkpoints are given, which may be any non-empty subset."""
    checkpoints = blocks.checkpoints
    words = np.append(blocks.words, 0).astype(np.int64)
    slot_to_symbol = np.repeat(np.arange(len(frequencies), dtype=WORD), frequencies)
    cum_freqs = sizes_to_offsets(frequencies)

    states = checkpoints["states"]
    last_offsets = checkpoints["offset"].astype(np.int64)[:, None] - 1
    grid = np.empty(
        (len(checkpoints), _step_count(int(checkpoints["n_symbols"].max())), LANES),
        WORD,
    )
    for step in range(grid.shape[1]):
        slots = states & (_TOTAL - 1)
        grid[:, step] = symbols = slot_to_symbol.take(slots)
        states = (
            frequencies.take(symbols) * (states >> PRECISION)
            + slots
            - cum_freqs.take(symbols)
        )
        needs_renorm = states < _LOWEST_STATE
        offsets = last_offsets + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(offsets, mode="clip"),
            states,
        )
        last_offsets = offsets[:, -1:]

    decoded = [
        block.reshape(-1)[:size] for block, size in zip(grid, checkpoints["n_symbols"])
    ]
    if [_checksum(block) for block in decoded] != checkpoints["crc32"].tolist():
        raise CorruptBlockError("a block's checksum does not match its symbols")
    return np.concatenate(decoded)


def _step_count(n_symbols: int) -> int:
    return min(-(-n_symbols // LANES), STEPS)


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, WORD))

"""Suffix automata (Blumer et al., 1985) and greedy parsing of texts into substrings of an exemplar."""

import numpy as np

EDGE = np.dtype([("source", "<i4"), ("symbol", "u1"), ("target", "<i4")])

PADDING = 0
"""The symbol used to pad lanes. It is never part of a phrase and must not appear in an exemplar."""


def build_automaton(exemplar: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton, whose paths from state 0 are the substrings of ``exemplar``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in exemplar:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = suffix_links[target]
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ],
        EDGE,
    )


def count_phrases(edges: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the greedy longest-match phrases in each column of ``lanes``. An unknown symbol counts as one phrase.

    The automaton is flattened into a transition table in which missing edges restart at the root. Each entry is
    twice the next state's row offset, plus 1 if the transition starts a phrase, so each symbol needs one lookup.
    """
    alphabet = np.union1d(edges["symbol"], [PADDING])
    width = len(alphabet) + 1
    symbol_to_column = np.full(256, len(alphabet), np.int32)
    symbol_to_column[alphabet] = np.arange(len(alphabet))

    is_root_edge = edges["source"] == 0
    columns = symbol_to_column[edges["symbol"]]
    entries = edges["target"] * (2 * width) + is_root_edge
    root_row = np.ones(width, np.int32)
    root_row[symbol_to_column[PADDING]] = 0
    root_row[columns[is_root_edge]] = entries[is_root_edge]
    transition_table = np.tile(root_row, edges["target"].max(initial=0) + 1)
    transition_table[edges["source"] * width + columns] = entries

    entry = np.zeros(lanes.shape[1], np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int32)
    for symbols in lanes:
        entry = transition_table.take((entry >> 1) + symbol_to_column.take(symbols))
        phrase_counts += entry & 1
    return phrase_counts

"""Compile regular expressions to a byte-level DFA and run vectorized scans with it."""

import re
from collections.abc import Iterator, Sequence
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np

MAX_STATES = 100_000
MAX_PATTERNS = 63
LANE_BYTES = 256
START_STATE = 0

ALL_BYTES = frozenset(range(256))
CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


class Automaton(NamedTuple):
    """A minimal DFA whose initial state is ``START_STATE``."""

    byte_class: (
        np.ndarray
    )  # indexed by byte; bytes that no pattern distinguishes share a class
    transitions: np.ndarray  # indexed by state and byte class
    accepts: np.ndarray  # indexed by state; bit i is set if the state accepts pattern i


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, stored as bitmasks."""

    first: int = 0
    last: int = 0
    optional: bool = True


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


class _GlushkovNFA:
    """A Glushkov NFA, with one state per byte set in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.byte_sets: list[frozenset[int]] = []
        self.follow: list[int] = []

    def add(self, pattern: str) -> _Fragment:
        parsed = _parser.parse(pattern.encode())
        return self._sequence(parsed, parsed.state.flags)

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
                combined.optional and fragment.optional,
            )
        return combined

    def _sequence(self, items, flags: int) -> _Fragment:
        fragments = [self._item(opcode, operand, flags) for opcode, operand in items]
        return self._chain(fragments[::-1] if self.backwards else fragments)

    def _item(self, opcode, operand, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = operand
            return self._sequence(items, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            first, last, optional = zip(
                *[self._sequence(items, flags) for items in operand[1]]
            )
            return _Fragment(sum(first), sum(last), any(optional))
        if opcode is syntax.MAX_REPEAT:
            n_min, n_max, items = operand
            unbounded = n_max is syntax.MAXREPEAT
            count = max(n_min, 1) if unbounded else n_max
            copies = [self._sequence(items, flags) for _ in range(count)]
            if unbounded:
                self._link(copies[-1].last, copies[-1].first)
            return self._chain(
                copies[:n_min] + [c._replace(optional=True) for c in copies[n_min:]]
            )
        position_bit = 1 << len(self.follow)
        self.byte_sets.append(_to_byte_set(opcode, operand, flags))
        self.follow.append(0)
        return _Fragment(position_bit, position_bit, False)


def _to_byte_set(opcode, operand, flags: int) -> frozenset[int]:
    if opcode is syntax.LITERAL:
        return _to_byte_set(syntax.RANGE, (operand, operand), flags)
    if opcode is syntax.NOT_LITERAL:
        return ALL_BYTES - _to_byte_set(syntax.LITERAL, operand, flags)
    if opcode is syntax.RANGE:
        members = bytes(range(operand[0], operand[1] + 1))
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(CATEGORIES[operand], bytes(range(256)))))
    if opcode is syntax.ANY:
        return ALL_BYTES if flags & re.DOTALL else ALL_BYTES - {ord("\n")}
    if opcode is syntax.IN:
        negated = operand[0][0] is syntax.NEGATE
        members = frozenset().union(
            *[_to_byte_set(*item, flags) for item in operand[negated:]]
        )
        return ALL_BYTES - members if negated else members
    raise ValueError(
        f"Patterns may not use anchors, lookarounds, references or laziness: {opcode}."
    )


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile the patterns into one DFA over UTF-8 bytes by subset construction and minimisation.

    With ``anywhere``, matching is unanchored, so a match may start at any byte. With ``backwards``,
    the DFA reads a match from its last byte to its first.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    start_mask = sum(fragment.first for fragment in fragments)
    class_ids: dict[int, int] = {}
    byte_class = np.empty(256, np.uint16)
    for byte in range(256):
        class_mask = sum(
            1 << i for i, byte_set in enumerate(nfa.byte_sets) if byte in byte_set
        )
        byte_class[byte] = class_ids.setdefault(class_mask, len(class_ids))

    # A DFA state is the set of NFA positions that may have consumed the last byte (initially None).
    subsets: list[int | None] = [None]
    state_ids = {None: START_STATE}
    transitions = []
    accepts = []
    for subset in subsets:
        next_mask = start_mask if anywhere or subset is None else 0
        for position in _iter_set_bits(subset or 0):
            next_mask |= nfa.follow[position]
        for target in {
            next_mask & class_mask for class_mask in class_ids
        } - state_ids.keys():
            state_ids[target] = len(subsets)
            subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; scan them in groups."
            )
        transitions.append(
            [state_ids[next_mask & class_mask] for class_mask in class_ids]
        )
        accept_flags = [
            f.optional if subset is None else f.last & subset for f in fragments
        ]
        accepts.append(
            sum(1 << i for i, accepted in enumerate(accept_flags) if accepted)
        )
    return Automaton(
        byte_class, *_minimise(np.array(transitions), np.array(accepts, np.int64))
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement."""
    group_ids, n_groups = accepts, 0
    while True:
        seen: dict[bytes, int] = {}
        signatures = np.column_stack([group_ids, group_ids[transitions]])
        group_ids = np.array(
            [seen.setdefault(row.tobytes(), len(seen)) for row in signatures]
        )
        if len(seen) == n_groups:
            first_states = np.unique(group_ids, return_index=True)[1]
            return (
                group_ids[transitions[first_states]].astype(np.int32),
                accepts[first_states],
            )
        n_groups = len(seen)


def scan(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the DFA state after every byte of a batch of texts, starting each in ``START_STATE``.

    The input is split into lanes that advance in lockstep, with one table lookup per byte. Each
    lane speculatively starts in ``START_STATE``. Once the previous lane's final state is known, the
    lane is rescanned until the actual and speculative states converge, usually within a word.
    """
    n_states, reset_class = automaton.transitions.shape
    table = np.column_stack(
        [automaton.transitions, np.full(n_states, START_STATE, np.int32)]
    ).ravel()
    classes = np.insert(automaton.byte_class[data], offsets[:-1], reset_class)
    padded = np.pad(
        classes, (0, -len(classes) % LANE_BYTES), constant_values=reset_class
    )
    steps = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)

    states = np.empty(steps.shape, np.int32)
    state = entry_states = np.full(steps.shape[1], START_STATE, np.int32)
    for step, step_classes in enumerate(steps):
        state = states[step] = table[state * (reset_class + 1) + step_classes]
    while (lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1).size:
        state = entry_states[lanes] = states[-1, lanes - 1]
        for step, step_classes in enumerate(steps):
            state = table[state * (reset_class + 1) + step_classes[lanes]]
            mismatched = state != states[step, lanes]
            if not mismatched.any():
                break
            lanes = lanes[mismatched]
            state = state[mismatched]
            states[step, lanes] = state
    reset_positions = offsets[:-1] + np.arange(len(offsets) - 1)
    return np.delete(states.T.ravel()[: len(classes)], reset_positions)

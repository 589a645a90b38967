"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
with a single state that has a self-loop for every symbol. Each merge (u, v) then adds an arc uv parallel to every
path u, v, and redirects the u arcs to a copy of their target state that has no v arc.

All arcs for a token share one target state, and most states have an arc for most tokens, so each state stores only
its missing arcs. Tokens are numbered so that a token and all tokens that later merges build with it as a prefix form
a contiguous range. Each merge therefore removes a single range from the state it copies.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

# Sorted boundaries of a state's missing arc ranges: start, end, start, end, and so on.
State = array

_NONE = -1


class MergeAutomaton:
    """A DFA compiled from ``merges``, given in descending priority.

    Each merge must create a new token from base symbols or tokens produced by earlier merges.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ):
        arcs, range_ends = _number_arcs(vocabulary, merges)
        self._start = State("H" if len(arcs) < 1 << 16 else "I")
        self._ids = [vocabulary[token] for token in sorted(arcs, key=arcs.get)]
        self._arc_of_id = {token_id: arc for arc, token_id in enumerate(self._ids)}

        symbols = arcs.keys() - {left + right for left, right in merges}
        self._targets = {arcs[symbol]: self._start for symbol in symbols}
        labels = {arcs[symbol]: (vocabulary[symbol],) for symbol in symbols}
        for left, right in merges:
            left_arc = arcs[left]
            right_arc = arcs[right]
            merged_arc = arcs[left + right]
            if (
                left_arc in labels
                and right_arc in labels
                and _has_arc(self._targets[left_arc], right_arc)
            ):
                self._targets[merged_arc], labels[merged_arc] = (
                    self._targets[right_arc],
                    labels[left_arc] + labels[right_arc],
                )
                self._targets[left_arc] = _remove_arc_range(
                    self._targets[left_arc], right_arc, range_ends[right]
                )
            range_ends[left] = merged_arc
        self._index_labels(labels)

    def encode(self, symbol_ids: Sequence[int]) -> list[int]:
        """Encode a word's symbol IDs as token IDs by finding the unique path whose labels spell the word.

        Greedily takes the longest matching label that has an arc, and backtracks at dead ends. Each prefix of the word
        also has a unique path, so no position is reached twice and the running time is linear in the word's length.
        """
        branches = self._branches
        longest = self._longest
        shorter = self._shorter
        lengths = self._lengths
        path = []
        state = self._start
        position = 0
        end = len(symbol_ids)
        while position < end:
            node = 0
            for lookahead in range(position, end):
                if (child := branches.get(node << 32 | symbol_ids[lookahead])) is None:
                    break
                node = child
            arc = longest[node]
            while arc == _NONE or bisect_right(state, arc) & 1:
                if arc == _NONE:
                    arc = path.pop()
                    position -= lengths[arc]
                    state = self._targets[path[-1]] if path else self._start
                arc = shorter[arc]
            path.append(arc)
            position += lengths[arc]
            state = self._targets[arc]
        return [self._ids[arc] for arc in path]

    def accepts(self, token_ids: Sequence[int]) -> bool:
        """Return whether ``token_ids`` is the canonical BPE tokenization of the word it spells."""
        state = self._start
        for arc in map(self._arc_of_id.get, token_ids):
            if arc not in self._targets or not _has_arc(state, arc):
                return False
            state = self._targets[arc]
        return True

    def _index_labels(self, labels: Mapping[int, tuple[int, ...]]) -> None:
        """Build a label trie, recording each node's longest matching label and each label's longest proper prefix."""
        self._branches, self._longest, self._shorter, self._lengths = (
            {},
            [_NONE],
            {},
            {},
        )
        for arc, label in sorted(labels.items(), key=lambda entry: len(entry[1])):
            node = 0
            for symbol in label:
                child = self._branches.setdefault(
                    node << 32 | symbol, len(self._longest)
                )
                if child == len(self._longest):
                    self._longest.append(self._longest[node])
                node = child
            self._shorter[arc], self._longest[node], self._lengths[arc] = (
                self._longest[node],
                arc,
                len(label),
            )


def _number_arcs(
    vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each token's arc number and the exclusive end of the range of tokens built with it as a prefix.

    Within a range, later merges get lower numbers.
    """
    sizes = dict.fromkeys(vocabulary, 1)
    for left, right in reversed(merges):
        sizes[left] += sizes[left + right]

    arcs = {}
    free_ends = {}
    merged_tokens = {left + right for left, right in merges}
    offset = 0
    for symbol in (token for token in vocabulary if token not in merged_tokens):
        arcs[symbol] = offset
        free_ends[symbol] = offset = offset + sizes[symbol]
    for left, right in merges:
        if left not in arcs or right not in arcs or left + right in arcs:
            raise ValueError(
                f"the merge of {left!r} and {right!r} repeats a token or precedes one of its parts"
            )
        free_ends[left + right] = free_ends[left]
        arcs[left + right] = free_ends[left] = free_ends[left] - sizes[left + right]
    return arcs, {token: arc + sizes[token] for token, arc in arcs.items()}


def _has_arc(state: State, arc: int) -> bool:
    return bisect_right(state, arc) % 2 == 0


def _remove_arc_range(state: State, start: int, end: int) -> State:
    """Return a copy of ``state`` with the arcs in ``[start, end)`` removed."""
    start_index = bisect_left(state, start)
    end_index = bisect_right(state, end)
    new_bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return state[:start_index] + State(state.typecode, new_bounds) + state[end_index:]

"""A generalized suffix automaton that recognizes any substring of a set of token sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", 1987.
"""

from collections.abc import Iterable, Iterator

ROOT = 0
NO_STATE = -1


class SuffixAutomaton:
    """A suffix automaton with integer states, at most two per token.

    A state represents substrings with the same end positions. ``lengths`` holds the longest one's
    length, and ``links`` the suffix link: the state of its longest suffix that also ends elsewhere.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [NO_STATE]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def scan(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, ROOT, self.lengths[last] + 1)
        while last != NO_STATE and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last != NO_STATE:
            self.links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor exactly one token longer than ``state``, cloning it if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state != NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

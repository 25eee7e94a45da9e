"""A suffix automaton over sequences of integers."""

from collections.abc import Iterable


class SuffixAutomaton:
    """All runs that occur in the sequences added so far.

    State 0 is the empty run.  ``next`` has each state's transitions, ``link``
    its longest suffix that occurs in more places, and ``length`` its longest run.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Iterable[int]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        following, link, length = self.next, self.link, self.length
        known = following[last].get(symbol)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            state = len(following)
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            while last >= 0 and symbol not in following[last]:
                following[last][symbol] = state
                last = link[last]
            if last < 0:
                return state
            known = following[last][symbol]
            if length[known] == length[last] + 1:
                link[state] = known
                return state
        else:
            state = None
        copy = len(following)
        following.append(dict(following[known]))
        link.append(link[known])
        length.append(length[last] + 1)
        link[known] = copy
        while last >= 0 and following[last].get(symbol) == known:
            following[last][symbol] = copy
            last = link[last]
        if state is None:
            return copy
        link[state] = copy
        return state

    def step(self, state: int, matched: int, symbol: int) -> tuple[int, int]:
        """Read one more symbol: the state and length of the longest known run that ends with it."""
        following = self.next[state].get(symbol)
        while following is None and state:
            state = self.link[state]
            matched = self.length[state]
            following = self.next[state].get(symbol)
        return (0, 0) if following is None else (following, matched + 1)

    def repeated(self, sequence: list[int], window: int) -> list[int]:
        """Places where a match of at least ``window`` symbols with an added sequence ends."""
        state, matched, ends = 0, 0, []
        for place, symbol in enumerate(sequence, 1):
            state, matched = self.step(state, matched, symbol)
            if matched >= window:
                ends.append(place)
        return ends

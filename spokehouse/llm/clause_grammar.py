"""A weighted finite-state grammar for scoring hostile clauses.

A clause is a sequence of word classes. The insult and threat transducers may each rewrite a word to
``HIT``, and a path is accepted if it has exactly one hit. The target, negation and reported-speech
transducers then reweight that hit based on its context. Weights are multiplied along a path and summed
across paths, so the composed transducer scores a clause as the sum of its context-weighted hits.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

WORD, INSULT, VIOLENCE, INTENT, PERSON, NOT, SAID, QUOTE, UNQUOTE, HIT = range(10)

# English lexicon for each word class. Additional insults, in any language, are learned from labels.
CLASS_WORDS = {
    INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons "
    "scumbag stupid",
    VIOLENCE: "beat choke destroy die hang hurt kill lynch murder punch shoot stab strangle",
    INTENT: "deserve deserves go going gonna hope i'll shall should wanna want we'll will would",
    PERSON: "u ya you you'll you're your yourself yourselves",
    NOT: "ain't aren't can't didn't doesn't don't hardly isn't never no not shouldn't wasn't weren't "
    "won't wouldn't",
    SAID: "called calls claimed claims posted quoted reported said says shouted told writes wrote yelled",
}

# Weight of a threat relative to a plain insult, and the context multipliers applied to both.
THREAT_WEIGHT = 1.2
TARGETED = 3.0
NEGATED = 0.05
REPORTED = 0.15
# Number of following words affected by an intent or negation word.
_NEGATION_SCOPE = 4

Arc = tuple[int, float, Hashable]


class Transducer(NamedTuple):
    """``arcs(state, symbol)`` yields (output, weight, next state); ``final`` returns a state's final weight."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def _insult_arcs(has_hit: bool, symbol: int) -> Iterator[Arc]:
    yield symbol, 1.0, has_hit
    if symbol == INSULT and not has_hit:
        yield HIT, 1.0, True


def _threat_arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
    """Match a violent word only after an intent word: "I will kill", but not "kill the process"."""
    has_hit, scope = state
    if symbol == VIOLENCE and scope and not has_hit:
        yield HIT, THREAT_WEIGHT, (True, 0)
    if not (symbol == HIT and has_hit):
        yield symbol, 1.0, (
            has_hit or symbol == HIT,
            _NEGATION_SCOPE if symbol == INTENT else max(scope - 1, 0),
        )


def _target_arcs(has_person: bool, symbol: int) -> Iterator[Arc]:
    yield symbol, 1.0, has_person or symbol == PERSON


def _negation_arcs(scope: int, symbol: int) -> Iterator[Arc]:
    yield symbol, NEGATED if symbol == HIT and scope else 1.0, (
        _NEGATION_SCOPE if symbol == NOT else max(scope - 1, 0)
    )


def _reported_arcs(is_reported: bool, symbol: int) -> Iterator[Arc]:
    next_is_reported = symbol in (SAID, QUOTE) or (is_reported and symbol != UNQUOTE)
    yield symbol, REPORTED if symbol == HIT and is_reported else 1.0, next_is_reported


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer((False, 0), _threat_arcs, lambda state: float(state[0])),
    Transducer(False, _target_arcs, lambda has_person: TARGETED if has_person else 1.0),
    Transducer(0, _negation_arcs),
    Transducer(False, _reported_arcs),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for intermediate, first_weight, first_state in first.arcs(state[0], symbol):
            for output, second_weight, second_state in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_state, second_state)

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


class Grammar:
    """A cascade of transducers compiled into a single transition table over its reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        composed = reduce(compose, cascade)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[list[list[tuple[bool, float, int]]]] = []
        for state in states:
            self._arcs.append([[] for _ in range(HIT)])
            for symbol, arcs in enumerate(self._arcs[-1]):
                for output, weight, next_state in composed.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append((output == HIT, weight, state_ids[next_state]))
        self._final = [composed.final(state) for state in states]

    def weigh(self, clause: Iterable[tuple[int, float]]) -> float:
        """Return the total weight of all paths through a clause of (word class, hit strength) pairs."""
        weights = {0: 1.0}
        for symbol, strength in clause:
            prev_weights, weights = weights, {}
            for state, weight in prev_weights.items():
                for is_hit, arc_weight, next_state in self._arcs[state][symbol]:
                    weights[next_state] = weights.get(
                        next_state, 0.0
                    ) + weight * arc_weight * (strength if is_hit else 1.0)
        return sum(weight * self._final[state] for state, weight in weights.items())

"""A weighted finite-state grammar of abusive clauses, composed from five small transducers.

Each transducer consumes the role of each word, emits an output role, and scales that word's weight.
The first three detect abuse and emit ``MATCH``; the last two down-weight matches that are negated
or occur in reported speech. Their composition compiles to one deterministic transition table.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

Role = IntEnum(
    "Role",
    "WORD INSULT VIOLENCE INTENT TARGET NEGATION REPORT QUOTE STOP LINE_END AIMED_INSULT MATCH",
    start=0,
)

# Keywords for each role in English, German, French and Spanish. Insults are learned from labels.
ROLE_WORDS = {
    Role.TARGET: """you your you're yours yourself him her them du dich dir dein deine euch
        tu toi te vous tú eres usted""",
    Role.VIOLENCE: """kill murder stab shoot strangle punch hurt töte töten erschieße umbringen
        tue tuer frapper mato matar golpear""",
    Role.INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    Role.NEGATION: """not no never nobody isn't aren't wasn't don't doesn't won't wouldn't
        nicht nie kein keine pas jamais nunca""",
    Role.REPORT: """said says wrote writes called calls claimed shouted quoted sagte schrieb nannte
        dit écrit traité dijo escribió llamó""",
    Role.QUOTE: '" “ ” „ « »',
    Role.STOP: ". ! ? ; but aber mais pero",
}

# Window sizes in words: one for targets, intents and negations, and one for violent verbs.
_REACH, _VERB_REACH = 4, 2
_CLAUSE_ENDS = (Role.STOP, Role.LINE_END)


class Transducer(NamedTuple):
    """A start state and a transition function: (state, role) -> (next state, role, weight)."""

    start: Hashable
    step: Callable[[Hashable, Role], tuple[Hashable, Role, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(states: tuple, role: Role) -> tuple[tuple, Role, float]:
            first_state, intermediate_role, first_weight = self.step(states[0], role)
            second_state, output_role, second_weight = other.step(
                states[1], intermediate_role
            )
            return (
                (first_state, second_state),
                output_role,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)


def compute_match_weights(roles: np.ndarray) -> np.ndarray:
    """Return the weight of the match ending at each word, or 0. A newline resets the state."""
    transitions, weights = _compile_grammar()
    state_ids = accumulate(
        roles.tolist(), lambda state, role: transitions[state][role], initial=0
    )
    return weights[np.fromiter(state_ids, np.intp, len(roles)), roles]


def _update_trigger_window(
    left: int, role: Role, trigger: Role, window_size: int = _REACH
) -> int:
    """Return the number of words left in the window of this clause's latest ``trigger``."""
    if role == trigger:
        return window_size
    return 0 if role in _CLAUSE_ENDS else max(left - 1, 0)


def _target_transition(left: int, role: Role) -> tuple[int, Role, float]:
    is_targeted = role == Role.INSULT and left > 0
    return (
        _update_trigger_window(left, role, Role.TARGET),
        Role.AIMED_INSULT if is_targeted else role,
        1,
    )


def _insult_transition(state: None, role: Role) -> tuple[None, Role, float]:
    weight = {Role.INSULT: 1, Role.AIMED_INSULT: 4}.get(role)
    return (state, Role.MATCH, weight) if weight else (state, role, 1)


def _threat_transition(
    state: tuple[int, int, int], role: Role
) -> tuple[tuple, Role, float]:
    """Match a violent verb near its target, in either order. Stated intent doubles the weight."""
    intent_window, verb_window, target_window = state
    state = (
        _update_trigger_window(intent_window, role, Role.INTENT),
        _update_trigger_window(verb_window, role, Role.VIOLENCE, _VERB_REACH),
        _update_trigger_window(target_window, role, Role.TARGET, 1),
    )
    if (role == Role.TARGET and verb_window) or (
        role == Role.VIOLENCE and target_window and intent_window
    ):
        return state, Role.MATCH, 6 if intent_window else 3
    return state, role, 1


def _negation_transition(left: int, role: Role) -> tuple[int, Role, float]:
    if role == Role.MATCH and left:
        return left, role, 0.05
    return _update_trigger_window(left, role, Role.NEGATION), role, 1


def _reported_speech_transition(state: str, role: Role) -> tuple[str, Role, float]:
    """Down-weight matches after a reporting verb, within its clause or a quotation it opens."""
    if role == Role.LINE_END or (state, role) in (
        ("reported", Role.STOP),
        ("quoted", Role.QUOTE),
    ):
        state = "own"
    elif (state, role) == ("own", Role.REPORT):
        state = "reported"
    elif (state, role) == ("reported", Role.QUOTE):
        state = "quoted"
    return state, role, 0.05 if role == Role.MATCH and state != "own" else 1


CASCADE = (
    Transducer(0, _target_transition),
    Transducer(None, _insult_transition),
    Transducer((0, 0, 0), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


@cache
def _compile_grammar() -> tuple[list[list[int]], np.ndarray]:
    """Compile the cascade into transition and weight tables, indexed by reachable state and role."""
    grammar = reduce(Transducer.then, CASCADE)
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    transitions = []
    weights = []
    for state in states:
        steps = [grammar.step(state, role) for role in Role]
        for next_state, _, _ in steps:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _, _ in steps])
        weights.append(
            [weight * (output_role == Role.MATCH) for _, output_role, weight in steps]
        )
    return transitions, np.array(weights)

"""Grammar for scoring abusive clauses, composed of five finite-state transducers over word roles.

Each transducer scales a clause's score at most once. An integer state counts the words remaining
in a cue's context window, and ``CONSUMED`` means the factor was already applied to the clause.
"""

import functools

from lexmill.llm.transducers import Transducer

WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
THREAT = "threat"
TARGET = "target"
SELF = "self"
SPEAKER = "speaker"
NEGATION = "negation"
REPORTING = "reporting"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
ABUSE = (INSULT, THREAT)
PERSONS = (TARGET, SELF, SPEAKER)
CLAUSE_ENDS = (PAUSE, STOP)
ROLES = (
    WORD,
    *ABUSE,
    VIOLENCE,
    INTENT,
    *PERSONS,
    NEGATION,
    REPORTING,
    QUOTE,
    *CLAUSE_ENDS,
)

CONTEXT_WINDOW = 4
CONSUMED = -1
CONSECUTIVE_INSULT_FACTOR = 1.5
TARGETED_FACTOR = 3.0
NEGATED_FACTOR = 0.1
REPORTED_FACTOR = 0.2


def abuse_grammar() -> Transducer:
    """Compose the five transducers into a single transition table."""
    transducers = [
        Transducer.tabulate(0, ROLES, _insult_transition),
        Transducer.tabulate((STOP, 0), ROLES, _threat_transition),
        Transducer.tabulate((WORD, 0), ROLES, _target_transition),
        Transducer.tabulate((False, 0), ROLES, _negation_transition),
        Transducer.tabulate((False, WORD, False), ROLES, _reported_speech_transition),
    ]
    return functools.reduce(Transducer.compose, transducers)


def _insult_transition(window: int, role: str) -> tuple[int, str, float]:
    """Score consecutive insults, as in "stupid idiot", higher than their sum."""
    if role != INSULT or window == CONSUMED:
        return _decrement_window(window, role), role, 1.0
    return (CONSUMED, role, CONSECUTIVE_INSULT_FACTOR) if window else (1, role, 1.0)


def _threat_transition(
    state: tuple[str, int], role: str
) -> tuple[tuple[str, int], str, float]:
    """Label violence as a threat after an intent cue, as in "will hurt", and otherwise as neutral.

    A clause that opens by urging the addressee to self-harm also counts as a targeted threat.
    """
    clause_start, window = state
    if (clause_start, role) == (VIOLENCE, SELF):
        return (WORD, 0), THREAT, TARGETED_FACTOR
    output = {VIOLENCE: THREAT if window else WORD, SELF: TARGET}.get(role, role)
    if role in CLAUSE_ENDS:
        return (STOP, 0), output, 1.0
    clause_start = VIOLENCE if (clause_start, role) == (STOP, VIOLENCE) else WORD
    return (
        (
            clause_start,
            CONTEXT_WINDOW if role == INTENT else _decrement_window(window, role),
        ),
        output,
        1.0,
    )


def _target_transition(
    state: tuple[str, int], role: str
) -> tuple[tuple[str, int], str, float]:
    """Upweight abuse that occurs near a targeted person, in either order."""
    prev_kind, window = state
    kind = INSULT if role in ABUSE else role
    if kind not in (INSULT, TARGET) or window == CONSUMED:
        window = _decrement_window(window, role)
        return (prev_kind if window > 0 else WORD, window), role, 1.0
    if window and kind != prev_kind:
        return (WORD, CONSUMED), role, TARGETED_FACTOR
    return (kind, CONTEXT_WINDOW), role, 1.0


def _negation_transition(
    state: tuple[bool, int], role: str
) -> tuple[tuple[bool, int], str, float]:
    """Downweight negated abuse, as in "not an idiot", but not name-calling like "no you idiot"."""
    follows_target, window = state
    if role in ABUSE and window > 0:
        is_name_calling = follows_target and role == INSULT
        return (False, CONSUMED), role, 1.0 if is_name_calling else NEGATED_FACTOR
    window = (
        CONTEXT_WINDOW
        if role == NEGATION and window != CONSUMED
        else _decrement_window(window, role)
    )
    return (role == TARGET and window > 0, window), role, 1.0


def _reported_speech_transition(
    state: tuple[bool, str, bool], role: str
) -> tuple[tuple, str, float]:
    """Downweight abuse in quotation marks or in a sentence that attributes it to someone else."""
    in_quotes, attribution, consumed = state
    if role in ABUSE and (in_quotes or attribution == REPORTING) and not consumed:
        return (in_quotes, attribution, True), role, REPORTED_FACTOR
    if (role == REPORTING and attribution != SPEAKER) or (
        attribution == REPORTING and role != STOP
    ):
        attribution = REPORTING
    else:
        attribution = SPEAKER if role == SPEAKER else WORD
    return (
        (
            in_quotes != (role == QUOTE),
            attribution,
            consumed and role not in CLAUSE_ENDS,
        ),
        role,
        1.0,
    )


def _decrement_window(window: int, role: str) -> int:
    if role in CLAUSE_ENDS:
        return 0
    return window - 1 if window > 0 else window

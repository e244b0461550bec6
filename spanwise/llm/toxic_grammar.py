"""Grammar for scoring toxic clauses, implemented as a cascade of five weighted transducers.

Each accepted path through a clause tags exactly one token as an attack and treats the rest as
context. The insult and threat transducers tag that token. The target, negation and reported-speech
transducers then adjust its weight based on the surrounding tokens.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce

from spanwise.llm.transducers import Arc, Transducer

WORD = "word"
PAUSE = "pause"
CONTRAST = "contrast"
QUOTE = "quote"
INSULT, VIOLENCE = "insult", "violence"
INTENSIFIER = "intensifier"
INTENT = "intent"
TARGET = "target"
TARGET_VERB = "target verb"
NEGATION = "negation"
OPINION = "opinion"
REPORT = "report"
SPEAKER = "speaker"

# Context words by symbol, in English, German, French and Spanish.
_CONTEXT_WORDS = {
    INTENSIFIER: "absolute bloody complete damn fucking such total utter verdammter sale maldito",
    INTENT: "'ll gonna going hope shall should want will werde werden vais allons voy vamos",
    TARGET: """her him them u you your yourself yourselves dich dir du euch toi tu vous tú usted
        ustedes""",
    TARGET_VERB: "eres sois",
    NEGATION: """'t cannot hardly neither never no nobody nor not kein keine nicht nie jamais pas
        jamás nunca""",
    OPINION: """believe believes call calling consider find make makes mean say saying think thinks
        thought denke finde glaube crois pense creo pienso""",
    REPORT: """according alleged called claimed claims quoted quotes reported said says shouted
        tweeted wrote yelled nannte sagte schrieb déclaré dit écrit dijo escribió llamó""",
    SPEAKER: "i we ich wir j je nous yo nosotros",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    CONTRAST: "but however aber mais pero",
}
CONTEXT_WORD_SYMBOLS = {
    word: symbol for symbol, words in _CONTEXT_WORDS.items() for word in words.split()
}

# Seed vocabulary, grouped by the probability that the word is used as an attack.
_INSULTS_BY_WEIGHT = {
    0.9: """asshole bastard bitch cretin dumbass idiot idiots imbecile jackass loser losers moron
        morons scum scumbag arschloch dummkopf connard crétin idiota imbécil""",
    0.35: """clown creep disgusting dumb filth fool freak garbage jerk pathetic pig stupid trash
        ugly useless vermin worthless dumm stupide estúpido""",
}
_VIOLENT_VERBS_BY_WEIGHT = {
    0.9: "kill lynch murder rape shoot stab strangle töten umbringen tuer matar",
    0.5: "beat burn destroy hang hurt punch",
}
KNOWN_INSULTS = {
    word: weight
    for weight, words in _INSULTS_BY_WEIGHT.items()
    for word in words.split()
}
VIOLENT_VERBS = {
    word: weight
    for weight, words in _VIOLENT_VERBS_BY_WEIGHT.items()
    for word in words.split()
}

# Multipliers applied to an attack's weight in each construction.
PLAIN_INSULT_WEIGHT = 0.9
NO_INTENT_WEIGHT = 0.4
NO_TARGET_WEIGHT = 0.5
NEGATED_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25

# Scope lengths in tokens: one for intents, targets and negations, and one for subjects.
SCOPE_TOKENS = 4
SUBJECT_SCOPE_TOKENS = 2

_ABUSE, _THREAT = "abuse", "threat"
_ATTACK_SYMBOLS = (_ABUSE, _THREAT)
_TARGETS = (TARGET, TARGET_VERB)
_BREAKS = (PAUSE, CONTRAST)
# Negation scopes: any nearby attack, nearby threats only, or the whole statement.
_NEAR = "near"
_THREAT_ONLY = "threat only"
_STATEMENT = "statement"
# Attribution of the speech that follows a reporting verb.
_OWN, _OTHER = "own", "other"
_INPUT_SYMBOLS = (WORD, INSULT, VIOLENCE, *_CONTEXT_WORDS)
_SYMBOLS = (*_INPUT_SYMBOLS, *_ATTACK_SYMBOLS)


@cache
def clause_grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    return reduce(Transducer.then, cascade())


@cache
def cascade() -> list[Transducer]:
    """Return the five transducers in order. Each consumes the output of the previous one."""
    return [
        Transducer.explore(_INPUT_SYMBOLS, False, _insult_arcs),
        Transducer.explore(_SYMBOLS, 0, _threat_arcs),
        Transducer.explore(_SYMBOLS, (None, 0), _target_arcs, _target_final_weight),
        Transducer.explore(_SYMBOLS, (None, 0), _negation_arcs),
        Transducer.explore(_SYMBOLS, (False, None, 0), _reported_speech_arcs),
    ]


def _insult_arcs(intensified: bool, symbol: str) -> Iterable[Arc]:
    if symbol == INSULT:
        yield _ABUSE, 1.0 if intensified else PLAIN_INSULT_WEIGHT, False
    else:
        yield symbol, 1.0, symbol == INTENSIFIER


def _threat_arcs(reach: int, symbol: str) -> Iterable[Arc]:
    if symbol == VIOLENCE:
        yield _THREAT, 1.0 if reach else NO_INTENT_WEIGHT, 0
    else:
        yield symbol, 1.0, _remaining_scope(symbol, INTENT, reach)


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterable[Arc]:
    """Match an attack to a target, tracking whether it is unseen, awaiting a target or matched."""
    matched, reach = state
    if symbol in _ATTACK_SYMBOLS:
        if not matched:
            yield symbol, 1.0, (TARGET, 0) if reach else (symbol, SCOPE_TOKENS)
    elif symbol in _TARGETS and not matched:
        yield symbol, 1.0, (None, SCOPE_TOKENS)
    elif symbol in _TARGETS and reach:
        yield symbol, 1.0, (TARGET, 0)
    else:
        yield symbol, 1.0, (matched, max(reach - 1, 0))


def _target_final_weight(state: tuple[str | None, int]) -> float:
    """Return the final weight, discounting untargeted abuse and rejecting untargeted threats."""
    return {TARGET: 1.0, _ABUSE: NO_TARGET_WEIGHT}.get(state[0], 0.0)


def _negation_arcs(state: tuple[str | None, int], symbol: str) -> Iterable[Arc]:
    """Downweight negated attacks. The state is the last negation's scope and remaining tokens.

    Abuse after a target is direct address, as in "no you idiot", so it is not negated. A
    first-person subject starts a new statement and ends the scope. However, a negated opinion or
    reporting verb negates the rest of the statement.
    """
    scope, reach = state
    is_negated = scope and (
        symbol == _THREAT or (symbol == _ABUSE and scope != _THREAT_ONLY)
    )
    if symbol == NEGATION:
        state = _NEAR, SCOPE_TOKENS
    elif symbol in _BREAKS or not scope:
        state = None, 0
    elif scope == _STATEMENT or symbol in (OPINION, REPORT):
        state = _STATEMENT, 0
    elif symbol == SPEAKER or reach == 1:
        state = None, 0
    else:
        state = _THREAT_ONLY if symbol == TARGET else scope, reach - 1
    yield symbol, NEGATED_WEIGHT if is_negated else 1.0, state


def _reported_speech_arcs(
    state: tuple[bool, str | None, int], symbol: str
) -> Iterable[Arc]:
    """Downweight attacks that are attributed to someone else.

    The state is (inside a quotation, attribution, remaining scope of a first-person subject).
    Reported speech is text in quotation marks, or text after a reporting verb up to a closing quote
    or a contrast word. Speech that speakers attribute to themselves keeps its full weight.
    """
    in_quote, attribution, subject_reach = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if attribution == _OTHER and symbol in _ATTACK_SYMBOLS
        else 1.0
    )
    if symbol == QUOTE:
        state = (False, None, 0) if in_quote else (True, attribution or _OTHER, 0)
    elif symbol == REPORT and attribution != _OTHER:
        state = in_quote, _OWN if subject_reach else _OTHER, 0
    elif not in_quote:
        subject_reach = (
            SUBJECT_SCOPE_TOKENS if symbol == SPEAKER else max(subject_reach - 1, 0)
        )
        state = False, None if symbol == CONTRAST else attribution, subject_reach
    yield symbol, weight, state


def _remaining_scope(symbol: str, cue_symbol: str, reach: int) -> int:
    """Return the tokens left in the last ``cue_symbol``'s scope. A pause or contrast ends it."""
    if symbol == cue_symbol:
        return SCOPE_TOKENS
    return 0 if symbol in _BREAKS else max(reach - 1, 0)

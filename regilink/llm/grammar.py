"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each rewrite and weight a stream of word classes. They are composed into one
transducer that processes a text in a single pass. A clause's weight is the sum of the weights of
its abusive words, multiplied by the weight of the transition that ends the clause.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """The transducer alphabet: input word classes, intermediate symbols, then clause labels."""

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    COMMA = 9
    CLAUSE_END = 10
    LINE_END = 11
    ABUSE = 12
    MENACE = 13
    BARE_INSULT = 14
    AIMED_INSULT = 15
    VAGUE_THREAT = 16
    AIMED_THREAT = 17


# A transition: (next state, output symbol, weight).
Arc = tuple[Hashable, int, float]

# A transition table indexed by state, then input symbol. State 0 is the initial state.
Transducer = list[list[Arc]]

_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
_HOSTILE_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE)

# The number of OTHER tokens that the scope of a negation or statement of intent can span.
_SCOPE_WORDS = 2


def build_transducer(
    rule: Callable[[Hashable, Symbol], Arc], initial_state: Hashable
) -> Transducer:
    """Build a rule's transition table over all states reachable from ``initial_state``."""
    states, table = [initial_state], []
    for state in states:
        arcs = [rule(state, symbol) for symbol in Symbol]
        states += dict.fromkeys(
            next_state for next_state, _, _ in arcs if next_state not in states
        )
        table.append(
            [
                (states.index(next_state), int(output), weight)
                for next_state, output, weight in arcs
            ]
        )
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose transducers, feeding the output of ``first`` to ``second`` and multiplying weights."""

    def composed_rule(state: tuple[int, int], symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first[state[0]][symbol]
        second_state, output, second_weight = second[state[1]][intermediate]
        return (first_state, second_state), output, first_weight * second_weight

    return build_transducer(composed_rule, (0, 0))


def _reported_speech_rule(voice: str, symbol: Symbol) -> Arc:
    """Down-weight hostile words in quoted or reported speech, which are rarely the author's own."""
    weight = 0.15 if symbol in _HOSTILE_SYMBOLS and voice != "own" else 1.0
    if symbol == Symbol.QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == Symbol.REPORT and voice == "own":
        voice = "reported"
    elif symbol == Symbol.LINE_END or (
        symbol == Symbol.CLAUSE_END and voice == "reported"
    ):
        voice = "own"
    return voice, symbol, weight


def _update_scope(reach: int, symbol: Symbol, trigger: Symbol) -> int:
    if symbol == trigger:
        return _SCOPE_WORDS + 1
    return (
        0
        if symbol in (*_END_SYMBOLS, Symbol.COMMA)
        else max(reach - (symbol == Symbol.OTHER), 0)
    )


def _negation_rule(reach: int, symbol: Symbol) -> Arc:
    """Heavily down-weight hostile words within the scope of a negation."""
    weight = 0.05 if reach and symbol in _HOSTILE_SYMBOLS else 1.0
    return _update_scope(reach, symbol, Symbol.NEGATION), symbol, weight


def _insult_rule(intensified: bool, symbol: Symbol) -> Arc:
    """Rewrite an insult to ``ABUSE``, with a higher weight directly after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, 1.5 if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_rule(reach: int, symbol: Symbol) -> Arc:
    """Rewrite a violent verb to ``MENACE``, down-weighted unless a statement of intent is in scope."""
    if symbol == Symbol.VIOLENCE:
        return reach, Symbol.MENACE, 1.0 if reach else 0.1
    return _update_scope(reach, symbol, Symbol.INTENT), symbol, 1.0


def _target_rule(clause: tuple[bool, Symbol], symbol: Symbol) -> Arc:
    """Label each clause by its most severe symbol, with a higher weight if it has a target."""
    has_target, most_severe = clause
    if symbol in _END_SYMBOLS:
        weighted_labels = {
            (False, Symbol.ABUSE): (Symbol.BARE_INSULT, 1.0),
            (True, Symbol.ABUSE): (Symbol.AIMED_INSULT, 3.0),
            (False, Symbol.MENACE): (Symbol.VAGUE_THREAT, 0.25),
            (True, Symbol.MENACE): (Symbol.AIMED_THREAT, 5.0),
        }
        return (False, Symbol.OTHER), *weighted_labels.get(clause, (symbol, 1.0))
    if symbol in (Symbol.ABUSE, Symbol.MENACE):
        most_severe = max(most_severe, symbol)
    return (has_target or symbol == Symbol.TARGET, most_severe), symbol, 1.0


def rules() -> list[Transducer]:
    """Return the five rule transducers in application order."""
    return [
        build_transducer(_reported_speech_rule, "own"),
        build_transducer(_negation_rule, 0),
        build_transducer(_insult_rule, False),
        build_transducer(_threat_rule, 0),
        build_transducer(_target_rule, (False, Symbol.OTHER)),
    ]


def build_clause_grammar() -> Transducer:
    """Compose all rules into a single transducer."""
    return reduce(compose, rules())


def mask_unmatched_quotes(
    tokens: Iterable[tuple[int, float]],
) -> list[tuple[int, float]]:
    """Replace each quotation mark that is not closed on the same line with an ``OTHER`` token."""
    tokens = list(tokens)
    open_quote_pos = None
    quote = int(Symbol.QUOTE)
    line_end = int(Symbol.LINE_END)
    for pos, (symbol, _) in enumerate(tokens):
        if symbol == quote:
            open_quote_pos = pos if open_quote_pos is None else None
        elif symbol == line_end and open_quote_pos is not None:
            tokens[open_quote_pos], open_quote_pos = (int(Symbol.OTHER), 1.0), None
    return tokens


class Clause(NamedTuple):
    """A matched clause with its token span, label and weight."""

    start: int
    end: int
    kind: str
    weight: float


def match_clauses(
    grammar: Transducer, tokens: Iterable[tuple[int, float]]
) -> Iterator[Clause]:
    """Yield abusive clauses from ``(word class, weight)`` tokens, which must end with ``LINE_END``."""
    scored_symbols = {Symbol.ABUSE, Symbol.MENACE}
    end_symbols = set(_END_SYMBOLS)
    min_label = int(Symbol.BARE_INSULT)
    state, start, total = 0, 0, 0.0
    for pos, (symbol, token_weight) in enumerate(tokens):
        state, output, arc_weight = grammar[state][symbol]
        if output in scored_symbols:
            total += token_weight * arc_weight
        elif symbol in end_symbols:
            if output >= min_label:
                yield Clause(
                    start, pos, Symbol(output).name.lower(), total * arc_weight
                )
            start, total = pos + 1, 0.0

"""Tokenization for the toxicity filter, and context-based scoring of potentially abusive terms."""

import math
import re

CONTEXT_TOKENS = 6

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

# English, German, French and Spanish cues for direct address, reported speech and negation.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term slur insult means "
    "sagte nannte wort begriff dit traité mot terme dijo llamó palabra término".split()
)
NEGATION_WORDS = frozenset(
    "not never isn't aren't nicht kein keine jamais nunca".split()
)

# Baseline log odds that a term is abusive, followed by the weight of each context feature.
PLAIN = 2.0
ADDRESSED = 1.0
QUOTED = -3.5
REPORTED = -2.5
DENIED = -2.0

_WORD = r"(?:[^\W_]|[@$])+(?:(?:\*|'(?=t\b))[^\W_]+)*"
_OPENING_QUOTE = r"""[«„]|(?<![^\s(\[:])["'“‘](?=\S)"""
_CLOSING_QUOTE = r"""[»”]|(?<=\S)["'“’](?!\w)"""
_TOKEN = re.compile(rf"{_WORD}|[«»\n]")
_QUOTE = re.compile(rf"""(?=["'“”‘’«»„])(?:({_OPENING_QUOTE})|{_CLOSING_QUOTE})""")
_DELIMITERS = b'!"#%&()+,-./:;<=>?[]{|}'
_DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))
_OPEN, _CLOSE, _LINE_END = "«", "»", "\n"


def lower_case(text: str) -> str:
    """Lowercase the text and normalize Greek final sigma, so the result is context-independent."""
    return text.lower().replace("ς", "σ")


def tokenize(text: bytes) -> list[str]:
    """Split into lowercase words with leetspeak decoded, newlines, and quotes as « and »."""
    normalized = lower_case(text.translate(LEETSPEAK_TABLE).decode(errors="replace"))
    return _TOKEN.findall(
        _QUOTE.sub(lambda match: _OPEN if match[1] else _CLOSE, normalized)
    )


def extract_distinct_chunks(text: bytes) -> set[bytes]:
    """Return distinct chunks covering all words in the text; much cheaper than `tokenize`."""
    return set(text.translate(_DELIMITERS_TO_SPACES).lower().split())


def estimate_abuse_probability(tokens: list[str], index: int) -> float:
    """Estimate the probability that a token is abusive, not a mention, from same-line context."""
    before = _truncate_at_line_end(tokens[max(0, index - CONTEXT_TOKENS) : index][::-1])
    after = _truncate_at_line_end(tokens[index + 1 : index + 1 + CONTEXT_TOKENS])
    is_quoted = _find_first_quote(before) == _OPEN or _find_first_quote(after) == _CLOSE
    log_odds = (
        PLAIN
        + QUOTED * is_quoted
        + ADDRESSED * (not SECOND_PERSON_WORDS.isdisjoint(before + after))
        + REPORTED * (not REPORTED_SPEECH_WORDS.isdisjoint(before + after))
        + DENIED * (not NEGATION_WORDS.isdisjoint(before[:3]))
    )
    return 1 / (1 + math.exp(-log_odds))


def _truncate_at_line_end(tokens: list[str]) -> list[str]:
    return tokens[: tokens.index(_LINE_END)] if _LINE_END in tokens else tokens


def _find_first_quote(tokens: list[str]) -> str | None:
    return next((token for token in tokens if token in (_OPEN, _CLOSE)), None)

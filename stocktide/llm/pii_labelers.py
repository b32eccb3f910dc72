"""Spans that may be personal data, and the labelers that vote on them. All are native expressions.

The patterns are possessive and refuse to restart inside a run of their own characters. They match
what their plain forms would, but in linear time and without recursion on a long run.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arrays import let, array_scan

CONTEXT_CHARS = 40
NUM_SHAPE_BUCKETS = 16
NUM_NEIGHBOUR_BUCKETS = 128

# Gazetteers: common given names, titles, capitalised words that are no part of a person's name,
# words for streets, mail domains, and the prefixes of access keys.
GIVEN_NAMES = (
    "Ahmed Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Chen Claire Daniel David "
    "Elizabeth Emily Emma Fatima François Hans Isabel Jacques James Jane Javier Jean Jennifer John "
    "José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Maria María Marie Mary "
    "Michael Miguel Mohammed Monika Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine "
    "Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
).split()
TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Mme Monsieur Madame Señor Señora".split()
COMMON_WORDS = (
    "The And Of To In Is Was For With This That Der Die Das Und Le Les Et El Los New North South "
    "East West United General Public National License Rights Reserved Policy University Company "
    "Bank Street Avenue Road City"
).split()
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court Square".split()
)
MAIL_DOMAINS = "com org net edu gov io info de fr es uk".split()
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Words that announce a name, and words that announce a number or code of no person.
GREETINGS = "Dear Contact Ask Call Meet Hello Hi Thanks Regards Sincerely".split()
TECHNICAL_CUES = (
    "version release build commit checksum isbn order invoice serial section".split()
)

# Each labeler votes one way or abstains: 1 for personal data, -1 against.
LABELERS = {
    "regex: well formed": 1,
    "regex: implausible": -1,
    "gazetteer: listed": 1,
    "gazetteer: everyday": -1,
    "context: personal cue": 1,
    "context: technical cue": -1,
}


def _alternation_pattern(words: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes = F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(14, 19), passes).otherwise(
        False
    )


_NEVER_MATCH = "^(?!)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_REPEATED_DIGIT = r"^\D*+(\d)(?:\D|\1)*+$"
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)


@dataclass(frozen=True)
class Detector:
    """Proposes the matches of `pattern`, all of which contain `needs`, as spans of one kind.

    A match that passes `is_certain` is personal data whatever the labelers say. The remaining
    fields are what the labelers look for in the match or, for `cues`, just before it.
    """

    kind: str
    pattern: str
    cues: tuple[str, ...]
    needs: str = "[0-9]"
    is_certain: Callable[[Column], Column] | None = None
    well_formed: str = _NEVER_MATCH
    implausible: str = _REPEATED_DIGIT
    listed: str = _NEVER_MATCH
    everyday: str = _NEVER_MATCH


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=("mail", "email", "contact", "write", "courriel", "correo"),
        needs="@",
        is_certain=lambda value: F.lit(True),
        implausible=_NEVER_MATCH,
        listed=rf"(?i)\.{_alternation_pattern(MAIL_DOMAINS)}$",
        everyday=r"(?i)^(?:no-?reply|info|support)@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues=("ip", "host", "address", "client", "login"),
        is_certain=_is_ip,
        everyday=r"^(?:0|127|255)\.",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        cues=("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
        is_certain=_is_card,
        listed=r"^(?:4|5[1-5]|3[47]|6011)",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        is_certain=lambda value: F.length(_extract_digits(value)).between(10, 15),
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    ),
    Detector(
        "phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        cues=_PHONE_CUES,
        well_formed=r"^(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-",
    ),
    Detector(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues=("ssn", "social security", "taxpayer"),
        well_formed=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    Detector(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cues=("born", "birth", "birthday", "dob", "geboren", "naissance", "nacimiento"),
    ),
    Detector(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_alternation_pattern(STREET_WORDS)}\b",
        cues=("lives", "live", "address", "resides", "ship", "home"),
        implausible=_NEVER_MATCH,
        listed=rf" {_alternation_pattern(STREET_WORDS)}$",
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        cues=(
            "password",
            "passwd",
            "passwort",
            "token",
            "secret",
            "key",
            "api_key",
            "bearer",
        ),
        well_formed=r"^(?:A[KS]IA[A-Z0-9]{16}|gh[po]_\w{36})$",
        implausible=r"(.)\1{7}",
        listed=f"^{_alternation_pattern(KEY_PREFIXES)}",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(GREETINGS)} )"
        rf"(?:{_alternation_pattern(TITLES)}\.|{_CAPITALISED})(?: {_CAPITALISED})++",
        cues=(*GREETINGS, "name", "signed", "patient"),
        needs=r"\p{Lu}",
        well_formed=rf"^{_alternation_pattern(TITLES)}\.? ",
        implausible=r"(?<!\S)(\S++) \1(?!\S)|^(?:\S++ ){5}",
        listed=rf"^(?:{_alternation_pattern(TITLES)}\.? )?{_alternation_pattern(GIVEN_NAMES)} ",
        everyday=rf"(?<!\S){_alternation_pattern(COMMON_WORDS)}(?!\S)",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """All detectors' matches: `start`, `detector`, `end`, `certain`, `votes` and traits.

    Positions count code points from 0. `votes` tells which of the `LABELERS` fired. The traits are
    the `shape` of the match and its `neighbour`, the word before it, hashed to a few classes each.
    """
    needs = list(dict.fromkeys(detector.needs for detector in DETECTORS))

    def propose(present: Column) -> Column:
        proposals = (
            F.when(present[needs.index(detector.needs)], _run_detector(text, number))
            for number, detector in enumerate(DETECTORS)
        )
        return F.flatten(F.array_compact(F.array(*proposals)))

    return let(F.array(*(text.rlike(pattern) for pattern in needs)), propose)


def _run_detector(text: Column, number: int) -> Column:
    """One detector's candidates, or null. Positions are sums of the lengths of matches and gaps."""
    pattern = DETECTORS[number].pattern

    def locate(values: Column, gaps: Column) -> Column:
        def describe(end: Column, i: Column) -> Column:
            return _build_candidate(
                number, values[i], end, F.right(gaps[i], F.lit(CONTEXT_CHARS))
            )

        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(array_scan(steps, lambda a, b: a + b), describe)

    def if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0, let(F.split(text, pattern), lambda g: locate(values, g))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def _build_candidate(number: int, value: Column, end: Column, before: Column) -> Column:
    detector = DETECTORS[number]

    def follows(cues: Iterable[str]) -> Column:
        return before.rlike(
            rf"(?iU)\b{_alternation_pattern(cues)}\b(?:[^\w\n]++\w++){{0,2}}[^\w\n]*+\z"
        )

    certain = detector.is_certain(value) if detector.is_certain else F.lit(False)
    refuted = ~certain if detector.is_certain else F.lit(False)
    votes = F.array(
        certain | value.rlike(detector.well_formed),
        refuted | value.rlike(detector.implausible),
        value.rlike(detector.listed),
        value.rlike(detector.everyday),
        follows(detector.cues),
        follows(TECHNICAL_CUES),
    )
    shape = F.regexp_replace(value, r"[\p{L}\p{N}]+", "a")
    neighbour = F.lower(F.regexp_extract(before, r"(\p{L}++)\P{L}*+\z", 1))
    return F.struct(
        (end - F.length(value)).alias("start"),
        F.lit(number).alias("detector"),
        end.alias("end"),
        certain.alias("certain"),
        votes.alias("votes"),
        F.pmod(F.hash(shape), F.lit(NUM_SHAPE_BUCKETS)).alias("shape"),
        F.pmod(F.hash(neighbour), F.lit(NUM_NEIGHBOUR_BUCKETS)).alias("neighbour"),
    )

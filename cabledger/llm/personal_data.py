"""Detect personal data (PII) in text: contact details, street names, account numbers, credentials and names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import regex

from cabledger.llm.spans import Span

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"
STREET = "street"
NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY, STREET)

# Common given names in Latin, Cyrillic and Greek script. Production corpora need a longer list.
GIVEN_NAMES = (
    dict.fromkeys(
        """alice amanda anna barbara camille carmen catherine charlotte claire claudia elena elizabeth emily emma fatima
    hannah helen ingrid isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria maría marie mary
    monika nancy nathalie olivia patricia petra priya sabine sarah sofia sophie susan ursula
    анна дарья екатерина елена ирина мария наталья ольга светлана татьяна
    άννα βασιλική δήμητρα ελένη κατερίνα μαρία σοφία""".split(),
        FEMALE,
    )
    | dict.fromkeys(
        """ahmed alejandro andreas andrew anthony antonio bob carlos charles christopher daniel david diego edward françois
    george hans henry jacques james javier john josé joseph juan jürgen klaus louis luis manuel matthew michael miguel
    mohammed nicolas pablo paul peter philippe pierre richard robert stefan thomas william wolfgang
    александр алексей андрей владимир дмитрий иван михаил николай павел сергей
    βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος""".split(),
        MALE,
    )
)
# Maps each honorific to the kind of given name that may follow it.
TITLES = (
    dict.fromkeys(
        "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Κυρία".split(), FEMALE
    )
    | dict.fromkeys("Herr Monsieur Mr Señor Sir Sr Господин Κύριος".split(), MALE)
    | dict.fromkeys("Dr Prof".split(), GIVEN)
)
# Maps feminine family name suffixes to their masculine forms.
FEMININE_ENDINGS = {"ова": "ов", "ева": "ев", "ина": "ин", "ская": "ский", "ου": "ος"}

# API key prefixes of common services.
_API_KEY_PREFIX = r"(?:AKIA|AIza|eyJ|gh[oprsu]_|sk[_-]|xox[abp]-)"
_PLACE_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){0,2}"


class _PiiPattern(NamedTuple):
    """An expensive regex ``pattern`` and a cheap prefilter, ``hint``, that a line must match first."""

    hint: re.Pattern
    pattern: str


# Each group is named after an entity kind and captures the text to replace. Earlier patterns take precedence.
_PII_PATTERNS = (
    _PiiPattern(
        re.compile("@"),
        r"(?<![\w.+%-]) (?P<email> [\w.+%-]++ @ (?:[\w-]{1,63}\.){1,8} ) \p{L}{2,24}",
    ),
    _PiiPattern(
        re.compile("[:=]"),
        r"""
        (?i: token | secret | passw(?:or)?d | (?:api|access)[_-]?key ) \w{0,20} ["']? [ \t]{0,8} [:=] [ \t]{0,8}
        (?: ["'] | (?=[^\s"']{0,64}[0-9]) ) (?&key_prefix)? (?P<secret> [^\s"']{5,} [^\s"'.,;)\]}] )
        """,
    ),
    _PiiPattern(
        re.compile(f"Bearer |{_API_KEY_PREFIX}"),
        r"\b (?:Bearer[ ] (?&key_prefix)? | (?&key_prefix)) (?P<secret> [A-Za-z0-9_-]{16,}+ (?:\.[A-Za-z0-9_-]++)*+ )",
    ),
    _PiiPattern(re.compile("://"), r":// [^\s/:@]{0,64}+ : (?P<secret> [^\s/@]++ ) @"),
    _PiiPattern(
        re.compile(
            r"[0-9](?:(?:[ ./()-]{0,2}[0-9]){6}|\.[0-9]+\.|(?<=[A-Z]{2}.)[0-9])|[:-][0-9A-Fa-f]{1,4}[:-]"
        ),
        r"""
        (?<!\w|[0-9][.,]) (?:
          (?P<iban> [A-Z]{2} [0-9]{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})? )
        | (?P<card> [0-9]{13,19} | [0-9]{4} (?:[ -][0-9]{4}){3} | 3[0-9]{3} [ -][0-9]{6} [ -][0-9]{5} )
        | (?P<national_id> [0-9]{3} - [0-9]{2} - [0-9]{4} )
        | (?P<ipv4> [0-9]{1,3} (?:\.[0-9]{1,3}){3} )
        | (?P<mac> [0-9A-Fa-f]{2} (?:[:-][0-9A-Fa-f]{2}){5} ) (?![:-]+\w)
        | (?P<ipv6> [0-9A-Fa-f]{1,4} (?:::?[0-9A-Fa-f]{1,4}){2,7} )
        | (?:\+?1[ .-]?)? (?P<phone> \([0-9]{3}\)[ -]? [0-9]{3} [ .-] [0-9]{4} | [0-9]{3} [.-] [0-9]{3} [.-] [0-9]{4} )
        | \+ (?: [0-9]{1,3}[ .-] | [17] | [0-9]{2} ) (?P<phone> \(?[0-9]{1,4}\)? (?:[ .-]?[0-9]{2,4}){2,4} )
        | 0 (?P<phone> [1-9] (?:[ .][0-9]{2}){4} | [1-9][0-9]{1,3} \)? [ /-] [0-9]{3,4} [ -]? [0-9]{3,4} )
        ) (?!\w|\.[0-9])
        """,
    ),
    _PiiPattern(
        re.compile(
            r" (?:Ave|Blvd|Lane|Road|Rd|St)|tra[ßs]|tr\.|allee|gasse|(?i:aven|boulev|chemin|rue |calle|paseo)"
        ),
        r"""
        (?<!\w|[0-9][.,]) (?:
          [0-9]{1,5}[A-Za-z]? [ ] (?P<street> (?&place) ) [ ] (?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St)
        | [0-9]{1,5} ,? [ ] (?i:avenue|boulevard|chemin|rue) [ ] (?:de[ ]la[ ]|des?[ ]|du[ ])? (?P<street> (?&place) )
        | (?i:avenida|calle|paseo) [ ] (?:de[ ]la[ ]|del?[ ])? (?P<street> (?&place) ) (?=,?[ ][0-9]{1,4}\b)
        | (?P<street> \p{Lu}\p{Ll}{2,30}? ) [ -]? (?:[Ss]tra(?:ß|ss)e|[Ss]tr\.|allee|gasse) (?=[ ][0-9]{1,4}[a-z]?\b)
        ) (?!\w|\.[0-9])
        """,
    ),
)
_PII_PATTERN_KINDS = (
    "email",
    "secret",
    "iban",
    "card",
    "national_id",
    "ipv4",
    "mac",
    "ipv6",
    "phone",
    STREET,
)
# Captures the body of a private key, the only entity that can span multiple lines.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/]{16,}+(?:\r?\n *+[A-Za-z0-9+/]++)*+)"
)
_MIN_IBAN_LENGTH = 15
# Every PII pattern requires one of these characters or starts with one of these words.
_TRIGGER_CHARS = "0123456789@=:_-"
_TRIGGER_WORDS = ("AKIA", "AIza", "Bearer", "eyJ")
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}\b"
_CAPITALISED_RUN = regex.compile(
    rf"\p{{Lu}}(?<!\w.)\p{{Ll}}++(?=(\.)? ({_NAME})(?: ({_NAME}))?)"
)
_CAPITALISED_WORD = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}+\b)")


class Mention(NamedTuple):
    """One occurrence of an entity. All spellings of the entity have the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(
    text: str, given_names: Mapping[str, str] = GIVEN_NAMES
) -> list[Mention]:
    """Return non-overlapping PII mentions in ``text``, sorted by offset."""
    candidates = [
        *_find_pattern_mentions(text),
        *_find_name_mentions(text, given_names),
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to ``digits``."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits that go between ``country`` and ``account``."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02}"


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for key_match in _PRIVATE_KEY.finditer(text):
        yield Mention(*key_match.span(1), "secret", key_match[1])
    for line_span in _find_candidate_lines(text):
        patterns = tuple(
            pii.pattern for pii in _PII_PATTERNS if pii.hint.search(text, *line_span)
        )
        for match in (
            _compile_alternation(patterns).finditer(text, *line_span)
            if patterns
            else ()
        ):
            kind = next(filter(match.groupdict().get, _PII_PATTERN_KINDS))
            start, raw_value = match.start(kind), match[kind]
            # Trim trailing tokens, such as a currency code, that can be mistaken for extra IBAN groups.
            while (
                kind == "iban"
                and " " in raw_value
                and not _normalise_value(kind, raw_value)
            ):
                raw_value = raw_value.rpartition(" ")[0]
            if value := _normalise_value(kind, raw_value):
                yield Mention(start, start + len(raw_value), kind, value)


def _find_candidate_lines(text: str) -> list[Span]:
    line_spans = set()
    for trigger in (*_TRIGGER_CHARS, *_TRIGGER_WORDS):
        end = 0
        while (offset := text.find(trigger, end)) >= 0:
            end = text.find("\n", offset) + 1 or len(text)
            line_spans.add((text.rfind("\n", 0, offset) + 1, end))
    return sorted(line_spans)


@cache
def _compile_alternation(patterns: tuple[str, ...]) -> regex.Pattern:
    definitions = (
        f"(?(DEFINE)(?P<key_prefix>{_API_KEY_PREFIX})(?P<place>{_PLACE_NAME}))"
    )
    return regex.compile(f"(?:{'|'.join(patterns)}){definitions}", regex.VERBOSE)


def _normalise_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of ``raw_value``, or None if it fails validation for ``kind``."""
    compact = "".join(filter(str.isalnum, raw_value)).lower()
    match kind:
        case "secret":
            return raw_value if compact else None
        case "email" | "street":
            return raw_value.lower() if compact else None
        case "ipv4":
            octets = [int(octet) for octet in raw_value.split(".")]
            return ".".join(map(str, octets)) if max(octets) < 256 else None
        case "ipv6":
            return raw_value.lower() if _is_ipv6(raw_value) else None
        case "iban":
            is_valid = len(compact) >= _MIN_IBAN_LENGTH and compact[
                2:4
            ] == iban_check_digits(compact[:2], compact[4:])
            return compact if is_valid else None
        case "card":
            # Accept 16-digit numbers even if the Luhn check fails: a mistyped number is still sensitive.
            return (
                compact
                if len(compact) == 16 or compact[-1] == luhn_check_digit(compact[:-1])
                else None
            )
    return compact if len(compact) >= 7 else None


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _find_name_mentions(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Detect names starting with a title or known given name, then yield every capitalised use of their words."""
    kind_by_word: dict[str, str] = {}
    for match in _CAPITALISED_RUN.finditer(text):
        first, period, second, third = match.group(0, 1, 2, 3)
        if first in TITLES:
            words = [second, third] if third else [second]
            kind = TITLES[first]
        elif first.lower() in given_names and not period:
            words = (
                [first, second, third]
                if third and second.lower() in given_names
                else [first, second]
            )
            kind = GIVEN
        else:
            continue
        for word in words:
            kind_by_word.setdefault(
                word.lower(),
                given_names.get(word.lower(), FAMILY if word == words[-1] else kind),
            )
    for match in _CAPITALISED_WORD.finditer(text) if kind_by_word else ():
        if kind := kind_by_word.get(word := match[0].lower()):
            yield Mention(
                *match.span(), kind, _to_masculine(word) if kind == FAMILY else word
            )


def _to_masculine(family_name: str) -> str:
    for feminine, masculine in FEMININE_ENDINGS.items():
        if family_name.endswith(feminine):
            return family_name.removesuffix(feminine) + masculine
    return family_name

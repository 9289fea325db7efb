"""Keyed pseudonymisation with surrogates that preserve each entity's kind, format, script and gender."""

from __future__ import annotations

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

from cabledger.llm.personal_data import (
    FAMILY,
    FEMALE,
    FEMININE_ENDINGS,
    GIVEN,
    MALE,
    NAME_KINDS,
    STREET,
    Mention,
    iban_check_digits,
    luhn_check_digit,
)

# After this many collisions a format is considered exhausted, and each further attempt adds one character.
_FORMAT_PRESERVING_ATTEMPTS = 8
# Given names are drawn from the name list for this many attempts, then fall back to synthetic names.
_ATTEMPTS_FROM_LIST = 2
# Consonants, vowels and per-kind endings used to build synthetic names, keyed by script.
_NAME_PARTS = {
    "LATIN": (
        "bdfgklmnprstv",
        "aeiou",
        {FEMALE: "na", MALE: "ro", GIVEN: "n", FAMILY: "ton", STREET: "l"},
    ),
    "CYRILLIC": (
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: "на", MALE: "мир", GIVEN: "ша", FAMILY: "нов", STREET: "ная"},
    ),
    "GREEK": (
        "βγδζθκλμνπρτφ",
        "αεηιο",
        {FEMALE: "να", MALE: "της", GIVEN: "ν", FAMILY: "κος", STREET: "λας"},
    ),
}


class SurrogateGenerator:
    """Derives surrogates deterministically from a ``secret``, the entity and the attempt, so no lookup table is needed."""

    def __init__(self, secret: bytes, given_names: Mapping[str, str]) -> None:
        self._secret = secret
        self._listed: dict[tuple[str, str], list[str]] = {}
        for name, kind in sorted(given_names.items()):
            self._listed.setdefault((kind, _get_unicode_script(name[0])), []).append(
                name
            )

    def draw(self, kind: str, value: str, attempt: int) -> str:
        """Generate a surrogate of the same ``kind`` and normalised form. Increment ``attempt`` to resolve collisions."""
        rng = self._dice(f"{kind}\0{attempt}\0{value}")
        extra_length = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
        if kind in NAME_KINDS:
            return self._name(kind, value, attempt, rng)
        if kind == "ipv4":
            octets = (
                1 + next(rng) % 223,
                next(rng) % 256,
                next(rng) % 256,
                next(rng) % 256,
            )
            return ".".join(map(str, octets)) + _randomise_preserving_format(
                "0" * extra_length, rng
            )
        if kind == "card":
            digits = value[0] + _randomise_preserving_format(
                value[1:-1] + "0" * extra_length, rng
            )
            return digits + luhn_check_digit(digits)
        if kind == "phone":
            # Avoid a leading 0 or 1, which would be read as a dialling prefix.
            return _pick("23456789", rng) + _randomise_preserving_format(
                value[1:] + "0" * extra_length, rng
            )
        if kind == "iban":
            account = _randomise_preserving_format(value[4:] + "0" * extra_length, rng)
            return value[:2] + iban_check_digits(value[:2], account) + account
        first_alnum = next(
            index for index, character in enumerate(value) if character.isalnum()
        )
        return _randomise_preserving_format(
            value[:first_alnum] + "0" * extra_length + value[first_alnum:], rng
        )

    def written(self, mention: Mention, original: str, attempt: int) -> str:
        """Return the surrogate for ``mention``, formatted with the case, separators and gender ending of ``original``."""
        surrogate = self.draw(mention.kind, mention.value, attempt)
        if mention.kind in NAME_KINDS:
            inflected = (
                surrogate
                if original.lower() == mention.value
                else _to_feminine(surrogate)
            )
            return inflected.upper() if original.isupper() else inflected.capitalize()
        if mention.kind in ("ipv4", "secret"):
            return surrogate
        characters = list(filter(str.isalnum, surrogate))
        extra_length = len(characters) - sum(map(str.isalnum, original))
        replacements = iter(
            ["".join(characters[: extra_length + 1]), *characters[extra_length + 1 :]]
        )
        replaced = (next(replacements) if old.isalnum() else old for old in original)
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original, replaced)
        )

    def _dice(self, seed: str) -> Iterator[int]:
        """Yield an infinite stream of pseudorandom 32-bit integers from ``seed``, unpredictable without the secret."""
        key = hmac.digest(self._secret, seed.encode(), "sha256")
        for counter in count():
            digest = hashlib.blake2b(counter.to_bytes(8), key=key).digest()
            yield from (
                int.from_bytes(digest[start : start + 4])
                for start in range(0, len(digest), 4)
            )

    def _name(self, kind: str, value: str, attempt: int, rng: Iterator[int]) -> str:
        script = _get_unicode_script(value[0])
        if attempt < _ATTEMPTS_FROM_LIST and (kind, script) in self._listed:
            return _pick(self._listed[kind, script], rng)
        if script not in _NAME_PARTS:
            return _randomise_preserving_format(value + value[-1] * attempt, rng)
        consonants, vowels, endings = _NAME_PARTS[script]
        n_syllables = max(2, attempt + (kind in (FAMILY, STREET)))
        return (
            "".join(
                _pick(consonants, rng) + _pick(vowels, rng) for _ in range(n_syllables)
            )
            + endings[kind]
        )


def _randomise_preserving_format(value: str, rng: Iterator[int]) -> str:
    """Randomise digits and letters, preserving character class, script and case. Hexadecimal values stay hexadecimal."""
    is_hexadecimal = all(
        character in string.hexdigits for character in value if character.isalnum()
    )
    alphabets = {
        character: _get_alphabet(character, is_hexadecimal) for character in set(value)
    }
    return "".join(_pick(alphabets[character], rng) for character in value)


def _get_alphabet(character: str, is_hexadecimal: bool) -> Sequence[str]:
    if not character.isalpha():
        return string.digits if character.isalnum() else character
    if (script := _get_unicode_script(character)) == "LATIN":
        letters = (
            string.ascii_uppercase if character.isupper() else string.ascii_lowercase
        )
        return letters[:6] if is_hexadecimal else letters
    block_start = ord(character) // 64 * 64
    category = unicodedata.category(character)
    candidates = (
        letter
        for letter in map(chr, range(block_start, block_start + 64))
        if letter.swapcase().swapcase() == letter
    )
    letters = [
        letter
        for letter in candidates
        if (_get_unicode_script(letter), unicodedata.category(letter))
        == (script, category)
    ]
    return letters or character


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _pick(choices: Sequence[str], rng: Iterator[int]) -> str:
    return choices[next(rng) % len(choices)]


def _to_feminine(family_name: str) -> str:
    for feminine, masculine in FEMININE_ENDINGS.items():
        if family_name.endswith(masculine):
            return family_name.removesuffix(masculine) + feminine
    return family_name

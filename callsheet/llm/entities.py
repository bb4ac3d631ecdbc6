"""PII entity types, with their detection patterns and surrogate generators.

An entity is encoded as ``kind:value``, with the value normalized for formatting and case, so all
variants of the same phone number, address or name map to one entity.
"""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from random import Random

import regex

# From this attempt on, surrogates are padded so that a small value space cannot be exhausted.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# Common given names by script and gender. A name is only replaced by another from the same pool.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice anna barbara camille carmen catherine claire elena elizabeth emily emma hannah"
        " isabel jane jennifer jessica julia laura linda lucia maria marie mary monika olivia"
        " patricia sabine sarah sophie susan"
    ),
    ("latin", "male"): (
        "andreas antonio carlos charles daniel david george hans henry jacques james javier john"
        " josé joseph juan klaus louis manuel michael nicolas pablo paul peter pierre richard"
        " robert stefan thomas william"
    ),
    (
        "cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай сергей",
    ("greek", "female"): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης χρήστος",
}
_TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
# Suffixes that indicate the gender of a family name.
_SURNAME_SUFFIXES = (
    "ова ева ина ская ов ев ин ский ova ová ska ski dóttir son ου ος ης".split()
)
# Context keywords: street name suffixes, and labels that precede an account or document number.
_STREET_TYPES = "Avenue Boulevard Drive Lane Road Street Terrace".split()
_NUMBER_LABELS = (
    "account acct card passport carte compte cuenta tarjeta karte konto".split()
)
# Letters are substituted within their group, which keeps words pronounceable.
_LETTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

_NAME_POOLS = {
    name: pool.split() for pool in GIVEN_NAMES.values() for name in pool.split()
}
_GIVEN_NAME_PATTERN = "|".join(map(str.capitalize, _NAME_POOLS))
_TITLE_PATTERN = rf"(?:{'|'.join(_TITLES)})\.?"
_NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)?"
_FULL_NAME_PATTERN = regex.compile(
    rf"\b(?:(?:{_TITLE_PATTERN} ){{1,4}}(?:(?P<word>{_NAME_WORD_PATTERN}) )?|(?P<word>{_GIVEN_NAME_PATTERN}) )"
    rf"(?:(?P<word>{_GIVEN_NAME_PATTERN}) |\p{{Lu}}\. ){{0,4}}(?P<word>{_NAME_WORD_PATTERN})"
)
_CAPITALIZED_WORD_PATTERN = regex.compile(rf"\b{_NAME_WORD_PATTERN}\b")

# RE2 prefilter that matches every text containing a mention. Much cheaper than full detection.
MENTION_PREFILTER_PATTERN = rf"[\p{{Nd}}@:=_]|A[KS]IA|AIza|xox|eyJ|KEY-|(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) \p{{Lu}}"


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    digits = list(map(int, reversed(number)))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(number: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    return (
        int("".join(str(int(character, 36)) for character in number[4:] + number[:4]))
        % 97
        == 1
    )


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def _compile_matcher(pattern: str) -> Callable[[str], object]:
    return regex.compile(pattern).match


@lru_cache(maxsize=4096)
def _get_alphabet(character: str) -> str:
    """Return the characters of the same script, case and class. Punctuation maps to itself."""
    for group in (string.digits, *_LETTER_GROUPS, *map(str.upper, _LETTER_GROUPS)):
        if character in group:
            return group
    if not character.isalnum():
        return character

    def get_category_and_script(char: str) -> tuple[str, str]:
        return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]

    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        c
        for c in block
        if get_category_and_script(c) == get_category_and_script(character)
    )


def _randomize_characters(text: str, random: Random) -> str:
    return "".join(random.choice(_get_alphabet(character)) for character in text)


def _fake_number(text: str, random: Random) -> str:
    candidates = (_randomize_characters(text, random) for _ in count())
    return next(candidate for candidate in candidates if not candidate.startswith("0"))


def _fake_non_luhn_number(text: str, random: Random) -> str:
    candidates = (_randomize_characters(text, random) for _ in count())
    return next(candidate for candidate in candidates if not passes_luhn(candidate))


def _fake_secret(text: str, random: Random) -> str:
    for hex_digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if not text.isdigit() and set(text) <= set(hex_digits + ":-"):
            return "".join(
                random.choice(hex_digits) if c in hex_digits else c for c in text
            )
    return _randomize_characters(text, random)


def _fake_ip_address(text: str, random: Random) -> str:
    octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    return ".".join(
        str(random.choice(octet_ranges[len(octet)])) for octet in text.split(".")
    )


@dataclass(frozen=True)
class EntityType:
    """Detection and surrogate rules for a PII type. ``varies`` matches the part to randomize."""

    pattern: str | None = None
    is_valid: Callable[[str], object] = bool
    varies: str = ".+"
    draw: Callable[[str, Random], str] = _randomize_characters
    ignores_case: bool = False
    ignores_layout: bool = False

    def value(self, mention: str) -> str:
        """Return the normalized value of a mention."""
        mention = (
            "".join(filter(str.isalnum, mention)) if self.ignores_layout else mention
        )
        return mention.lower() if self.ignores_case else mention


ENTITY_TYPES = {
    "email": EntityType(
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.){1,127}\p{L}{2,}",
        varies=r".+(?=\.)",
        ignores_case=True,
    ),
    "access_key": EntityType(
        r"\b(?:A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}|(?:gh[opsu]_|sk_live_|xox[abp]-)[\w-]{20,})",
        varies=r"(?:sk_live_|.{4})\K.+",
    ),
    "private_key": EntityType(
        r"PRIVATE KEY-----\s++\K[A-Za-z0-9+/=]{16,}+(?:\s++[A-Za-z0-9+/=]++)*+(?=\s*+-----END)",
        _compile_matcher(r"(?:[\W_]*+[^\W_]){4}"),
        varies=r"(?s).+",
    ),
    "web_token": EntityType(
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", varies=r"\.eyJ\K.+"
    ),
    "secret": EntityType(
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? *"""
        r"""(?:= *["']?|: *["']|: *(?=[^\s"']{0,64}\d))\K[^\s"']{5,}[^\s"'.,;)]""",
        _compile_matcher(r"(?:[\W_]*+[^\W_]){4}"),
        draw=_fake_secret,
    ),
    "iban": EntityType(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
        varies="(?<=..).+",
        ignores_layout=True,
    ),
    "card": EntityType(
        r"\b[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})\b",
        passes_luhn,
        varies="(?<=..).+",
        ignores_layout=True,
    ),
    "social_security": EntityType(
        r"\b\d{3}-\d{2}-\d{4}\b",
        _compile_matcher(r"(?!000|666|9)...(?!00)..(?!0000)"),
        ignores_layout=True,
    ),
    "ipv4": EntityType(
        r"\b(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)",
        _is_ip_address,
        draw=_fake_ip_address,
    ),
    "ipv6": EntityType(
        r"\b(?<!:)[[:xdigit:]]{4}(?:::?[[:xdigit:]]{1,4}){1,7}\b",
        _is_ip_address,
        draw=_fake_secret,
        ignores_case=True,
    ),
    # The match excludes the country code, so a number is the same entity with or without it.
    "phone": EntityType(
        r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\+1\K\d{10}\b"
        r"|\+[2-9]\d{0,2}[ .-]?\K(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}\b"
        r"|\b0[1-9]\d{0,3}(?:[ /-]\d{2,8}){1,4}\b",
        _compile_matcher(r"(?:0?[^0]\d{8,12}|(?!0+$)\d{10})$"),
        varies="[^0].*",
        draw=_fake_number,
        ignores_layout=True,
    ),
    # A number with no valid checksum, such as a mistyped card, is only detected after a label.
    "account_number": EntityType(
        rf"\b(?i:(?:{'|'.join(_NUMBER_LABELS)})(?: (?:number|no\.|nr\.))?)[ :#]{{1,3}}"
        r"\K\d(?:[ -]?\d){7,18}\b",
        _compile_matcher(r"(?!(.)\1*$)"),
        draw=_fake_non_luhn_number,
        ignores_layout=True,
    ),
    "street_address": EntityType(
        rf"\b[1-9]\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}(?= (?:{'|'.join(_STREET_TYPES)})\b)",
        draw=_fake_number,
        ignores_case=True,
    ),
    "given_name": EntityType(ignores_case=True),
    "family_name": EntityType(
        is_valid=lambda name: name not in _NAME_POOLS,
        varies=rf"..+?(?=(?:{'|'.join(_SURNAME_SUFFIXES)})?$)",
        ignores_case=True,
    ),
}
_ENTITY_PATTERNS = {
    kind: regex.compile(spec.pattern)
    for kind, spec in ENTITY_TYPES.items()
    if spec.pattern
}


def detect_mentions(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, entity)`` per mention. Overlaps resolve to the earliest, then longest.

    A person's name is detected by a title or a known given name. Other capitalized occurrences of
    any part of that name in the text are then also reported.
    """
    matches = [
        (kind, match)
        for kind in _ENTITY_PATTERNS
        for match in _ENTITY_PATTERNS[kind].finditer(text)
    ]
    name_parts = {
        word.lower()
        for match in _FULL_NAME_PATTERN.finditer(text)
        for word in match.captures("word")
    }
    for match in _CAPITALIZED_WORD_PATTERN.finditer(text) if name_parts else ():
        if match[0].lower() in name_parts:
            matches.append(
                (
                    "given_name" if match[0].lower() in _NAME_POOLS else "family_name",
                    match,
                )
            )
    last_end = 0
    for kind, match in sorted(
        matches, key=lambda item: (item[1].start(), -item[1].end())
    ):
        value = ENTITY_TYPES[kind].value(match[0])
        if match.start() >= last_end and ENTITY_TYPES[kind].is_valid(value):
            last_end = match.end()
            yield *match.span(), f"{kind}:{value}"


def proposal(key: bytes, entity: str, attempt: int) -> str:
    """Generate a candidate surrogate with the same type, script and format as the entity.

    The result is deterministic, but cannot be predicted without the key.
    """
    kind, value = entity.split(":", 1)
    if kind == "given_name":
        # Sort the pool by HMAC and rotate it by one, so no two names get the same surrogate.
        shuffled_pool = sorted(
            _NAME_POOLS[value], key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        return f"{kind}:{shuffled_pool[shuffled_pool.index(value) - 1]}"
    spec = ENTITY_TYPES[kind]
    random = Random(hmac.digest(key, f"{attempt}:{entity}".encode(), "sha256"))
    start, end = regex.search(spec.varies, value).span()
    candidates = (
        value[:start] + spec.draw(value[start:end], random) + value[end:]
        for _ in count()
    )
    fake_value = next(filter(spec.is_valid, candidates))
    pad_char = value[-1] if len(_get_alphabet(value[-1])) > 1 else "0"
    return f"{kind}:{fake_value}{_randomize_characters(pad_char * (attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1), random)}"


def in_spelling(mention: str, surrogate: str) -> str:
    """Return the surrogate's value with the formatting and case of the mention it replaces."""
    kind, value = surrogate.split(":", 1)
    if ENTITY_TYPES[kind].ignores_layout:
        characters = iter(value)
        return "".join(
            [*(next(characters) if c.isalnum() else c for c in mention), *characters]
        )
    if ENTITY_TYPES[kind].ignores_case:
        cased = [
            new.upper() if old.isupper() else new for old, new in zip(mention, value)
        ]
        return "".join(cased) + value[len(cased) :]
    return value

"""Detect structured PII in text and generate surrogate values for pseudonymization.

An entity is identified by its ``kind`` and a normalized ``value`` that is independent of
formatting, such as the digits of a number or a lowercased address.
"""

import hmac
import random
import re
import string
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address

from pipewatch.llm.names import GIVEN_NAMES, to_masculine_form, detect_script

Mention = tuple[int, int, str, str]

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"

# English street name suffixes.
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"

# Latin, Greek and Cyrillic only. In scripts written without spaces, an email match would extend
# into the surrounding sentence.
_LETTERS = r"A-Za-zÀ-ԯ"
_WORD, _MARKS = rf"{_LETTERS}0-9_", r".%'+\-"
_EMAIL = (
    rf"(?<![{_WORD}{_MARKS}])[{_MARKS}]*+"
    rf"(?P<email>[{_WORD}][{_WORD}{_MARKS}]*+@(?:[{_WORD}-]++\.)+[{_LETTERS}]{{2,}})"
)

# Order matters: if several patterns match at the same position, the first takes precedence.
_NUMBERS = {
    "device": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:[\w:])",
    "ipv6": rf"(?:[23]{_HEX}{{3}}|[Ff][C-Ec-e]{_HEX}{{2}})(?:::?{_HEX}{{1,4}}){{1,7}}(?!:\w)",
    "street": rf"[1-9]\d{{0,4}}(?: [A-Z][a-z]+){{1,3}}?(?= (?:{_STREET_TYPES})\b)",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
}
_NUMBER = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBERS.items())
_STRUCTURED = re.compile(rf"{_EMAIL}|(?a:(?<!\w)(?<!\d\.)(?:{_NUMBER})(?!\w|\.\d))")

# Arrow regex used as a prefilter. Texts that do not match it can skip the full scan.
STRUCTURED_PII_PREFILTER = "[0-9@]"

# After this many attempts, surrogates grow longer than the original so an unused one always exists.
_SAME_FORMAT_ATTEMPTS = 16


def structured_mentions(text: str) -> Iterator[Mention]:
    """Yield (start, end, kind, value) for email, network and street addresses and identifiers.

    Any 16-digit number is treated as a card number. Other lengths must pass the Luhn check.
    """
    for match in _STRUCTURED.finditer(text):
        kind = match.lastgroup
        if value := _normalize_value(kind, match[kind].lower()):
            yield *match.span(kind), kind, value


def _normalize_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of a match, or None if it fails validation for its kind."""
    if kind in ("email", "ip", "street"):
        return raw_value
    if kind == "ipv6":
        try:
            return IPv6Address(raw_value).compressed
        except AddressValueError:
            return None
    if kind == "phone":
        raw_value = re.sub(r"^\+(?:1|\d{1,3}(?=\D))", "", raw_value)
    value = re.sub(r"\W", "", raw_value)
    if (
        kind == "card"
        and len(value) != 16
        and value[-1] != _luhn_check_digit(value[:-1])
    ):
        return None
    return value


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate value deterministically from the key, entity and attempt number."""
    if kind == "given_name":
        shuffled_names = sorted(
            GIVEN_NAMES[value], key=lambda name: _hmac_digest(key, name)
        )
        return shuffled_names[shuffled_names.index(value) - 1]
    rng = random.Random(_hmac_digest(key, f"{kind} {attempt} {value}"))
    extra_length = attempt // _SAME_FORMAT_ATTEMPTS
    if kind in ("family_name", "female_name", "male_name"):
        return _generate_name(kind, value, extra_length, rng)
    if kind == "street":
        return str(rng.randint(1, 9)) + _randomize_chars(
            "0" * extra_length + value[1:], rng
        )
    if kind == "device":
        # The first byte marks a locally administered MAC address, which vendors never assign.
        return f"02{rng.getrandbits(40):010x}"
    if kind == "email":
        local_part, domain = value.split("@")
        first_label, *_, tld = domain.split(".")
        # These three domains are reserved for examples, so the address cannot belong to anyone.
        reserved_domain = f"example.{tld if tld in ('net', 'org') else 'com'}"
        return f"{_randomize_chars(local_part + '0' * extra_length, rng)}@{_randomize_chars(first_label, rng)}.{reserved_domain}"
    if kind == "ipv6" or (kind == "ip" and extra_length):
        return "2001:db8:" + ":".join(f"{rng.getrandbits(16):x}" for _ in range(6))
    if kind == "ip":
        octet_ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        return ".".join(
            str(rng.randint(*octet_ranges[len(octet)])) for octet in value.split(".")
        )
    surrogate = _randomize_chars(value + "0" * extra_length, rng)
    if kind == "card":
        return (payload := value[0] + surrogate[1:-1]) + _luhn_check_digit(payload)
    if kind == "iban":
        checksum_input = int(
            "".join(str(int(c, 36)) for c in f"{surrogate[4:]}{value[:2]}00")
        )
        return f"{value[:2]}{98 - checksum_input % 97:02}{surrogate[4:]}"
    return surrogate


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the case, separators and gender of the original mention."""
    if kind == "family_name" and to_masculine_form(mention.lower()) != mention.lower():
        script = detect_script(mention)
        surrogate = surrogate.removesuffix(script.male_ending) + script.female_ending
    if kind.endswith("_name") or kind == "street":
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if mention.isupper():
        surrogate = surrogate.upper()
    if kind in ("email", "ip", "ipv6"):
        return surrogate
    # Substitute from right to left to preserve a phone number's country code.
    remaining_chars = list(surrogate)
    substituted = [
        remaining_chars.pop() if c.isalnum() and remaining_chars else c
        for c in reversed(mention)
    ]
    return "".join(remaining_chars + substituted[::-1])


def _hmac_digest(key: bytes, text: str) -> bytes:
    return hmac.digest(key, text.encode(), "sha256")


def _generate_name(
    kind: str, value: str, extra_syllables: int, rng: random.Random
) -> str:
    """Generate a name from random syllables in the value's script, with a kind-specific suffix."""
    script = detect_script(value)
    suffixes = {
        "female_name": script.female_given_ending,
        "male_name": script.male_given_ending,
    }
    letter_pools = [script.consonants, script.vowels] * (
        max(2, len(value) // 3) + extra_syllables
    )
    while True:
        stem = "".join(map(rng.choice, [*letter_pools, script.consonants]))
        candidate = stem + suffixes.get(kind, script.male_ending)
        if candidate.capitalize() not in GIVEN_NAMES:
            return candidate


def _randomize_chars(value: str, rng: random.Random) -> str:
    """Replace each digit, vowel and consonant with a random one of the same class and script."""

    def get_replacement_chars(character: str) -> str:
        if not character.isalpha():
            return string.digits if character.isdigit() else character
        script = detect_script(character)
        return script.vowels if character in script.vowels else script.consonants

    return "".join(rng.choice(get_replacement_chars(character)) for character in value)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

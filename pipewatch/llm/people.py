"""Rule-based detection of person names in a single text.

A capitalised word is treated as a name only with supporting evidence: a known given name, a title,
an intro phrase such as "my name is", or a matching email address. Once a name is detected, its
standalone and upper-case occurrences in the same text also match. Initials and particles such as
"van" are not reported.
"""

import re
from collections.abc import Iterator

from pipewatch.llm.names import (
    FEMALE_NAMES,
    FEMALE_TITLES,
    GIVEN_NAMES,
    INTRO_PHRASES,
    MALE_TITLES,
    PARTICLES,
    TITLES,
    to_masculine_form,
    detect_script,
)

_UPPER, _LOWER = (
    "[" + "".join(filter(is_cased, map(chr, range(0x2000)))) + "]"
    for is_cased in (str.isupper, str.islower)
)
_GIVEN, _TITLE, _PARTICLE, _INTRODUCTION = (
    f"(?:{'|'.join(words)})"
    for words in (GIVEN_NAMES, TITLES, PARTICLES, INTRO_PHRASES)
)

# A single name word, including compound forms such as O'Neill, McKay or Smith-Jones.
_NAME = rf"(?!{_TITLE}\b)(?:{_UPPER}['’])?{_UPPER}{_LOWER}++(?:-?{_UPPER}{_LOWER}++){{0,3}}\b"
_INFIX = rf"(?:{_UPPER}\. ?){{0,3}}(?:(?i:{_PARTICLE}) ){{0,2}}"
_FAMILY = rf"{_INFIX}(?P<family>{_NAME})"

_ANY_NAME = re.compile(rf"\b(?:{_NAME}|{_UPPER}++(?:[-'’]{_UPPER}{{2,}}+){{0,3}}\b)")
_FULL_NAME = re.compile(rf"\b(?=(?P<given>{_NAME}(?: {_GIVEN}){{0,3}}) {_FAMILY})")
_TITLED_FAMILY_NAME = re.compile(rf"\b{_TITLE}\.? (?>{_FAMILY})(?! {_INFIX}{_NAME})")
_INTRODUCED_NAME = re.compile(rf"\b(?i:{_INTRODUCTION}) (?P<given>{_NAME})")
_NAME_PREFIX = re.compile(
    rf"\b(?:(?:{_TITLE}\.? ){{1,4}}|(?i:{_INTRODUCTION}) ){_INFIX}"
)
_TRAILING_EMAIL = re.compile(r'"? <[^\s<>@]++@')
_NAME_IN_EMAIL = re.compile(r"\b([^\W\d_]++)[._]([^\W\d_]++)\d*+@")

# Arrow regex prefilter: texts that do not match can skip name detection.
NAME_PREFILTER = rf"(?:{_TITLE}|{_GIVEN})(?:-\pL+)*\.? (?:{_PARTICLE} )*\p{{Lu}}|(?i:{_INTRODUCTION})|@"


def name_mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, value) for each word of a detected name.

    Known given names have the kind ``given_name``. Other given names are ``female_name`` or
    ``male_name``, inferred from the title, a known name part or the last letter, in that order.
    """
    entities = _classify_name_words(text)
    entities |= {name.upper(): entity for name, entity in entities.items()}
    for match in _ANY_NAME.finditer(text if entities else ""):
        if match[0] in entities:
            yield *match.span(), *entities[match[0]]


def _classify_name_words(text: str) -> dict[str, tuple[str, str]]:
    """Map each name word to its (kind, value). The strongest evidence takes precedence."""
    entities = {}

    def add_entities(match: re.Match, prefix: str = "") -> None:
        parts = match.groupdict()
        for name in parts.get("given", "").split():
            entities.setdefault(name, _classify_given_name(name, prefix))
        for name in parts.get("family", "").split():
            entities.setdefault(name, _classify_family_name(name))

    full_names = list(_FULL_NAME.finditer(text))
    known_names = (
        match
        for match in full_names
        if _get_known_given_names(match["given"].split()[0])
    )
    for match in (*known_names, *_TITLED_FAMILY_NAME.finditer(text)):
        add_entities(match)

    prefixes = {prefix.end(): prefix[0] for prefix in _NAME_PREFIX.finditer(text)}
    email_names = set(map(frozenset, _NAME_IN_EMAIL.findall(text.lower())))
    for match in full_names:
        first_word = match["given"].split()[0]
        # A known family name does not start a full name, e.g. in "Frau Berg Blumen schenken".
        if entities.get(first_word) == _classify_family_name(first_word):
            continue
        precedes_email = match["given"] == first_word and _TRAILING_EMAIL.match(
            text, match.end("family")
        )
        appears_in_email = (
            frozenset([first_word.lower(), match["family"].lower()]) in email_names
        )
        if match.start() in prefixes or precedes_email or appears_in_email:
            add_entities(match, prefixes.get(match.start(), ""))
    for match in _INTRODUCED_NAME.finditer(text):
        add_entities(match)
    return entities


def _get_known_given_names(name: str) -> list[str]:
    return [part for part in name.split("-") if part in GIVEN_NAMES]


def _classify_family_name(name: str) -> tuple[str, str]:
    return (
        ("given_name", name)
        if name in GIVEN_NAMES
        else ("family_name", to_masculine_form(name.lower()))
    )


def _classify_given_name(name: str, prefix: str) -> tuple[str, str]:
    if name in GIVEN_NAMES:
        return "given_name", name
    titles = prefix.replace(".", "").split()
    is_female, *_ = (
        *(
            title in FEMALE_TITLES
            for title in titles
            if title in FEMALE_TITLES + MALE_TITLES
        ),
        *(part in FEMALE_NAMES for part in _get_known_given_names(name)),
        name[-1] in detect_script(name).female_letters,
    )
    return "female_name" if is_female else "male_name", name.lower()

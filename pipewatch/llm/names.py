"""Alphabets, given names and titles used to detect person names and generate surrogates."""

import unicodedata
from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """An alphabet with its common given names and gendered suffixes for surrogate names.

    ``female_letters`` lists the final letters that suggest a female given name.
    """

    vowels: str
    consonants: str
    female: str
    male: str
    female_letters: str
    female_given_ending: str
    male_given_ending: str
    female_ending: str = ""
    male_ending: str = ""


# Keyed by the first word of the Unicode character names in each script.
SCRIPTS = {
    "LATIN": Script(
        vowels="aeiou",
        consonants="bcdfghjklmnprstvz",
        female="""Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma
            Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
            Maria María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""",
        male="""Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques
            James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel
            Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""",
        female_letters="a",
        female_given_ending="a",
        male_given_ending="o",
    ),
    "CYRILLIC": Script(
        vowels="аеиоу",
        consonants="бвгдзклмнпрстф",
        female="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        female_letters="ая",
        female_given_ending="ия",
        male_given_ending="ий",
        female_ending="ова",
        male_ending="ов",
    ),
    "GREEK": Script(
        vowels="αεηιο",
        consonants="βγδκλμνπρτφχ",
        female="Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
        male="Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
        female_letters="αάηή",
        female_given_ending="α",
        male_given_ending="ης",
        female_ending="ου",
        male_ending="ος",
    ),
}

# Honorifics in English, German, French and Spanish.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra".split()
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof", "Mx"]

# Phrases that introduce a name.
INTRO_PHRASES = (
    "my name is",
    "full name:",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)

# Particles that can prefix a family name.
PARTICLES = "al bin da de del della den der di dos du la le ten van von".split()

# Maps feminine family name suffixes to their masculine equivalents.
FEMALE_ENDINGS = {"ова": "ов", "ева": "ев", "ина": "ин", "ская": "ский", "ου": "ος"}

# Maps each given name to all given names of the same script and gender.
GIVEN_NAMES = {
    name: name_group
    for script in SCRIPTS.values()
    for name_group in (script.female.split(), script.male.split())
    for name in name_group
}
FEMALE_NAMES = {name for script in SCRIPTS.values() for name in script.female.split()}


def detect_script(text: str) -> Script:
    """Return the script of the first character, defaulting to Latin if it is not in ``SCRIPTS``."""
    return SCRIPTS.get(unicodedata.name(text[0], "?").split()[0], SCRIPTS["LATIN"])


def to_masculine_form(family_name: str) -> str:
    """Normalize a lowercase family name to its masculine form, which is the canonical value."""
    for female_suffix, male_suffix in FEMALE_ENDINGS.items():
        if family_name.endswith(female_suffix):
            return family_name.removesuffix(female_suffix) + male_suffix
    return family_name

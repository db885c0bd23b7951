"""Reference data for detecting person names and generating surrogate names."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

FEMALE, MALE = "f", "m"


class Script(NamedTuple):
    """Name data for one writing system.

    ``letters`` is the body of a regex character class. The mappings are keyed by gender.
    """

    letters: str
    vowels: str
    consonants: str
    given_names: Mapping[str, Sequence[str]]
    family_stems: Sequence[str]
    family_endings: Mapping[str, Sequence[str]]


# A short list of common names. Pass scripts with longer lists to recognize more.
SCRIPTS = {
    "latin": Script(
        letters="A-Za-zÀ-ÖØ-öø-ɏ",
        vowels="aeiou",
        consonants="bcdfghjklmnpqrstvwxyz",
        given_names={
            FEMALE: """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia
                Elizabeth Emily Emma Fatima Giulia Hannah Isabel Jane Jennifer Jessica Julia Laura
                Linda Lisa Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya
                Sarah Sophie Susan Ursula""".split(),
            MALE: """Ahmed Andrew Antonio Carlos Charles Daniel David François George Giovanni Hans
                Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel
                Mohammed Paul Peter Philippe Pierre Rajesh Richard Robert Stefan Thomas William
                Wolfgang""".split(),
        },
        family_stems="Ald Ash Bel Brad Cal Dun Fair Gar Hal Kel Lang Mar Nor Ros Stan Wil".split(),
        family_endings=dict.fromkeys(
            (FEMALE, MALE), "berg by field ford ley man son ton".split()
        ),
    ),
    "cyrillic": Script(
        letters="Ѐ-ӿ",
        vowels="аеиоу",
        consonants="бвгдзклмнпрст",
        given_names={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
        },
        family_stems="Бел Волк Гром Дуб Жук Зим Крыл Лес Мороз Орл Сокол Тих".split(),
        family_endings={FEMALE: ("ова", "ина"), MALE: ("ов", "ин")},
    ),
    "greek": Script(
        letters="ΆΈ-ώ",
        vowels="αειου",
        consonants="βγδκλμνπρτφ",
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
            MALE: "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
        },
        family_stems="Αλεξ Βασιλ Γαλαν Δημ Καλ Λαμπρ Μαρκ Πετρ Σταυρ Φωτ".split(),
        family_endings={
            FEMALE: ("άκη", "ίδου", "οπούλου"),
            MALE: ("άκης", "ίδης", "όπουλος"),
        },
    ),
}

# Honorifics, keyed by the gender they indicate (None for gender-neutral).
TITLES = {
    FEMALE: (
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Señora",
        "Sra",
        "Госпожа",
        "Κυρία",
    ),
    MALE: ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
    None: ("Dr", "Prof"),
}

# Regex for feminine Cyrillic and Greek family name suffixes. Expects lowercase, unaccented input.
FEMALE_FAMILY_ENDING = "([ая]|[αη]|ου)$"

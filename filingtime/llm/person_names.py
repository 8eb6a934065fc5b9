"""Reference data for person names, grouped by Unicode script."""

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for a Unicode script: letters for synthetic words, gendered surname suffixes and common given names."""

    name: str
    consonants: str
    vowels: str
    endings: str
    female: str
    male: str


# Honorifics that precede a name in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

SCRIPTS = (
    Script(
        "Latin",
        "bdfghklmnprstvz",
        "aeiou",
        endings="ová ova ska ski dóttir",
        female="""Alice Amanda Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Fatima
            Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie
            Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sophie Susan""",
        male="""Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego Edward François George Hans Henry
            Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Oliver
            Paul Pedro Peter Pierre Richard Robert Stefan Thomas William""",
    ),
    Script(
        "Cyrillic",
        "бвгдзклмнпрст",
        "аеиоу",
        endings="ова ева ина ская ов ев ин ский",
        female="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ),
    Script(
        "Greek",
        "βγδζθκλμνπρτ",
        "αειο",
        endings="ος ός ης ής ας άς ου ού η ή α ά",
        female="Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    ),
)

# Pools of interchangeable given names, one per script and gender.
GIVEN_NAME_POOLS = [
    names.split() for script in SCRIPTS for names in (script.female, script.male)
]
GIVEN_NAMES = [name for pool in GIVEN_NAME_POOLS for name in pool]

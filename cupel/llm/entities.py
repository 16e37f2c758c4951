"""Spark expressions and regex patterns for detecting PII and credentials in text."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME, SECRET, STREET = "name", "secret", "street"
FEMALE = "female"
MALE = "male"
SURNAME = "surname"

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, used both to detect full names and as surrogates.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        FEMALE,
    ): """Alice Anna Barbara Carmen Claire Elizabeth Emily Emma Fatima Hannah
        Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Priya Sarah Sophie
        Susan""".split(),
    (
        "Latin",
        MALE,
    ): """Ahmed Andreas Carlos Daniel David François George Hans James Jean John
        José Juan Klaus Luis Michael Mohammed Paul Peter Pierre Richard Robert Thomas
        William""".split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", FEMALE): "Άννα Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", MALE): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics in English, German, French, Spanish and Russian.
_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин".split(),
    SURNAME: "Dr Prof".split(),
}
# Phrases that introduce a name, and particles that may precede a surname.
_INTRODUCTION_PHRASES = [
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
]
_NAME_PARTICLES = ["da", "de", "de la", "del", "di", "van", "van der", "von"]

# Generic street address terms, grouped by their position in the address.
_STREET_AFTER_NAME = (
    "Avenue Ave Boulevard Blvd Drive Lane Road Rd Square Street St".split()
)
_STREET_AFTER_NUMBER = "allée avenue boulevard chemin impasse quai rue".split()
_STREET_BEFORE_NAME = "Avenida Calle Paseo Plaza".split()
_STREET_SUFFIXES = "allee gasse platz straße strasse weg".split()
_STREET_PARTICLES = "de del des du la las los".split()

# Prefixes of common access token formats; the last one matches JSON Web Tokens.
TOKEN_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|[ps]k_(?:live|test)_|sk-|eyJ)"
)


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_HEX = "[0-9A-Fa-f]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME_WORD = r"\p{Lu}\p{Ll}{0,30}+(?:['’-]?\p{Lu}\p{Ll}{1,30}+){0,2}(?<=\p{Ll})"

# Formats that identify an entity without context. The first match determines the entity type.
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_CODES = {
    "mac": rf"{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?![:-]{_HEX})",
    "ipv6": rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}"
    rf"|{_HEX}{{4}}:(?:{_HEX}{{1,4}}:){{0,5}}(?::{_HEX}{{1,4}}){{1,6}}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
    "card": r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}|0\d(?:[ .]\d\d){4}",
}
_LONG_HEX = rf"(?=\d*+[A-Fa-f])(?=\D{{0,31}}\d){_HEX}{{32,128}}"
_WEB_TOKEN = r"eyJ[\w-]{8,2000}+\.[\w-]{8,8000}+\.[\w-]{7,2000}[^\W_]"
_LONG_TOKEN = rf"{_WEB_TOKEN}|{TOKEN_PREFIX}[\w-]{{15,200}}[^\W_]|{_LONG_HEX}"
_ASSIGNED_SECRET = (
    r"""(?<=[=:"']|[=:] )"""
    r"""(?<=(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?)"""
    r"""(?=[^\s"']{0,200}\d)[\p{L}\p{N}][^\s"',;&]{6,200}[\p{L}\p{N}]"""
)
_BEARER_TOKEN = r"(?<=Bearer )(?=\S{0,200}\d)[^\W_][\w.~+/-]{14,2000}[^\W_]"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[\p{L}\p{N}][^\s/@]{2,200}+(?=@)"
_PRIVATE_KEY = (
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z\d][A-Za-z\d+/\r\n]{30,}[A-Za-z\d]"
)

_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?"
_TRAILING_HOUSE_NUMBER = rf"{_HOUSE_NUMBER}(?![.,:/-]\d)"
_PLACE_NAME = rf"(?:{_any_of(_STREET_PARTICLES)} ){{0,2}}{_NAME_WORD}(?: {_NAME_WORD})?"
_STREET = (
    rf"(?=\d)(?<!\d[.,:/-]){_HOUSE_NUMBER},? "
    rf"(?:(?:{_NAME_WORD} ){{1,3}}{_any_of(_STREET_AFTER_NAME)}"
    rf"|(?i:{_any_of(_STREET_AFTER_NUMBER)}) {_PLACE_NAME})"
    rf"|(?=\p{{Lu}})(?:{_any_of(_STREET_BEFORE_NAME)} {_PLACE_NAME},? {_TRAILING_HOUSE_NUMBER}"
    rf"|\p{{Lu}}\p{{Ll}}{{5,40}}+(?= \d)(?<={_any_of(_STREET_SUFFIXES)}) {_TRAILING_HOUSE_NUMBER})"
)
_STREET_WORDS = [
    *_STREET_AFTER_NAME,
    *_STREET_AFTER_NUMBER,
    *_STREET_BEFORE_NAME,
    *_STREET_PARTICLES,
]
STREET_WORD = rf"(?i)^{_any_of(_STREET_WORDS)}$|{_any_of(_STREET_SUFFIXES)}$"
"""Matches the generic part of an address word, which is preserved in its surrogate."""

# Lookaheads that reject most words early: a short lowercase word followed by whitespace never
# starts an entity, and every code has a digit or a colon near its start.
_NOT_PLAIN_WORD = r"(?!\p{Ll}{1,30}+[,.]?\s)"
_CODE_LOOKAHEAD = r"(?=[A-Za-z]{0,4}+[\d:+(-])"
_FORMATTED_ENTITY = "|".join(
    [
        _PRIVATE_KEY,
        _URL_PASSWORD,
        _EMAIL,
        f"{_CODE_LOOKAHEAD}(?:{'|'.join(_CODES.values())})",
        _LONG_TOKEN,
        _ASSIGNED_SECRET,
        _BEARER_TOKEN,
        _STREET,
    ]
)


def find_names(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct parts of person names in a text as ``word``, ``style`` structs.

    A name is a title, a known given name or a phrase such as "my name is", followed by capitalised
    words; an initial or a particle may precede the surname. The style is the gender for given
    names (inferred from the title if the name is unknown) and ``surname`` otherwise.
    """
    titles = _any_of(title for group in _TITLES.values() for title in group)
    given_name = _any_of(name for group in given_names.values() for name in group)
    particle = _any_of(_NAME_PARTICLES)
    infix = rf" (?:\p{{Lu}}\.|{particle})(?= \p{{Lu}})"
    surname = f"(?:{infix})? {_NAME_WORD}"
    pattern = (
        rf"(?=\p{{Lu}}){_START}(?:(?=\p{{L}}++\.? (?:{particle} )?\p{{Lu}})"
        rf"(?:{titles}\.?{surname}(?:{surname})?|{given_name}(?: {given_name})?{surname})"
        rf"|(?<=(?i:{_any_of(_INTRODUCTION_PHRASES)}) )(?!{titles}\b){_NAME_WORD}(?:{surname})?){_END}"
    )

    def split_name(full_name: Column) -> Column:
        stripped = F.regexp_replace(
            F.regexp_replace(full_name, infix, ""), rf"^{titles}\.? ", ""
        )
        words = F.split(stripped, " ")

        def tag_word(word: Column, index: Column) -> Column:
            style = F.when(
                (index == F.size(words) - 1) & full_name.contains(" "), SURNAME
            )
            for (_, gender), names in given_names.items():
                style = style.when(word.rlike(f"^{_any_of(names)}$"), gender)
            for gender in (FEMALE, MALE):
                style = style.when(
                    full_name.rlike(rf"^{_any_of(_TITLES[gender])}\.? "), gender
                )
            return F.struct(word.alias("word"), style.otherwise(SURNAME).alias("style"))

        return F.filter(
            F.transform(words, tag_word),
            lambda part: ~part["word"].rlike(f"^{titles}$"),
        )

    full_names = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.array_distinct(F.flatten(F.transform(full_names, split_name)))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex matching all formatted entities and any occurrence of the given name words."""
    spellings = F.concat(
        name_words, F.transform(name_words, lambda word: F.upper(word))
    )
    alternatives = F.array_join(F.array_prepend(spellings, _FORMATTED_ENTITY), "|")
    return F.concat(
        F.lit(f"{_START}{_NOT_PLAIN_WORD}(?:"), alternatives, F.lit(f"){_END}")
    )


def classify_mention(mention: Column) -> Column:
    entity_type = F.when(mention.rlike(f"^{_EMAIL}$"), "email")
    for name, pattern in (_CODES | {STREET: _STREET, SECRET: _LONG_TOKEN}).items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), name)
    is_name = mention.rlike(rf"^(?:{_NAME_WORD}|[\p{{Lu}}\p{{M}}'’-]+)$")
    return entity_type.when(is_name, NAME).otherwise(SECRET)


def canonical_value(mention: Column, entity_type: Column) -> Column:
    """Normalise a mention so its variants compare equal, dropping country codes and token prefixes."""
    alphanumeric = F.lower(strip_non_alphanumeric(mention))
    return (
        F.when(entity_type == "phone", F.right(alphanumeric, F.lit(9)))
        .when(entity_type.isin("card", "iban", "mac", "ssn"), alphanumeric)
        .when(
            entity_type == SECRET,
            F.lower(F.regexp_replace(mention, f"^{TOKEN_PREFIX}", "")),
        )
        .otherwise(F.lower(mention))
    )


def strip_non_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]", "")

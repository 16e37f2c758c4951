"""Spark expressions that generate format-preserving surrogate values for entities.

All random choices are determined by a seed: a keyed hash that cannot be computed without the key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.llm.entities import (
    NAME,
    STREET,
    STREET_WORD,
    SURNAME,
    GivenNames,
    strip_non_alphanumeric,
)

ATTEMPTS_PER_DRAW = 4
_FORMAT_PRESERVING_DRAWS = 8
"""Draws with collisions before a format is considered exhausted; each further draw adds a digit."""

# For each cased script: consonants, vowels, and male and female surname suffixes.
_PHONEMES_BY_SCRIPT = {
    "Latin": ("bcdfghklmnprstvz", "aeiou", "n", "n"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "нов", "нова"),
    "Greek": ("βγδζκλμνπρτ", "αειου", "κης", "κη"),
}
_VOWELS = "[aeiouà-æè-ïò-öø-üаеёиоуыэюяαεηιουωάέήίόύώ]"
# For each caseless script: the first code point and length of a range of common letters.
_LETTER_RANGES = {
    "Arabic": (0x0627, 20),
    "Devanagari": (0x0915, 20),
    "Han": (0x4E00, 64),
    "Hangul": (0xAC00, 64),
    "Hebrew": (0x05D0, 27),
    "Hiragana": (0x304B, 56),
    "Katakana": (0x30AB, 56),
    "Thai": (0x0E01, 46),
}


def generate_candidate(
    key: str,
    kind: Column,
    value: Column,
    style: Column,
    attempt: Column,
    given_names: GivenNames,
) -> Column:
    """Generate one candidate surrogate for a canonical value. The result is also canonical."""
    seed = _derive_seed(key, kind, value, attempt.cast("string"))
    draw_index = F.floor(attempt / ATTEMPTS_PER_DRAW).cast("int")
    base_candidate = (
        F.when(kind == "email", _generate_email(key, value, seed))
        .when(kind == "ipv4", _generate_ipv4(value, seed))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind == STREET, _generate_street_address(value, seed))
        .otherwise(
            _randomize_characters(value, seed, hexadecimal=value.rlike("^[0-9a-f:]+$"))
        )
    )
    extra_digits = _randomize_characters(
        F.repeat(F.lit("0"), draw_index - _FORMAT_PRESERVING_DRAWS + 1), F.sha1(seed)
    )
    return (
        F.when(kind != NAME, F.concat(extra_digits, base_candidate))
        .when(
            style == SURNAME,
            _generate_surname(value, seed, 2 + F.ceil(attempt / 2).cast("int")),
        )
        .otherwise(
            _generate_given_name(value, style, seed, 1 + draw_index, given_names)
        )
    )


def apply_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match a mention's punctuation, letter case and fixed prefix."""
    old_chars = strip_non_alphanumeric(mention)
    prefix = F.left(
        old_chars, F.length(old_chars) - F.length(strip_non_alphanumeric(value))
    )
    new_chars = F.concat(prefix, strip_non_alphanumeric(surrogate))
    case_matched = F.zip_with(
        _split_characters(old_chars),
        _split_characters(new_chars),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    punctuated = F.zip_with(
        F.split(mention, r"[\p{L}\p{N}]"),
        case_matched,
        lambda sep, char: F.concat_ws("", sep, char),
    )
    capitalised = F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part))
    return (
        F.when(kind != NAME, F.array_join(punctuated, ""))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(capitalised, "-"))
    )


def _derive_seed(key: str, *parts: Column) -> Column:
    inner_hash = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner_hash), 256)


def _seeded_int(seed: Column, position: Column, upper_bound: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), upper_bound).cast("int")


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(alphabet, _seeded_int(seed, position, F.length(alphabet)) + 1, 1)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _select_by_script(text: Column, options: dict[str, Column]) -> Column:
    """Select the option that matches the text's Unicode script, falling back to Latin."""
    non_latin_scripts = sorted(options.keys() - {"Latin"})
    branches = (
        F.when(text.rlike(rf"\p{{Is{script}}}"), options[script])
        for script in non_latin_scripts
    )
    return F.coalesce(*branches, options["Latin"])


def _randomize_characters(
    text: Column, seed: Column, hexadecimal: Column | bool = False
) -> Column:
    """Randomize digits and letters, preserving script and class (digit, vowel or consonant)."""

    def randomize_character(character: Column, position: Column) -> Column:
        is_vowel = character.rlike(_VOWELS)
        alphabets = {
            script: F.when(is_vowel, vowels).otherwise(consonants)
            for script, (consonants, vowels, _, _) in _PHONEMES_BY_SCRIPT.items()
        } | {
            script: F.lit("".join(map(chr, range(start, start + count))))
            for script, (start, count) in _LETTER_RANGES.items()
        }
        alphabet = (
            F.when(character.rlike(r"\p{N}"), "0123456789")
            .when(~character.rlike(r"\p{L}"), character)
            .when(F.lit(hexadecimal), "abcdef")
            .otherwise(_select_by_script(character, alphabets))
        )
        return _pick_character(alphabet, seed, position)

    return F.array_join(F.transform(_split_characters(text), randomize_character), "")


def _generate_email(key: str, address: Column, seed: Column) -> Column:
    """Generate an email address, preserving the TLD and mapping each domain consistently."""
    user, host, tld = (
        F.regexp_extract(address, r"(.*@)(.*)(\..*)", group) for group in (1, 2, 3)
    )
    return F.concat(
        _randomize_characters(user, seed),
        _randomize_characters(host, _derive_seed(key, host, tld)),
        tld,
    )


def _generate_ipv4(address: Column, seed: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, range_size = (
            F.element_at(F.lit(by_digit_count), F.length(octet))
            for by_digit_count in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_int(seed, position, range_size)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""
    middle = F.substring(number, 2, F.length(number) - 2)
    payload = F.concat(F.left(number, F.lit(1)), _randomize_characters(middle, seed))

    def compute_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(_split_characters(F.reverse(payload)), compute_luhn_term)
    return F.concat(
        payload, F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), 10)
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country code."""
    country = F.left(iban, F.lit(2))
    account = _randomize_characters(F.substring(iban, 5, 34), seed)

    def update_mod97(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_street_address(address: Column, seed: Column) -> Column:
    """Generate an address, keeping words like "street" or "rue de la" and avoiding leading zeros."""

    def randomize_word(word: Column, position: Column) -> Column:
        word_seed = F.concat(seed, position.cast("string"))
        randomized = _randomize_characters(
            F.regexp_replace(word, STREET_WORD, ""), word_seed
        )
        without_leading_zero = F.regexp_replace(
            randomized,
            F.lit("^0"),
            _pick_character(F.lit("123456789"), word_seed, F.lit(-1)),
        )
        return F.concat(without_leading_zero, F.regexp_extract(word, STREET_WORD, 0))

    return F.array_join(F.transform(F.split(address, " "), randomize_word), " ")


def _generate_surname(name: Column, seed: Column, num_syllables: Column) -> Column:
    phonemes = _select_by_script(
        name,
        {script: F.lit(list(entry)) for script, entry in _PHONEMES_BY_SCRIPT.items()},
    )
    letters = F.transform(
        F.sequence(F.lit(0), 2 * num_syllables - 1),
        lambda i: _pick_character(F.get(phonemes, i % 2), seed, i),
    )
    suffix = F.when(name.rlike("[аяαηυάήύ]$"), phonemes[3]).otherwise(phonemes[2])
    return F.concat(F.array_join(letters, ""), suffix)


def _generate_given_name(
    name: Column,
    gender: Column,
    seed: Column,
    num_parts: Column,
    given_names: GivenNames,
) -> Column:
    """Sample known names of the same script and gender, hyphenating once single names run out."""
    pools: dict[str, Column] = {}
    for (script, pool_gender), names in given_names.items():
        pool = F.split(F.lit(" ".join(names).lower()), " ")
        pools[script] = F.when(gender == pool_gender, pool).otherwise(
            pools.get(script, pool)
        )
    pool = _select_by_script(name, pools)
    sampled_names = F.transform(
        F.sequence(F.lit(1), num_parts),
        lambda i: F.get(pool, _seeded_int(seed, i, F.size(pool))),
    )
    return F.array_join(sampled_names, "-")

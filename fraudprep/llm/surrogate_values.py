"""Column expressions that generate a surrogate for an entity and format it like each mention."""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    sha2,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fraudprep.llm.entities import (
    COUNTRY_CODE_PATTERN,
    FAMILY_NAME,
    GIVEN_NAME,
    luhn_remainder,
)
from fraudprep.llm.names import FEMALE, MALE, Script

# After this many collisions, a surrogate may deviate from the original format, whose value space
# is probably exhausted.
FORMAT_PRESERVING_ATTEMPTS = 6

_DIGITS = "0123456789"
_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of the message."""
    key = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def generate_candidate_surrogate(scripts: Mapping[str, Script]) -> Column:
    """Generate a surrogate for the entity in ``kind``, ``value``, ``script`` and ``gender``.

    The result is seeded by the ``seed`` column. The value space grows with the ``attempt`` column.
    """
    exprs_by_kind = {
        "email": _email(scripts),
        "card": _generate_card_number(),
        "ssn": format_string(
            "%03d%02d%04d", *(1 + _draw(limit, limit) for limit in (665, 99, 9999))
        ),
        "ip": _generate_ip_address(),
        "phone": _generate_phone_number(),
        GIVEN_NAME: _dispatch_by_script_and_gender(scripts, _generate_given_name),
        FAMILY_NAME: _dispatch_by_script_and_gender(scripts, _generate_family_name),
    }
    return coalesce(
        *(when(col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def match_mention_format() -> Column:
    """Format ``surrogate`` with the case, punctuation and country code of ``mention``."""
    mention = col("mention")
    surrogate = col("surrogate")
    kind = col("kind")
    country_code = when(
        kind == "phone", regexp_extract(mention, COUNTRY_CODE_PATTERN, 0)
    ).otherwise("")
    punctuation = split(substr(mention, length(country_code) + 1), r"\d")
    digits = zip_with(
        punctuation, _split_characters(surrogate), lambda a, b: concat_ws("", a, b)
    )
    case_matched = zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(
            kind.isin("card", "ssn", "phone"),
            concat(country_code, array_join(digits, "")),
        )
        .when(kind == "email", array_join(case_matched, ""))
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )


def _draw(salt: Column | int, upper_bound: Column | int) -> Column:
    return pmod(xxhash64("seed", lit(salt)), lit(upper_bound)).cast("int")


def _random_choice(salt: Column | int, options: Sequence[str]) -> Column:
    options_array = split(lit(" ".join(options)), " ")
    return get(options_array, _draw(salt, len(options)))


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(
        transform(_split_characters(text), func).cast("array<string>"), ""
    )


def _repeat_and_join(
    count: Column, build_part: Callable[[Column], Column], separator: str = ""
) -> Column:
    placeholders = array_repeat(lit(0), count.cast("int"))
    return array_join(
        transform(placeholders, lambda _, index: build_part(index)), separator
    )


def _email(scripts: Mapping[str, Script]) -> Column:
    """Generate an email address with the original top-level domain.

    Each digit, vowel or consonant is replaced by a character of the same class and script.
    """

    def replace_char(char: Column, index: Column) -> Column:
        replacement = when(char.rlike(r"\d"), _random_choice(index, _DIGITS))
        for script in scripts.values():
            for char_class, options in (script.vowels,) * 2, (
                script.letters,
                script.consonants,
            ):
                replacement = replacement.when(
                    char.rlike(f"[{char_class}]"), _random_choice(index, options)
                )
        return replacement.otherwise(char)

    padding = repeat(
        lit("0"), greatest(col("attempt") - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
    )
    padded = replace("value", lit("@"), concat(padding, lit("@")))
    body, tld = (regexp_extract(padded, r"(.*)(\.[^.]*)", group) for group in (1, 2))
    return concat(_map_characters(body, replace_char), tld)


def _generate_card_number() -> Column:
    """Keep the first digit (the card network), then append random digits and a Luhn check digit."""
    random_digits = _repeat_and_join(
        length("value") - 2, lambda index: _random_choice(index, _DIGITS)
    )
    payload = concat(left("value", lit(1)), random_digits)
    check_digit = (10 - luhn_remainder(concat(payload, lit("0")))) % 10
    return concat(payload, check_digit.cast("string"))


def _generate_ip_address() -> Column:
    """Generate an IPv4 address below the multicast range, preserving each octet's digit count."""

    def replace_octet(octet: Column, index: Column) -> Column:
        upper_bound = when(index == 0, 224).otherwise(255)
        return (
            when(
                col("attempt") >= FORMAT_PRESERVING_ATTEMPTS,
                1 + _draw(index, upper_bound - 1),
            )
            .when(length(octet) == 1, 1 + _draw(index, 9))
            .when(length(octet) == 2, 10 + _draw(index, 90))
            .otherwise(100 + _draw(index, upper_bound - 100))
        )

    return array_join(
        transform(split("value", r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_phone_number() -> Column:
    """Generate a phone number, preserving a leading 0.

    The area code and exchange start with 2 to 9, as in the North American Numbering Plan.
    """

    def replace_digit(digit: Column, index: Column) -> Column:
        return (
            when((index == 0) & (digit == "0"), 0)
            .when(index.isin(0, 3), 2 + _draw(index, 8))
            .otherwise(_draw(index, 10))
        )

    return _map_characters(col("value"), replace_digit)


def _dispatch_by_script_and_gender(
    scripts: Mapping[str, Script], generate: Callable
) -> Column:
    return coalesce(
        *(
            when(
                (col("script") == name) & (col("gender") == gender),
                generate(script, gender),
            )
            for name, script in scripts.items()
            for gender in (FEMALE, MALE)
        )
    )


def _generate_given_name(script: Script, gender: str) -> Column:
    """Pick a given name from the script's list, or hyphenate several after repeated collisions."""
    num_parts = 1 + col("attempt") / 3
    return _repeat_and_join(
        num_parts, lambda index: _random_choice(index, script.given_names[gender]), "-"
    )


def _generate_family_name(script: Script, gender: str) -> Column:
    """Combine a stem and a suffix, inserting one more syllable between them per collision."""

    def build_syllable(index: Column) -> Column:
        return concat(
            _random_choice(2 * index, script.vowels),
            _random_choice(2 * index + 1, script.consonants),
        )

    stem = _random_choice(-1, script.family_stems)
    suffix = _random_choice(-2, script.family_endings[gender])
    return concat(stem, _repeat_and_join(col("attempt"), build_syllable), suffix)

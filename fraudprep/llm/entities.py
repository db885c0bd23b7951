"""Detect PII such as names, identifying numbers and addresses, using Spark built-in functions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from fraudprep.llm.names import FEMALE, FEMALE_FAMILY_ENDING, MALE, TITLES, Script
from fraudprep.llm.texts import text_hash, sanitized_text
from fraudprep.operators.checkpoints import materialize_to_parquet

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Matches a phone number's country code, which is preserved.
COUNTRY_CODE_PATTERN = r"^(?:\+[17]|\+\d{2,3}(?=\D)|\+\d\d|1(?=\D))"

_DETECTION_COLUMNS = "key", "people", "matches"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMERIC_ENTITY_PATTERNS = {
    "card": r"(?:[3-6]\d|2[2-7])\d\d(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": (
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?:\)?[ .-]?\(?\d){7,11}"
    ),
}
_CAPITALIZED_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]{1,40}+(?![\p{L}\p{N}])"
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
# Uppercase text often drops these accents and has no distinct final sigma.
_ACCENTED = "áçéíóúüάέήίόύώςё"
_PLAIN = "aceiouuαεηιουωσе"


def normalize_name(word: Column) -> Column:
    """Lowercase a name and strip common accents so that its mentions compare equal."""
    return translate(lower(word), _ACCENTED, _PLAIN)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card. Non-digits are ignored."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(reverse(digits), lit(r"\d"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _normalize_name_str(name: str) -> str:
    return name.lower().translate(str.maketrans(_ACCENTED, _PLAIN))


def _first_matching_case(cases: Mapping[str | None, Column]) -> Column:
    return coalesce(
        *(
            when(condition, lit(name).cast("string"))
            for name, condition in cases.items()
        )
    )


@dataclass(frozen=True)
class EntityFinder:
    """Detects email addresses, card numbers, US SSNs, IPv4 addresses, phone numbers and names.

    A person is matched as a title or a known given name followed by a capitalized word. Any other
    occurrence of those name tokens in the same text, earlier or later, also counts as a mention.
    """

    scripts: Mapping[str, Script]

    def mentions(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text ``key`` and :meth:`pattern` match, indexed by ``place``.

        ``kind``, ``value``, ``script`` and ``gender`` identify the entity regardless of formatting.
        ``kind`` is null for words that aren't names and for numbers that fail the Luhn check.
        """
        text = col("text")
        texts_df = docs.select(sanitized_text().alias("text"))
        people_df = texts_df.withColumn(
            "people", regexp_extract_all(text, lit(self._person()), 0)
        )
        pattern_with_names, pattern_without_names = (
            lit(self.pattern(has_names)) for has_names in (True, False)
        )
        matches = when(
            size("people") > 0, regexp_extract_all(text, pattern_with_names, 0)
        ).when(text.rlike("[0-9@]"), regexp_extract_all(text, pattern_without_names, 0))
        detections_df = materialize_to_parquet(
            people_df.select(text_hash(text), "people", matches).toDF(
                *_DETECTION_COLUMNS
            )
        )
        detections_df = detections_df.filter(size("matches") > 0).dropDuplicates(
            ["key"]
        )
        mentions_df = detections_df.select(
            "key",
            (size("people") > 0).alias("has_names"),
            posexplode("matches").alias("place", "mention"),
        ).withColumn("word", normalize_name(col("mention")))
        return self._identified(
            mentions_df.join(self._name_words(detections_df), ["key", "word"], "left")
        )

    def pattern(self, has_names: bool) -> str:
        """Return the regex for candidate mentions, including capitalized words if ``has_names``."""
        alternatives = "|".join(_NUMERIC_ENTITY_PATTERNS.values())
        numeric_pattern = (
            rf"(?=[\d+(])(?<![0-9A-Za-z]|\d\.)(?:{alternatives})(?!\.?\d|[A-Za-z])"
        )
        return "|".join(
            [
                self._email(),
                numeric_pattern,
                *[_WORD_START + _CAPITALIZED_WORD] * has_names,
            ]
        )

    def _email(self) -> str:
        letters = "".join(script.letters for script in self.scripts.values())
        local_char = f"[{letters}0-9._%+-]"
        domain_label = f"[{letters}0-9-]{{1,63}}"
        return rf"(?<!{local_char}){local_char}{{1,64}}+@(?:{domain_label}\.){{1,8}}[{letters}]{{2,24}}"

    def _given_names(self, *genders: str) -> list[str]:
        name_lists = (
            script.given_names[gender]
            for script in self.scripts.values()
            for gender in genders
        )
        return [name for names in name_lists for name in names]

    def _person(self) -> str:
        spellings = (
            rf"\Q{spelling}\E"
            for name in self._given_names(FEMALE, MALE)
            for spelling in (
                name,
                name.upper(),
                _normalize_name_str(name).title(),
                _normalize_name_str(name).upper(),
            )
        )
        name_pattern = rf"{_CAPITALIZED_WORD}(?:-{_CAPITALIZED_WORD})?"
        given_pattern = rf"(?={name_pattern} \p{{Lu}})(?:{'|'.join(dict.fromkeys(spellings))})(?:-{_CAPITALIZED_WORD})? "
        return rf"{_WORD_START}(?:{_build_title_pattern(*TITLES)}(?:{name_pattern} )?|(?:{given_pattern}){{1,2}}){name_pattern}"

    def _name_words(self, detections_df: DataFrame) -> DataFrame:
        """Infer the kind and gender of each name ``word``. A name's last part is the family name."""
        person = col("person")
        name_parts = split(
            normalize_name(
                regexp_replace(person, f"^{_build_title_pattern(*TITLES)}", "")
            ),
            " ",
        )
        title_conditions = {
            gender: person.rlike(f"^{_build_title_pattern(gender)}")
            for gender in (FEMALE, MALE)
        }
        name_parts_df = detections_df.select(
            "key", explode(array_distinct("people")).alias("person")
        ).select(
            "key",
            _first_matching_case(title_conditions).alias("addressed_as"),
            size(name_parts).alias("parts"),
            posexplode(name_parts).alias("number", "part"),
        )
        word = col("word")
        is_family_name = col("number") == col("parts") - 1
        known_name_conditions = {
            gender: word.isin(*map(_normalize_name_str, self._given_names(gender)))
            for gender in (FEMALE, MALE)
        }
        family_name_gender = when(word.rlike(FEMALE_FAMILY_ENDING), FEMALE).otherwise(
            MALE
        )
        fallback_gender = when(word.rlike("[aаяαη]$"), FEMALE).otherwise(MALE)
        given_name_gender = coalesce(
            _first_matching_case(known_name_conditions), "addressed_as", fallback_gender
        )
        gender = when(is_family_name, family_name_gender).otherwise(given_name_gender)
        kind = when(is_family_name, FAMILY_NAME).otherwise(GIVEN_NAME)
        return (
            name_parts_df.withColumn("word", explode(split("part", "-")))
            .groupBy("key", "word")
            .agg(
                F.max(struct(kind.alias("kind"), gender.alias("gender"))).alias("name")
            )
        )

    def _identified(self, mentions_df: DataFrame) -> DataFrame:
        mention, kind = col("mention"), col("kind")
        kind_conditions = {
            name: mention.rlike(f"^(?:{pattern})$")
            for name, pattern in _NUMERIC_ENTITY_PATTERNS.items()
        }
        kind_conditions["card"] &= luhn_remainder(mention) == 0
        matched_kind = _first_matching_case(
            {"email": mention.contains("@"), **kind_conditions}
        )
        value = (
            when(
                kind == "phone",
                regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", ""),
            )
            .when(kind.isin("card", "ssn"), regexp_replace(mention, r"\D", ""))
            .when(kind == "email", lower(mention))
            .otherwise(col("word"))
        )
        script_conditions = {
            name: mention.rlike(f"^[{script.letters}]")
            for name, script in self.scripts.items()
        }
        script_name = coalesce(
            _first_matching_case(script_conditions), lit(next(iter(self.scripts)))
        )
        return mentions_df.withColumn(
            "kind", coalesce(matched_kind, "name.kind")
        ).select(
            *("key", "has_names", "place", "mention", "kind"),
            value.alias("value"),
            script_name.alias("script"),
            coalesce("name.gender", lit("")).alias("gender"),
        )


def _build_title_pattern(*genders: str | None) -> str:
    """Build a regex that matches one to three titles for the given genders."""
    return rf"(?:(?:{'|'.join(title for gender in genders for title in TITLES[gender])})\.? ){{1,3}}"

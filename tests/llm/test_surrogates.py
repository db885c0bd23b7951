"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import hmac
import re

import pytest
from pyspark.sql.functions import col

from fraudprep.llm import queries
from fraudprep.llm.names import FEMALE, MALE, SCRIPTS
from fraudprep.llm.surrogate_values import hmac_sha256
from fraudprep.llm.surrogates import Pseudonymizer
from fraudprep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    table,
    with_conflicting_columns,
)

ENTITY_SCHEMA = "kind string, value string, script string, gender string"
PII_TEXTS = [
    "Call +1 (988) 555-2485 or 988.555.2485, else +49 30 9018200.",
    "Mail Jo.Doe42@mail.example.com, that is jo.doe42@mail.example.com, or иван@почта.рф!",
    "Card 4111 1111 1111 1111 = 4111111111111111, SSN 078-05-1120, host 10.2.33.144.",
    "Quill wrote. Maria Quill met John Quill. Then MARIA and Ms. Quill left. Nothing else.",
    "Ольга Ветрова и Иван Ветров. Ο Νίκος Ζέρβας.",
    "Dear Mrs. Quill, (988) 555-2485 😀",
]
CLEAN_TEXTS = [
    "Quill pens. In 2001 2002 2003 2004, v1.2.3.4.5 cost 3.4111111111111111 @ New York",
    "Order 4111111111111112",
    *EDGE_CASE_TEXTS,
]


def shape(text):
    for char_range in "a-z", "A-Z", "0-9", "а-я":
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def is_card(digits):
    luhn_digits = "".join(
        str(int(digit) * (2 - i % 2)) for i, digit in enumerate(digits)
    )
    return re.match("[3-6]|2[2-7]", digits) and sum(map(int, luhn_digits)) % 10 == 0


def is_known_given_name(name, script, gender):
    return set(name.split("-")) <= set(SCRIPTS[script].given_names[gender])


@pytest.fixture(scope="module")
def replaced(strained):
    rows = [*enumerate(PII_TEXTS + CLEAN_TEXTS), *[(None, PII_TEXTS[0])] * 2]
    docs = with_conflicting_columns(
        table(strained, rows), "key", "kind", "mention", "entities"
    )
    return collect_sorted(Pseudonymizer(b"key").replace(docs).fillna(99, "doc_id"))


def get_surrogates(row):
    return [entity.surrogate for entity in row.entities]


def test_replaces_values_and_preserves_formats(replaced):
    assert [shape(row.text) for row in replaced[:3]] == [
        shape(text) for text in PII_TEXTS[:3]
    ]
    output = " ".join(row.text for row in replaced[: len(PII_TEXTS)])
    assert not re.search(
        "(?i)2485|9018200|doe42|иван@|1111|078-05|33.144|Quill|Ветр|Ζέρβ", output
    )
    assert replaced[0].text.startswith("Call +1 (") and " else +49 " in replaced[0].text
    assert [entity.kind for entity in replaced[2].entities] == [
        "card",
        "card",
        "ssn",
        "ip",
    ]
    card, ip_address = get_surrogates(replaced[2])[1::2]
    assert card[0] == "4" and is_card(card)
    assert all(int(octet) < 256 for octet in ip_address.split("."))


def test_mentions_of_same_entity_get_same_surrogate(replaced):
    phones = get_surrogates(replaced[0])[:2] + get_surrogates(replaced[5])[1:]
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in phones}) == 1
    assert get_surrogates(replaced[1])[0].lower() == get_surrogates(replaced[1])[1]
    family_name, female_name, _, male_name, *_ = get_surrogates(replaced[3])
    expected = (
        PII_TEXTS[3]
        .replace("Quill", family_name)
        .replace("Maria", female_name)
        .replace("John", male_name)
    )
    assert replaced[3].text == expected.replace("MARIA", female_name.upper())
    assert get_surrogates(replaced[5])[0] == family_name and (
        female_name,
        male_name,
    ) != ("Maria", "John")


def test_name_surrogates_preserve_gender_and_script(replaced):
    _, female_name, _, male_name, *_ = get_surrogates(replaced[3])
    assert is_known_given_name(female_name, "latin", FEMALE) and is_known_given_name(
        male_name, "latin", MALE
    )
    names = get_surrogates(replaced[4])
    expected_attributes = ("cyrillic", FEMALE), ("cyrillic", MALE), ("greek", MALE)
    for given_name, family_name, (script, gender) in zip(
        names[::2], names[1::2], expected_attributes, strict=True
    ):
        assert is_known_given_name(given_name, script, gender)
        assert family_name.endswith(SCRIPTS[script].family_endings[gender])


def test_handles_clean_edge_case_and_duplicate_rows(replaced):
    clean_rows = replaced[len(PII_TEXTS) : -2]
    assert [(row.text, row.entities) for row in clean_rows] == [
        (text, []) for text in CLEAN_TEXTS
    ]
    assert [row.text for row in replaced[-2:]] == [replaced[0].text] * 2
    assert {(row.key, row.kind, row.mention) for row in replaced} == {("mine",) * 3}


def test_resolves_collisions_in_small_value_space(spark):
    rows = [("ip", ".".join(str(number)), "latin", "") for number in range(1111, 1311)]
    rows += [("family_name", f"name{number}", "latin", MALE) for number in range(200)]
    assigned = (
        Pseudonymizer(b"key")
        .assign(create_small_df(spark, rows, ENTITY_SCHEMA))
        .collect()
    )
    surrogates = {row.surrogate for row in assigned}
    assert len(assigned) == len(surrogates) == len(rows)
    assert not surrogates & {row.value for row in assigned}


def test_surrogates_are_deterministic_per_hmac_key(spark):
    entity_df = create_small_df(
        spark, [("ssn", "078051120", "latin", "")], ENTITY_SCHEMA
    )
    first_rows, same_key_rows, other_key_rows = (
        Pseudonymizer(key).assign(entity_df).collect() for key in (b"a", b"a", b"b")
    )
    assert first_rows == same_key_rows != other_key_rows
    for key in b"short", b"long" * 30:
        digest = entity_df.select(hmac_sha256(key, col("kind"))).first()[0]
        assert digest == hmac.new(key, b"ssn", "sha256").hexdigest()


def test_job_replaces_all_injected_pii_without_python_udfs(spark, data_dir, documents):
    result_df = queries.surrogate_documents(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )
    rows = result_df.collect()
    for row in rows:
        text = documents[row.doc_id]["text"]
        pii_values = re.findall(r"\S+@\S+\w|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}", text)
        pii_values += filter(is_card, re.findall(r"\b\d{16}\b", text))
        assert row.n_entities == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert shape(row.text) == shape(text) and (pii_values or row.text == text)
    assert len(rows) == len(documents) and any(row.n_entities for row in rows)


def test_handles_empty_input(spark):
    assert Pseudonymizer(b"key").replace(create_docs(spark, [])).collect() == []

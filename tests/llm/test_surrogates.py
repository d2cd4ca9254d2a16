"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from ipaddress import IPv6Address, IPv6Network

import pyarrow.compute as pc
import pytest

from pipewatch.llm.names import SCRIPTS
from pipewatch.llm.people import NAME_PREFILTER, name_mentions
from pipewatch.llm.queries import pii_surrogates
from pipewatch.llm.surrogates import assign_surrogates, pseudonymize_pii
from tests.llm.corpus import (
    collect_multiset,
    frame,
    make_edge_case_rows,
    read_sample_rows,
)

KEY = b"key of the test"
TEXTS = {
    "contacts": "é ann.lee7@mail.example.org, +1 (202) 555-0147 or 192.0.2.15.",
    "same contacts": "ANN.LEE7@MAIL.EXAMPLE.ORG 202-555-0147 192.0.2.15",
    "numbers": "4111 1111 1111 1111, 4111111111111111; DE89 3704 0044 0532 0130 00 and 000-12-3456",
    "people": "Anna Testerin met John Sample. Ms Testerin left, and then Anna rang.",
    "family": "Иван Пробов и Ольга Пробова",
    "rare names": "Mrs Zeldin Quuxley and Mr Orvika Quuxley. ZELDIN QUUXLEY signed.",
    "network": "2001:db8:0:0:0:0:0:7 is 2001:DB8::7, on 00:00:5e:00:53:af or 00:00:5E:00:53:AF.",
    "street": "From 221 Made Up Street to 9 Nowhere Rd, and back to 221 Made Up St.",
    "lookalikes": "At 2024:12:30 or 12:30:45, Great Lakes Shipping used std::dec on 3 Big Drives.",
    "name in address": "Dr Sample <Sample@example.org>",
    "unspaced": "連絡先は'o'test%1@example.org'まで",
    "harmless": "Version 4.0 of 2024-04-08 cost 1,234.50; 1.2.3.4.5, 0.1234567890123456 and Anna.",
}


def run_pii_replacement(spark, key: bytes) -> dict[str, tuple[str, list[str]]]:
    rows = pseudonymize_pii(
        frame(spark, list(enumerate(TEXTS.values()))), key
    ).collect()
    return {
        list(TEXTS)[doc_id]: (text, [text[span.start : span.end] for span in spans])
        for doc_id, text, spans in rows
    }


@pytest.fixture(scope="module")
def results(spark):
    return run_pii_replacement(spark, KEY)


def test_contact_surrogates_preserve_format_and_match_across_documents(results):
    text, (email, phone, ip_address) = results["contacts"]
    pattern = r"é \w{3}\.\w{3}\d@\w{4}\.example\.org, \+1 \(\d{3}\) \d{3}-\d{4}"
    assert re.fullmatch(pattern + r" or \d{3}\.\d\.\d\.\d\d\.", text)
    assert not any(
        surrogate in TEXTS["contacts"] for surrogate in (email, phone, ip_address)
    )
    assert results["same contacts"][1] == [
        email.upper(),
        phone[4:].replace(") ", "-"),
        ip_address,
    ]


def test_number_surrogates_have_valid_check_digits(results):
    spaced_card, card, iban, national_id = surrogates = results["numbers"][1]
    assert not any(surrogate in TEXTS["numbers"] for surrogate in surrogates)
    assert spaced_card.replace(" ", "") == card and card.startswith("4")
    assert (
        sum(map(int, card[1::2] + "".join(str(2 * int(d)) for d in card[::2]))) % 10
        == 0
    )
    assert (
        iban[:2] == "DE"
        and int(iban[4:].replace(" ", "") + "1314" + iban[2:4]) % 97 == 1
    )
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", national_id)


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    female_name, female_surname, male_name, male_surname, *later_mentions = results[
        "people"
    ][1]
    assert (
        female_name in SCRIPTS["LATIN"].female.split()
        and male_name in SCRIPTS["LATIN"].male.split()
    )
    assert (
        later_mentions == [female_surname, female_name]
        and female_surname != male_surname
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Anna",
        "Testerin",
        "John",
        "Sample",
    }
    male_name, male_surname, female_name, female_surname = results["family"][1]
    assert (
        male_name in SCRIPTS["CYRILLIC"].male.split()
        and female_name in SCRIPTS["CYRILLIC"].female.split()
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ов", male_surname)
        and female_surname == f"{male_surname}а"
    )
    assert re.fullmatch(
        r"Dr \w+ <[a-z]{6}@\w+\.example\.org>", results["name in address"][0]
    )


def test_unknown_given_names_take_gender_from_title(results):
    female_name, female_surname, male_name, male_surname, *uppercase_names = results[
        "rare names"
    ][1]
    assert (
        female_name.endswith("a")
        and male_name.endswith("o")
        and female_surname == male_surname != "Quuxley"
    )
    assert uppercase_names == [female_name.upper(), female_surname.upper()]


@pytest.mark.parametrize(
    "text, names",
    [
        ("John F. Sample met J. R. Sample's aunt", "John Sample Sample"),
        ("Anna van der Probe and Prof. Dr. de Test", "Anna Probe Test"),
        ("Ask Anna Maria O'Sample-McTest", "Anna Maria O'Sample-McTest"),
        ("Mr J. Orvik Quuxley", "Orvik Quuxley"),
        ("Marie-Zeldine Essai", "Marie-Zeldine Essai"),
        ("My name is Orvik. Je m'appelle Zelda Essai.", "Orvik Zelda Essai"),
        ("Меня зовут Зельда Пробова", "Зельда Пробова"),
        ("From Orvik Quuxley <oq@example.org>", "Orvik Quuxley"),
        ("Ask Orvik Quuxley in New Town: quuxley.orvik2@example.org", "Orvik Quuxley"),
        ("Frau Probe kam. Wir wollen Frau Probe Blumen schenken.", "Probe Probe"),
        ("Dr Sample, " + "Aa-" * 50_000 + "A" * 50_000, "Sample"),
    ],
    ids=lambda value: value[:20],
)
def test_detects_name_mentions(text, names):
    assert [text[start:end] for start, end, *_ in name_mentions(text)] == names.split()
    assert pc.match_substring_regex(text, NAME_PREFILTER).as_py()


def test_network_address_surrogates_match_across_notations(results):
    full_ipv6, compressed_ipv6, mac, uppercase_mac = results["network"][1]
    assert IPv6Address(full_ipv6) in IPv6Network("2001:db8::/32")
    assert (
        IPv6Address(full_ipv6)
        == IPv6Address(compressed_ipv6)
        != IPv6Address("2001:db8::7")
    )
    assert re.fullmatch("02(:[0-9a-f]{2}){5}", mac) and uppercase_mac == mac.upper()


def test_street_surrogates_preserve_suffix_and_format(results):
    text, (first, second, first_repeated) = results["street"]
    pattern = r"From [1-9]\d\d [A-Z][a-z]{3} [A-Z][a-z] Street to [1-9] [A-Z][a-z]{6} Rd, .* St\."
    assert re.fullmatch(pattern, text) and first == first_repeated
    assert first not in TEXTS["street"] and second not in TEXTS["street"]


def test_email_match_ends_at_script_boundary(results):
    assert re.fullmatch(
        r"連絡先は'\w'\w{4}%\d@\w+\.example\.org'まで", results["unspaced"][0]
    )


@pytest.mark.parametrize("name", ["harmless", "lookalikes"])
def test_non_pii_text_is_unchanged(results, name):
    assert results[name] == (TEXTS[name], [])


def test_surrogates_are_deterministic_per_key(spark, results):
    assert run_pii_replacement(spark, KEY) == results
    assert run_pii_replacement(spark, b"another")["contacts"] != results["contacts"]


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    values = [f"{n:03}" for n in range(200)]
    entities_df = spark.createDataFrame(
        [("phone", value) for value in values], ["kind", "value"]
    )
    surrogate_by_value = dict(
        assign_surrogates(entities_df, KEY).select("value", "surrogate").collect()
    )
    assert sorted(surrogate_by_value) == values
    assert len(set(surrogate_by_value.values()) - set(values)) == len(values)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_tables_without_pii(spark, rows):
    result_df = pseudonymize_pii(frame(spark, rows), KEY)
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_report_replaces_all_pii_and_preserves_other_text(spark, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}"
    )
    with pytest.warns(UserWarning, match="public key"):
        output_texts = dict(
            pii_surrogates(spark, corpus).select("doc_id", "text").collect()
        )
    input_texts = {doc_id: text or "" for doc_id, text in read_sample_rows(corpus)}
    input_texts = {
        doc_id: text
        for doc_id, text in input_texts.items()
        if "token" not in text.lower()
    }
    original_pii = {
        value for text in input_texts.values() for value in pii_pattern.findall(text)
    }
    assert len(original_pii) > 30
    for doc_id, text in input_texts.items():
        assert pii_pattern.sub("#", output_texts[doc_id]) == pii_pattern.sub("#", text)
        assert not original_pii & set(pii_pattern.findall(output_texts[doc_id]))

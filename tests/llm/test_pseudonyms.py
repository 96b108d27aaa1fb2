"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address
from random import Random

import pytest

from chartlake.llm import queries
from chartlake.llm.feistel import FeistelCipher
from chartlake.llm.pseudonyms import pseudonymize
from chartlake.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import values

KEY = b"a key made up for the test"

VALID_PII = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (877) 555-0142": "phone",
    "877-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.77": "ip",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Kim.Roe7@mail.example": "email",
    "kim.roe7@mail.example": "email",
}
INVALID_PII = "4111111111111112 DE00370400440532013000 1.2.3.256 1.2.3.4.5 666-45-6789 2023-02-29 4.0"


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2] + [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonym(spark):
    """Map each valid PII value to its pseudonym when embedded in a sentence."""
    rows = pseudonymize(
        documents(spark, [f"😀 see {value}." for value in VALID_PII]), KEY
    ).collect()
    pseudonyms = {}
    for row, (value, pii_type) in zip(sorted(rows), VALID_PII.items(), strict=True):
        assert row.pii == [(pii_type, 6, 6 + len(value))]
        pseudonyms[value] = row.text[6:-1]
    return pseudonyms


@pytest.mark.parametrize("bound", [1, 2, 10, 257, 1000])
def test_feistel_cipher_is_an_invertible_permutation(bound):
    ciphertexts = [
        FeistelCipher(KEY).number("test", value, bound) for value in range(bound)
    ]
    assert sorted(ciphertexts) == [
        FeistelCipher(KEY, True).number("test", ciphertext, bound)
        for ciphertext in ciphertexts
    ]
    assert sorted(ciphertexts) == list(range(bound))


def test_ciphertext_depends_on_key_and_purpose():
    pairs = [(KEY, "a"), (KEY, "b"), (b"other", "a")]
    assert (
        len({FeistelCipher(key).number(purpose, 5, 10**12) for key, purpose in pairs})
        == 3
    )


def test_pseudonyms_change_values_but_preserve_format_and_validity(pseudonym):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonym.items()
    )
    assert passes_luhn(pseudonym["4111111111111111"])
    iban = pseudonym["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(pseudonym["203.0.113.77"])


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonym):
    assert (
        extract_digits(pseudonym["4111 1111 1111 1111"])
        == pseudonym["4111111111111111"]
    )
    assert extract_digits(pseudonym["+1 (877) 555-0142"]) == "1" + extract_digits(
        pseudonym["877-555-0142"]
    )
    assert (
        pseudonym["Kim.Roe7@mail.example"].lower() == pseudonym["kim.roe7@mail.example"]
    )
    expected_date = date.fromisoformat(pseudonym["2024-02-29"])
    assert (
        datetime.strptime(pseudonym["29.02.2024"], "%d.%m.%Y").date() == expected_date
    )


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, INVALID_PII, "1" * 50_000, (None, "a@")] * 2
        )
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    assert pseudonymized_df.columns == docs.columns
    no_pii_df = pseudonymized_df.filter("size(pii) = 0")
    assert values(no_pii_df, "doc_id", "text") == values(docs, "doc_id", "text")
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_pseudonymization_round_trips_with_same_key(spark):
    rng = Random(1)
    parts = [*VALID_PII, *INVALID_PII.split(), "T10:00", "7", "x"]
    separators = rng.choices([" ", "", "-", "."], k=2000)
    texts = [separator.join(rng.choices(parts, k=4)) for separator in separators]
    docs = documents(spark, texts)
    restored_df = pseudonymize(pseudonymize(docs, KEY), KEY, reveal=True)
    assert values(restored_df, "doc_id", "text") == values(docs)


def test_query_replaces_all_sample_pii_except_invalid_card_numbers(spark, sample_dir):
    def extract_pii_candidates(df):
        pattern = r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
        return {
            match
            for (text,) in values(df, "text")
            for match in re.findall(pattern, text)
        }

    before = extract_pii_candidates(read_table(spark, sample_dir, "documents"))
    after = extract_pii_candidates(queries.pii_pseudonyms(spark, sample_dir))
    assert len(before) == len(after) > 20
    assert before & after == {n for n in before if n.isdigit() and not passes_luhn(n)}

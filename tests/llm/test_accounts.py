"""Numbers after the words that introduce them. All of them are made up or published examples."""

from __future__ import annotations

import pytest

from sitepulse.llm import personal_data

CASES = {
    "IBAN DE89370400440532013000 2024": "DE89370400440532013000",
    "IBAN: DE89 3704 0044 0532 0130 00 was paid": "DE89 3704 0044 0532 0130 00",
    "iban gb82west12345698765432.": "gb82west12345698765432",
    "IBAN is MT84MALT011000012345MTLCAST001S": "MT84MALT011000012345MTLCAST001S",
    "IBAN DE88370400440532013000": None,
    "ssn 123-45-6789 10 people": "123-45-6789",
    "SSN: 123456789": "123456789",
    "ssn 123-45-67890": None,
    "Passport No. C01234567, issued": "C01234567",
    "account number 12345678 10 times": "12345678",
    "Account no: 1234 5678 9012": "1234 5678 9012",
    "account number 12-345": "12-345",
    "account no 12": None,
    "İ tax id 98-7654321": "98-7654321",
}


@pytest.mark.parametrize("text, want", CASES.items())
def test_number_after_its_cue(text, want):
    found = [text[s:e] for s, k, e in personal_data.find_personal_data(text, personal_data.anchors()) if personal_data.KINDS[k] == "account"]
    assert found == ([want] if want else [])

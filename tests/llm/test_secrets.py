"""Random strings of every alphabet are found, ordinary words are not, in linear time."""

from __future__ import annotations

import random
import string
import time

import pytest

from tessera.llm import secret_scan
from tessera.llm.tokens import vocabulary_file


@pytest.fixture(scope="module")
def ranks():
    with open(vocabulary_file(secret_scan.VOCABULARY), "rb") as file:
        return file.read()


@pytest.mark.parametrize("alphabet", [string.ascii_letters, string.ascii_uppercase,
                                      string.ascii_letters + string.digits])
@pytest.mark.parametrize("length", [18, 24, 32])
def test_random_strings_are_found(ranks, alphabet, length):
    rng = random.Random(length)
    # Made-up keys.
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
    found = [secret_scan.find_secrets(f"see {key} there", ranks) for key in keys]
    assert sum(spans == [(4, 3, 4 + length)] for spans in found) >= 290


@pytest.mark.parametrize("text", [
    "getElementsByClassName", "InternationalizationService", "donaudampfschifffahrt",
    "application/octet-stream", "antidisestablishmentarianism", "rechtsschutzversicherung",
    "2023-01-01-00-00-00", "user_id_2_account_no_17", "=" * 30, "-" * 30,
    "home/user/projects/readme", "d41d8cd98f00b204e9800998ecf8427e".upper()])
def test_words_identifiers_and_digests_are_left_alone(ranks, text):
    assert secret_scan.find_secrets(text, ranks) == []


def test_time_grows_with_the_text(ranks):
    def seconds(n):
        text = "secret=" + " secret=".join(["abcdefghijklmnop1234"] * n)
        start = time.perf_counter()
        assert len(secret_scan.find_secrets(text, ranks)) == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 40 * seconds(4_000)

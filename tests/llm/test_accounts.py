"""Account numbers after the words that announce them."""

from __future__ import annotations

import pytest

from newsfold.llm.pii import automaton, personal_data

NUMBER = "DE89 3704 0044 0532 0130 00"  # a published example, no one's account


@pytest.mark.parametrize("cue", ["IBAN", "IBAN: ", "iban ", "IBAN number: ", "Account: ", "Acct. no. ", "Konto mit der IBAN ", "account AB12 3456 7890 1234, now "])
def test_cues(cue):
    text = f"Pay to {cue}{NUMBER}, please."
    found = [text[a:b] for kind, a, b in personal_data(text, automaton()) if kind == "iban"]
    assert found == [NUMBER]


def test_no_account_without_a_cue_or_with_wrong_check_digits():
    text = f"Part {NUMBER} is sold out. " + "x " * 40 + "iban DE88 3704 0044 0532 0130 00"
    assert not [x for x in personal_data(text, automaton()) if x[0] == "iban"]

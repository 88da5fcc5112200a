"""Pseudonyms of phone numbers, dates and account numbers; all values are made up or published examples."""

import datetime
import re

import pytest

from promolab.llm.pii import KEY_SETTING, pseudonymize, pseudonymize_text, session_key


def pseudonym(text):
    return pseudonymize_text(text, b"k")[0]


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("text", ["(212) 555-0187", "212-555-0187", "212.555.0187", "1-212-555-0187", "+1 212 555 0187"])
def test_phone_numbers_stay_linked_across_ways_to_write_them(text):
    new = pseudonym(f"Call {text}.")
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {text}.") and text not in new
    assert digits(new)[-10:] == digits(pseudonym("(212) 555-0187"))
    assert digits(new)[-10] > "1" and digits(new)[-7] > "1"


def test_dates_with_the_month_first():
    new = pseudonym("born 12/31/1985")
    month_first = datetime.datetime.strptime(new[5:], "%m/%d/%Y")
    assert month_first == datetime.datetime.strptime(pseudonym("1985-12-31"), "%Y-%m-%d")
    assert pseudonym("13/32/1985") == "13/32/1985"


@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300"])
def test_account_numbers_stay_valid_and_linked(account):
    new = pseudonym(account)
    assert new != account and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", account)
    plain = new.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert pseudonym(account.replace(" ", "")) == plain
    assert pseudonym(f"to {account} PAID TODAY") == f"to {new} PAID TODAY"


@pytest.mark.parametrize("text", [
    "112-555-0187", "212-155-0187", "version 212.555.0187.3", "part 7212-555-0187", "DE88 3704 0044 0532 0130 00", "AB12 CDEF GHIJ KLMN",
    "rows 200 300 4000", "12/31", "2024-13-45", "SKU-212-555-0187"])
def test_ordinary_numbers_stay(text):
    assert pseudonym(text) == text


def test_card_behind_something_like_an_account():
    assert "4111 1111 1111 1111" not in pseudonym("AB12 4111 1111 1111 1111")


def test_sessions_without_a_key_get_their_own(spark):
    one, other = spark.newSession(), spark.newSession()
    assert session_key(one) == session_key(one) != session_key(other)
    one.conf.set(KEY_SETTING, "chosen for the test")
    assert session_key(one) == "chosen for the test"


def test_texts_that_are_null_empty_or_repeated(spark):
    schema = "doc_id long, text string, n_card string"
    rows = [(1, None, "a"), (2, "", "b"), (3, "card 4111 1111 1111 1111", "c"), (3, "card 4111 1111 1111 1111", "c")]
    found = sorted(pseudonymize(spark.createDataFrame(rows, schema), "k").collect(), key=lambda r: r.doc_id)
    assert [(r.pseudonyms.text, r.pseudonyms.n_card, r.n_card) for r in found[:2]] == [(None, 0, "a"), ("", 0, "b")]
    assert found[2] == found[3] and found[2].pseudonyms.n_card == 1 and found[2].pseudonyms.text != rows[2][1]
    assert pseudonymize(spark.createDataFrame([], schema), "k").count() == 0

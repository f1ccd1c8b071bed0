"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from doorstep.llm import privacy
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_entity(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_pii_spans_equal_validated_regex_matches(spark, corpus, odd_rows, tmp_path):
    rng = random.Random(11)
    fragments = [
        *"@.+- 😀é\n0",
        *("jo", "jo@example.org", "10.0.0.255", "1.2.3.256", "000000000001.2.3.4"),
        *(
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (555) 010-0199",
            "+30569309025904",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    texts += ["1 " * 20_000, "a@b" + ".c" * 20_000, "jo@example.org " * 2000]
    rows = [
        *odd_rows,
        *enumerate(texts, 1000),
        (9, "a@b.c_d@e.f"),
        *[(None, "a@b.c")] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern) in enumerate(PII_PATTERNS.items())
            for match in re.finditer(pattern, text or "")
            if is_valid_entity(kind, match[0])
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
        serialised = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )

    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = privacy.personal_data_spans(spark, str(tmp_path))
    assert_rows_equal(result.drop("spans"), expected)
    for row in result.collect():
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(PII_PATTERNS))
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_identifying_terms_are_generalised_or_redacted(corpus, monkeypatch):
    monkeypatch.setattr(privacy, "BLOCK_CHARACTERS", 7)
    filler = "so " * 40
    cases = {
        # Zybor and Marwick co-occur with one email only. Other words start with "mar", none "zyb".
        "write to Zybor Marwick at 7@7.so": "write to [redacted] mar* at [email]",
        f"😀 ZYBOR marwick 7@7.so {filler}Zybor": f"😀 [redacted] mar* [email] {filler}[redacted]",
        # A single co-occurrence is not enough to make a term identifying.
        "Quennell is at 10.0.0.1": "Quennell is at [ip]",
        # A term that co-occurs with two entities identifies neither.
        "Harlow 4111111111111111": "Harlow [card]",
        "to Harlow 4111-1111-1111-1111": "to Harlow [card]",
        "Harlow +15550100199": "Harlow [phone]",
        "to Harlow +1 555 010 0199.": "to Harlow [phone].",
        # This value is valid as both a phone number and a card number.
        "+30569309025904 is it": "[phone] is it",
        # Two adjacent numbers form a single regex match that fails validation.
        "+1 (555) 010-0142 5555555555554444": "[number] [number]",
        "10.0.0.27 378282246310005": "[ip] [number]",
        "order 5555555555554443": "order 5555555555554443",
        "@ alone": "@ alone",
        "": "",
        None: None,
    }
    cases |= {
        text: text
        for text in (f"write to the market at 7 or so, {n}" for n in range(40))
    }
    documents = corpus(list(enumerate(cases)))
    result = privacy.sanitise(documents)
    assert result.columns == documents.columns
    assert_rows_equal(
        result.select("doc_id", "text", "row"),
        [(doc_id, text, "extra") for doc_id, text in enumerate(cases.values())],
    )


def test_redacts_identifying_name_far_from_email(corpus):
    bodies = [
        f"{word} " * repeats for word, repeats in (("so", 30), ("or", 300), ("7", 3000))
    ]
    messages = [f"Zybor, {body}7@7.so" for body in bodies]
    unrelated = [f"7 or so, {n}" for n in range(40)]
    result = privacy.sanitise(corpus(list(enumerate(messages + unrelated))))
    sanitised = [f"[redacted], {body}[email]" for body in bodies]
    assert_rows_equal(
        result.select("doc_id", "text"), list(enumerate(sanitised + unrelated))
    )


def test_distant_term_is_checked_against_each_entity_in_document(corpus):
    # The email is in 4 of 100 documents. A term in all four identifies it if its document frequency
    # is below 4 * 25 ** 0.1 = 5.5, true for Uma but not Ivo. Neither identifies the rarer IP.
    so, to, it, at = [f"{word} " * 40 for word in ("so", "to", "it", "at")]
    cases = [
        *[
            (f"Uma Ivo {filler}7@7.so", f"[redacted] Ivo {filler}[email]")
            for filler in (so, to)
        ],
        *[
            (f"Uma Ivo {f}7@7.so 7.7.7.7", f"[redacted] Ivo {f}[email] [ip]")
            for f in (it, at)
        ],
        *(
            (text, text)
            for text in ["Uma Ivo", "Ivo", *[f"7 to it at so {n}" for n in range(94)]]
        ),
    ]
    texts, expected = zip(*cases)
    result = privacy.sanitise(corpus(list(enumerate(texts))))
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def reference_sanitised_texts(texts):
    """Sanitise texts of space-separated words and emails by checking every word-entity pair."""

    def terms_and_prefixes(text):
        terms = set(re.findall(r"\w+", text))
        return terms | {f"{term[:3]}*" for term in terms}

    terms_by_text = {text: terms_and_prefixes(text) for text in texts}

    def identifies(term, entity):
        entity_texts = [text for text in terms_by_text if entity in text.split()]
        joint_count = sum(term in terms_by_text[text] for text in entity_texts)
        doc_freq = sum(term in terms for terms in terms_by_text.values())
        prior = len(entity_texts) / len(terms_by_text)
        return joint_count > 1 and math.log(
            joint_count / doc_freq / prior
        ) > -0.9 * math.log(prior)

    def sanitise_word(word, text):
        exposed = [
            entity
            for entity in text.split()
            if "@" in entity and identifies(word, entity)
        ]
        if (
            len(word) > 3
            and exposed
            and not any(identifies(f"{word[:3]}*", e) for e in exposed)
        ):
            return f"{word[:3]}*"
        return "[email]" if "@" in word else "[redacted]" if exposed else word

    return [
        " ".join(sanitise_word(word, text) for word in text.split()) for text in texts
    ]


def test_sanitise_matches_reference_regardless_of_duplicates(corpus):
    rng, texts = random.Random(16), []
    people = [
        [f"p{n}@x.y", f"{n % 9}nam{n}", f"{n}town", f"{n % 14}job"] for n in range(30)
    ]
    for _ in range(90):
        attributes = [
            attr for person in rng.sample(people, rng.randint(0, 2)) for attr in person
        ]
        words = [attr for attr in attributes if rng.random() < 0.85] + generate_text(
            rng, 25
        ).split()
        texts.append(" ".join(rng.sample(words, len(words))))
    expected = reference_sanitised_texts(texts)
    assert (
        sum("*" in text for text in expected) > 5
        and sum("[red" in text for text in expected) > 5
    )
    result = privacy.sanitise(corpus(list(enumerate(texts + texts[::3]))))
    assert_rows_equal(
        result.select("doc_id", "text"), list(enumerate(expected + expected[::3]))
    )


@pytest.mark.parametrize("copies", [1, 150])
def test_near_duplicates_do_not_make_terms_identifying(corpus, copies):
    message = " ".join(f"rare{n}" for n in range(200)) + " 7@7.so"
    texts = [message, *(message.replace(f"rare{n} ", "edited ") for n in range(copies))]
    texts += [f"7 or so {n}" for n in range(40)]
    result = privacy.sanitise(corpus(list(enumerate(texts))))
    expected = [text.replace("7@7.so", "[email]") for text in texts]
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def test_long_contact_lists_are_fully_sanitised(corpus):
    lines = [f"zyb{n} marwick{n} p{n}@example.org" for n in range(20_000)]
    texts = [
        "\n".join(lines),
        "\n".join(reversed(lines)),
        *(f"market {n}" for n in range(40)),
    ]
    result = (
        privacy.sanitise(corpus(list(enumerate(texts)))).filter("doc_id < 2").collect()
    )
    assert [row.text for row in result] == [
        "\n".join(["[redacted] mar* [email]"] * 20_000)
    ] * 2


def test_entity_in_every_document_has_no_identifying_terms(corpus):
    result = privacy.sanitise(corpus([(1, "ask Zybor: zb@example.org")] * 3))
    assert [row.text for row in result.collect()] == ["ask Zybor: [email]"] * 3


def test_empty_input_returns_no_rows(corpus):
    assert privacy.sanitise(corpus([])).collect() == []

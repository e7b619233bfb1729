"""Tests for Feistel-based pseudonymization. All numbers, dates and addresses are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from orderloom.llm.feistel import permute, place
from orderloom.llm.personal_formats import PII_FORMATS
from orderloom.llm.pseudonyms import pseudonymize
from tests.llm.support import (
    PYTHON_NODES,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_rows

KEY = "a made-up key"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89370400440532013000": "iban",
    "GB82WEST12345698765432": "iban",
    "667-01-0001": "social_security",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+10175550113": "phone",
    "+49 30 901820": "phone",
    "192.0.2.55": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "renée.o_7@mail.example.com": "email",
    "RENÉE.O_7@mail.example.com": "email",
}
NOT_PERSONAL = (
    "2023-02-29 or 1850-01-01, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, 666-12-3456, 123-00-4567, "
    "1700000000000, 3.4111111111111111, ab4111111111111111cd, DE88370400440532013000, "
    "version 4.0, @home, ...@example.com"
)


def passes_luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def shape(text):
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


def replaced(spark, texts, key=KEY, **options):
    result = pseudonymize(documents(spark, list(enumerate(texts))), key, **options)
    return [text for _, text in sorted(collect_rows(result.select("doc_id", "text")))]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs = documents(spark, [(n, f"({value}).") for n, value in enumerate(VALID)])
    rows = sorted(pseudonymize(docs, KEY).collect())
    assert [row.text for row in rows] == [
        f"({row.pseudonyms[0].value})." for row in rows
    ]
    assert [match.kind for row in rows for match in row.pseudonyms] == list(
        VALID.values()
    )
    return {value: row.pseudonyms[0].value for value, row in zip(VALID, rows)}


@pytest.mark.parametrize("radices", [(7,), (10, 10, 10), (17, 3, 2, 5)])
def test_feistel_network_is_an_invertible_permutation(spark, radices):
    domain_size, places = 1, []
    for radix in radices:
        places.append(place(F.floor(F.col("id") / domain_size) % radix, radix))
        domain_size *= radix
    permuted = F.zip_with("image", F.col("places.radix"), place)
    df = (
        spark.range(domain_size)
        .withColumn("places", F.array(*places))
        .withColumn("image", permute(F.col("places"), KEY, F.lit("t")))
        .select(
            "places.digit", "image", permute(permuted, KEY, F.lit("t"), inverse=True)
        )
    )
    values, images, restored = zip(*collect_rows(df))
    assert sorted(images) == sorted(values)
    assert images != values == restored


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert shape(pseudonym) == shape(value)


def test_pseudonyms_pass_type_specific_validation(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if VALID[value] in ("card", "account"):
            assert passes_luhn(pseudonym) == passes_luhn(value)
        if VALID[value] == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in pseudonym[4:] + pseudonym[:4]))
                % 97
                == 1
            )
    assert IPv4Address(pseudonyms["192.0.2.55"])
    assert pseudonyms["+49 30 901820"].startswith("+49 ")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    phones = ("+1 (017) 555-0113", "017-555-0113", "+10175550113")
    assert len({re.sub(r"\D", "", pseudonyms[phone])[-10:] for phone in phones}) == 1
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[day], fmt)
                for day, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert len({pseudonyms[value].lower() for value in VALID if "@" in value}) == 1


def test_pseudonyms_are_unique_valid_and_reversible(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 61), 73_048)
    ]
    ssns = [f"{area:03d}-99-9999" for area in range(1, 900) if area != 666]
    texts = [" ".join(days), " ".join(ssns), "; ".join(VALID), "at 2024-02-29T10:00"]
    pseudonymized = replaced(spark, texts)
    assert len({date.fromisoformat(day) for day in pseudonymized[0].split()}) == len(
        days
    )
    assert len(set(pseudonymized[1].split())) == len(ssns)
    assert not re.search(r"(^| )(000|666|9)|-00-|-0000", pseudonymized[1])
    assert replaced(spark, pseudonymized, inverse=True) == texts
    assert not set(pseudonymized) & {
        *texts,
        *replaced(spark, texts, key="another made-up key"),
    }


def test_invalid_values_and_unselected_formats_are_unchanged(spark):
    assert replaced(spark, [NOT_PERSONAL]) == [NOT_PERSONAL]
    card_formats = [fmt for fmt in PII_FORMATS if fmt.kind == "card"]
    assert replaced(spark, ["192.0.2.55"], formats=card_formats) == ["192.0.2.55"]


def test_handles_edge_case_rows_and_column_name_collisions(spark, pseudonyms):
    value = "192.0.2.55"
    padding = "x" * 300_000 + " 1" * 50_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (None, value),
        (3, value),
        (3, value),
        (4, padding + value),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "pseudonyms", F.lit(0)
    )
    result = pseudonymize(docs, KEY)
    assert result.columns == docs.columns
    assert collect_rows(
        result.select("doc_id", "text", F.size("pseudonyms"), "replaced")
    ) == [
        (
            doc_id,
            text and text.replace(value, pseudonyms[value]),
            int(bool(text)),
            "extra",
        )
        for doc_id, text in rows
    ]


def test_replaces_only_pii_in_corpus(spark, medium_shop):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d{3}\) [\d-]{8}|\d+(?:\.\d+){3}", re.I
    )
    result = pseudonymize(spark.read.parquet(f"{medium_shop}/documents.parquet"), KEY)
    pseudonymized = dict(collect_rows(result.select("doc_id", "text")))
    for doc_id, text in read_stored_rows(medium_shop, "documents", "doc_id", "text"):
        assert not any(
            value in pseudonymized[doc_id] for value in pii_regex.findall(text)
        )
        assert pii_regex.split(pseudonymized[doc_id]) == pii_regex.split(text)
    plan = executed_plan(result)
    assert not PYTHON_NODES.search(plan)
    assert "Exchange" not in plan

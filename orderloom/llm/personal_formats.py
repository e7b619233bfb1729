"""PII format definitions: how each is detected, validated, encoded and formatted.

Each format maps its valid values one-to-one onto mixed-radix numbers. Any such number decodes to a
valid value with the same length and punctuation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.columns import interleave, let
from orderloom.llm.feistel import place


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII.

    Attributes:
        kind: the PII type. Formats of one kind share a permutation, so values map consistently.
        pattern: the Spark regular expression that matches candidates.
        is_valid: checks whether a candidate is a valid value.
        places: encodes the part of a value to permute as mixed-radix digits.
        write: rebuilds the value from the permuted digits.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so it cannot match inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{pattern})(?![0-9A-Za-z]|\.[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<long>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<long>")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), new_digits)


def _decimal_places(decimal_digits: Column) -> Column:
    return F.transform(decimal_digits, lambda digit: place(digit, 10))


def _drop_first(array: Column, count: Column | int) -> Column:
    return F.slice(array, F.lit(count) + 1, F.size(array))


def _luhn_residue(number: Column) -> Column:
    """Compute the Luhn checksum of a digit array, which is 0 for a valid number."""
    terms = F.transform(
        F.reverse(number),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .when(digit == 9, digit)
        .otherwise(2 * digit % 9),
    )
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term) % 10


def _is_card(value: Column) -> Column:
    return value.rlike("^[2-6]") & (_luhn_residue(_extract_digits(value)) == 0)


def _card_places(value: Column) -> Column:
    return _decimal_places(
        let(
            _extract_digits(value),
            lambda card_digits: F.slice(card_digits, 2, F.size(card_digits) - 2),
        )
    )


def _format_card(value: Column, middle: Column) -> Column:
    """Replace the middle digits and recompute the check digit to preserve the Luhn checksum."""
    card_digits = _extract_digits(value)
    payload = F.concat(F.slice(card_digits, 1, 1), middle)
    padded_payload = F.array_append(payload, F.lit(0).cast("long"))
    check_digit = F.pmod(
        _luhn_residue(card_digits) - _luhn_residue(padded_payload), F.lit(10)
    )
    return _replace_digits(value, F.array_append(payload, check_digit))


def _iban_residue(value: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN. Letters map to 10 through 35."""
    rotated = F.split(F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)), "")
    numbers = F.transform(rotated, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _format_iban(value: Column, account: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.format_string("%02d", 98 - _iban_residue(iban)), 3)

    return let(
        _replace_digits(value, F.concat(F.lit([0, 0]), account)), set_check_digits
    )


def _dialling_prefix_length(value: Column) -> Column:
    """Count the leading digits to preserve: the North American 1, or two of any other code."""
    north_american_length = F.greatest(
        F.size(_extract_digits(value)) - 10, value.startswith("+").cast("int")
    )
    return F.when(value.rlike(r"^\+[2-9]"), 2).otherwise(north_american_length)


def _format_phone(value: Column, number: Column) -> Column:
    dialling_code = F.slice(_extract_digits(value), 1, _dialling_prefix_length(value))
    return _replace_digits(value, F.concat(dialling_code, number))


def _is_social_security(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _social_security_places(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    area_index = area - 1 - (area > 666).cast("int")
    return F.array(
        place(area_index, 898), place(group - 1, 99), place(serial - 1, 9999)
    )


def _format_social_security(_: Column, new: Column) -> Column:
    area = new[0] + 1 + (new[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, new[1] + 1, new[2] + 1)


def _is_ip_address(value: Column) -> Column:
    return (F.array_max(_extract_numbers(value)) <= 255) & ~value.rlike(r"\b0[0-9]")


def _octet_lower_bound(octet: Column) -> Column:
    """Return the smallest octet with the same number of digits."""
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _octet_place(octet: Column) -> Column:
    radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    return place(octet - _octet_lower_bound(octet), radix)


def _format_ip_address(value: Column, new: Column) -> Column:
    octets = F.zip_with(
        _extract_numbers(value),
        new,
        lambda octet, digit: _octet_lower_bound(octet) + digit,
    )
    return F.array_join(octets.cast("array<string>"), ".")


# The years 1900 to 2099 have 73,049 days, which is 17 times 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"


def _date_format(pattern: str, layout: str) -> PiiFormat:
    high_radix, low_radix = _DAY_RADICES

    def parse_day_offset(value: Column) -> Column:
        year, month, day = (
            F.substring(value, layout.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_FIRST_DAY)
        )

    def encode_date(value: Column) -> Column:
        day_offset = parse_day_offset(value)
        return F.array(
            place(F.floor(day_offset / low_radix), high_radix),
            place(day_offset % low_radix, low_radix),
        )

    def format_date(_: Column, new: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY), (new[0] * low_radix + new[1]).cast("int")
        )
        replacement = (
            layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(new_date.cast("string"), "(.+)-(.+)-(.+)", replacement)

    timestamp_date_pattern = rf"(?<![0-9A-Za-z]){pattern}(?=T[0-9])"
    combined_pattern = f"{_with_boundaries(pattern)}|{timestamp_date_pattern}"
    return PiiFormat(
        "date",
        combined_pattern,
        lambda value: parse_day_offset(value).isNotNull(),
        encode_date,
        format_date,
    )


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


# Each character of an email local part is replaced from its own alphabet: digits, or Latin,
# accented Latin or Cyrillic letters of the same case.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    _letters_in_range("à", "þ"),
    _letters_in_range("À", "Þ"),
    _letters_in_range("а", "я"),
    _letters_in_range("А", "Я"),
)
_LOCAL_PART_CHAR_CLASS = r"[0-9A-Za-zÀ-ÖØ-öø-ſЀ-џ._%+-]"
_EMAIL_PATTERN = rf"(?<!{_LOCAL_PART_CHAR_CLASS}){_LOCAL_PART_CHAR_CLASS}++@(?:[\p{{L}}0-9-]{{1,63}}\.){{1,16}}\p{{L}}{{2,24}}"


def _local_part_chars(value: Column) -> Column:
    return F.split(F.substring_index(value, "@", 1), "")


def _get_alphabet(symbol: Column) -> Column:
    """Return the alphabet containing ``symbol``, or the symbol itself if there is none."""
    return F.coalesce(
        *[F.when(F.lit(a).contains(symbol), a) for a in _ALPHABETS], symbol
    )


def _symbol_place(symbol: Column) -> Column:
    return let(
        _get_alphabet(symbol), lambda a: place(F.position(symbol, a) - 1, F.length(a))
    )


def _format_email(value: Column, new: Column) -> Column:
    symbols = F.zip_with(
        _local_part_chars(value),
        new,
        lambda symbol, digit: F.substr(_get_alphabet(symbol), digit + 1, F.lit(1)),
    )
    return F.concat_ws(
        "@", F.array_join(symbols, ""), F.substring_index(value, "@", -1)
    )


_SIXTEEN_DIGIT_CARD_PATTERN = "[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+1(?:[ -]?[0-9]){10}|\+[2-9](?:[ -]?[0-9]){7,14}"

# Order sets precedence: the first pattern matching at a position is used, then the first valid format.
PII_FORMATS = (
    PiiFormat(
        "email",
        _EMAIL_PATTERN,
        lambda value: value.rlike(r"^[._%+-]*+[^@]"),
        lambda value: F.transform(_local_part_chars(value), _symbol_place),
        _format_email,
    ),
    PiiFormat(
        "iban",
        _with_boundaries("[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}"),
        lambda value: (_iban_residue(value) == 1)
        & F.substring(value, 3, 2).between("02", "98"),
        lambda value: _decimal_places(_drop_first(_extract_digits(value), 2)),
        _format_iban,
    ),
    PiiFormat(
        "card",
        _with_boundaries(
            f"[0-9]{{13,19}}|{_SIXTEEN_DIGIT_CARD_PATTERN}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}"
        ),
        _is_card,
        _card_places,
        _format_card,
    ),
    # Treat 16-digit numbers that fail card validation as mistyped cards or other account numbers.
    PiiFormat(
        "account",
        _with_boundaries(_SIXTEEN_DIGIT_CARD_PATTERN),
        lambda v: ~_is_card(v),
        _card_places,
        _format_card,
    ),
    PiiFormat(
        "social_security",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security,
        _social_security_places,
        _format_social_security,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(
            f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}"
        ),
        lambda value: F.size(_extract_digits(value)).between(8, 15),
        lambda value: _decimal_places(
            _drop_first(_extract_digits(value), _dialling_prefix_length(value))
        ),
        _format_phone,
    ),
    PiiFormat(
        "ip_address",
        _with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _is_ip_address,
        lambda value: F.transform(_extract_numbers(value), _octet_place),
        _format_ip_address,
    ),
    _date_format(f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}", "yyyy-MM-dd"),
    _date_format(rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR_PATTERN}", "dd.MM.yyyy"),
    _date_format(f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}", "MM/dd/yyyy"),
)

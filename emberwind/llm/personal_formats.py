"""PII formats: how each is detected, parsed into mixed-radix positions, and rendered as text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.llm.feistel import fixed_position, place
from emberwind.llm.frames import bind_once

FIRST_DATE = date(1900, 1, 1)
# The 73,049 days from 1900 through 2099, factored into two radices.
_DATE_RADICES = 17, 4297
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# A number must not be adjacent to a letter or digit, or be part of a decimal or version string.
_LEFT_BOUNDARY = r"(?=[0-9A-Z(+])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![A-Za-z0-9_]|\.[0-9])"
_EMAIL = (
    r"(?<![\p{L}\p{N}_][.+-]{0,2})[\p{L}\p{N}_]++(?:[.+-]{1,2}[\p{L}\p{N}_]++)*+[.+-]{0,2}"
    r"@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,}"
)
_IBAN = (
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    "|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?|(?: [A-Z0-9]{4}){2} [A-Z0-9]{3})"
)
_CARD = "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
_SSN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
_IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_PHONE = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    # An international number ends with the digit group that brings it to 11 digits, or to 10 in
    # Denmark, Norway and Singapore. A trunk prefix in parentheses is not counted.
    r"|\+(?:4[57]|65)(?:[ ()-]{0,2}[0-9]){6,8}[0-9]{0,5}"
    r"|\+(?!4[57]|65)[1-9](?:(?: ?\(0\) ?|[ ()-]{0,2})[0-9]){7,10}[0-9]{0,4}"
)
# A credential is assigned to a secret-like name, follows "Bearer", or has a known issuer prefix.
_CREDENTIAL = (
    r"(?:[A-Za-z0-9_]{3,64}+(?<=(?i:token|secret|password|key))[\"']? {0,4}[=:] {0,4}[\"']?"
    r"|Bearer |(?=AKIA|AIza|gh[oprsu]_|xox[abp]))"
    r"(?=[A-Za-z_+/-]{0,64}+[0-9])[A-Za-z0-9_+/-]{16,}+"
    r"(?:\.[A-Za-z0-9_-]{8,}+){0,4}"
)
ISSUER_PREFIX_CHARS = 4
# Credential characters are permuted within these ranges, so hexadecimal stays hexadecimal.
_CREDENTIAL_RANGES = ("0", "9"), ("a", "f"), ("g", "z"), ("A", "F"), ("G", "Z")
# Splits a credential into independently permuted blocks; the first includes text before the value.
CREDENTIAL_BLOCK = "(?:^.*[=: \"'])?.{1,8192}"
# Contiguous code point ranges for digits and the lowercase or caseless letters of Latin, Greek,
# Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
_LOCAL_PART_RANGES = (
    (0x0030, 0x0039),
    (0x0061, 0x007A),
    (0x00E0, 0x00F6),
    (0x00F8, 0x00FE),
    (0x03B1, 0x03C1),
    (0x03C3, 0x03C9),
    (0x0430, 0x044F),
    (0x0561, 0x0586),
    (0x05D0, 0x05EA),
    (0x0621, 0x063A),
    (0x0641, 0x064A),
    (0x0905, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
# Maximum length of a number or date, and the lookahead needed to check its right boundary.
NUMBER_CHARS, CONTEXT_CHARS = 44, 2


@dataclass(frozen=True)
class PiiFormat:
    """The pattern, parser and renderer for one kind of PII.

    `places` parses a match into positions, with null for an out-of-range value. `write` renders new
    values in the match's layout. With `check_digits`, `write` recomputes the check digits, and a
    match is valid only if it round-trips unchanged. Numbers and dates have an `after` pattern that
    the following text must match, since adjacent text can look like part of the value.
    """

    kind: str
    pattern: str
    places: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    check_digits: bool = False
    after: str = _RIGHT_BOUNDARY


def build_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all formats in matching order. `day_first` applies to slash-separated dates."""
    return [
        PiiFormat("email", _EMAIL, _parse_email, _render_email, after=""),
        PiiFormat(
            "credential", _CREDENTIAL, _parse_credential, _render_credential, after=""
        ),
        PiiFormat("iban", _IBAN, _parse_iban, _render_iban, check_digits=True),
        PiiFormat("card", _CARD, _parse_card, _render_card, check_digits=True),
        PiiFormat("ssn", _SSN, _parse_ssn, _render_ssn),
        PiiFormat("ip", _IP, _parse_ip, _render_ip),
        _build_date_format(day_first),
        PiiFormat("phone", _PHONE, _parse_phone, _render_phone),
    ]


def build_start_pattern(formats: list[PiiFormat]) -> str:
    """Build one regex that matches wherever a PII value may start, which is never inside a word.

    It consumes a whole email or credential, but only the first character of a number or date, so
    that overlapping candidates are not missed. Group 1 then captures the text from that position.
    """
    full_patterns = [fmt.pattern for fmt in formats if not fmt.after]
    number_patterns = "|".join(
        f"(?:{fmt.pattern}){fmt.after}" for fmt in formats if fmt.after
    )
    lookahead = f"(?=((?s:.){{1,{NUMBER_CHARS + CONTEXT_CHARS}}}))"
    number_start = f"{_LEFT_BOUNDARY}(?={number_patterns or '(?!)'}){lookahead}."
    return "(?<![A-Za-z0-9_])(?:{})".format("|".join([*full_patterns, number_start]))


def _extract_chars(text: Column, pattern: str = ".") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_digits(text: Column) -> Column:
    return _extract_chars(text, "[0-9]").cast("array<bigint>")


def _replace_digits(template: Column, digits: Column) -> Column:
    """Replace the digits in `template` with `digits`, in order."""
    parts = F.zip_with(
        F.split(template, "[0-9]"), digits, lambda sep, d: F.concat_ws("", sep, d)
    )
    return F.array_join(parts, "")


def _parse_email(email: Column) -> Column:
    """Parse an email so local-part characters are permuted within their script. Keep the domain."""

    def parse_char(char: Column) -> Column:
        code = F.ascii(F.lower(char))
        return bind_once(
            code,
            lambda lower_code: F.coalesce(
                place(lower_code, *_LOCAL_PART_RANGES), fixed_position(lower_code)
            ),
        )

    domain_hash = F.crc32(F.lower(F.substring_index(email, "@", -1)).cast("binary"))
    local_part = F.transform(
        _extract_chars(F.substring_index(email, "@", 1)), parse_char
    )
    return F.concat(local_part, F.array(fixed_position(domain_hash)))


def _render_email(email: Column, codes: Column) -> Column:
    def replace_preserving_case(old: Column, index: Column) -> Column:
        old_lower = F.lower(old)
        new = F.format_string("%c", codes[index].cast("int"))
        is_unchanged = codes[index] == F.ascii(old_lower)
        return (
            F.when(is_unchanged, old)
            .when(old == old_lower, new)
            .otherwise(F.upper(new))
        )

    local_part = F.transform(
        _extract_chars(F.substring_index(email, "@", 1)), replace_preserving_case
    )
    return F.concat(
        F.array_join(local_part, ""), F.lit("@"), F.substring_index(email, "@", -1)
    )


def _parse_credential(match: Column) -> Column:
    """Parse a credential's value, without its name. Punctuation and the issuer prefix are fixed."""
    ranges = [(ord(low), ord(high)) for low, high in _CREDENTIAL_RANGES]

    def parse_char(char: Column, index: Column) -> Column:
        code = F.ascii(char)
        permutable = F.when(index >= ISSUER_PREFIX_CHARS, place(code, *ranges))
        return F.coalesce(permutable, fixed_position(code))

    value = F.regexp_replace(match, "^.*[=: \"']", "")
    return F.transform(_extract_chars(value), parse_char)


def _render_credential(match: Column, codes: Column) -> Column:
    value = F.array_join(F.transform(codes, lambda code: F.char(code)), "")
    return F.concat(F.left(match, F.length(match) - F.size(codes)), value)


def _parse_iban(iban: Column) -> Column:
    return F.transform(
        _extract_digits(F.substring(iban, 5, 64)), lambda digit: place(digit, (0, 9))
    )


def _render_iban(iban: Column, digits: Column) -> Column:
    """Render an IBAN with new account digits and recomputed mod-97 check digits."""
    country = F.substring(iban, 1, 2)
    account = _replace_digits(F.substring(iban, 5, 64), digits)

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = _extract_chars(F.concat(account, country, F.lit("00")), "[A-Z0-9]")
    check_digits = 98 - F.aggregate(rotated, F.lit(0), update_remainder)
    return F.concat(country, F.format_string("%02d", check_digits), account)


def _parse_card(card: Column) -> Column:
    """Parse a card number, keeping its first digit fixed.

    Cards start with 22 to 27 or 3 to 6, which distinguishes them from years and timestamps.
    """

    def parse_digit(digit: Column, index: Column) -> Column:
        network = F.when(digit.between(2, 6), fixed_position(digit))
        follows_leading_two = (index == 1) & card.startswith("2")
        prefix = F.when(index == 0, network).when(
            follows_leading_two, place(digit, (2, 7))
        )
        return prefix.otherwise(place(digit, (0, 9)))

    return F.transform(_extract_digits(F.left(card, F.length(card) - 1)), parse_digit)


def _render_card(card: Column, digits: Column) -> Column:
    """Render a card number with new digits and a recomputed Luhn check digit."""
    weighted = F.transform(
        F.reverse(digits),
        lambda d, i: F.when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    total = F.aggregate(weighted, F.lit(0).cast("long"), lambda acc, d: acc + d)
    return _replace_digits(card, F.concat(digits, F.array(F.pmod(-total, F.lit(10)))))


def _parse_ssn(ssn: Column) -> Column:
    area, group, serial = (F.split(ssn, "-")[n].cast("long") for n in range(3))
    issued_area = place(area, (1, 665), (667, 899))
    return F.array(issued_area, place(group, (1, 99)), place(serial, (1, 9999)))


def _render_ssn(_: Column, numbers: Column) -> Column:
    return F.format_string("%03d-%02d-%04d", numbers[0], numbers[1], numbers[2])


def _parse_ip(address: Column) -> Column:
    octets = F.split(address, r"\.").cast("array<bigint>")
    return F.transform(octets, lambda octet: place(octet, (0, 9), (10, 99), (100, 255)))


def _render_ip(address: Column, octets: Column) -> Column:
    def pad_to_original_width(old: Column, new: Column) -> Column:
        return F.lpad(new.cast("string"), F.length(old), F.lit("0"))

    return F.array_join(
        F.zip_with(F.split(address, r"\."), octets, pad_to_original_width), "."
    )


def _parse_phone(phone: Column) -> Column:
    """Parse the digits after the country code, taken as an optional 1 or else the first three."""

    def parse_digits(digits: Column) -> Column:
        has_country_code = phone.startswith("+") | (F.size(digits) > 10)
        prefix_length = (
            F.when(phone.rlike(r"^\+[2-9]"), 3).when(has_country_code, 1).otherwise(0)
        )
        national = F.slice(digits, prefix_length + 1, F.size(digits))
        return F.transform(
            national,
            lambda d, i: F.when(i == 0, place(d, (0, 1), (2, 9))).otherwise(
                place(d, (0, 9))
            ),
        )

    return bind_once(_extract_digits(phone), parse_digits)


def _render_phone(phone: Column, national: Column) -> Column:
    country = F.slice(
        _extract_digits(phone), 1, F.size(_extract_digits(phone)) - F.size(national)
    )
    return _replace_digits(phone, F.concat(country, national))


def _build_date_format(day_first: bool) -> PiiFormat:
    # Maps each date regex to its Spark datetime pattern; the first match wins.
    date_formats = {
        "[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd",
        "[0-9]{4}/[0-9]{2}/[0-9]{2}": "yyyy/MM/dd",
        "[0-9]{2}/[0-9]{2}/[0-9]{4}": "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": "d/M/yyyy" if day_first else "M/d/yyyy",
        r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}": "dd.MM.yyyy",
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}": "d.M.yyyy",
        f"[0-9]{{1,2}} {_MONTH} [0-9]{{4}}": "d MMMM yyyy",
        f"{_MONTH} [0-9]{{1,2}}, [0-9]{{4}}": "MMMM d, yyyy",
    }
    n_blocks, days_per_block = _DATE_RADICES

    def apply_matching_format(text: Column, convert: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(text.rlike(f"^{regex}$"), convert(fmt))
                for regex, fmt in date_formats.items()
            )
        )

    def split_day_offset(day_offset: Column) -> Column:
        block = F.floor(day_offset / days_per_block)
        return F.array(
            place(block, (0, n_blocks - 1)),
            place(day_offset % days_per_block, (0, days_per_block - 1)),
        )

    def parse_date(text: Column) -> Column:
        parsed = apply_matching_format(text, lambda fmt: F.try_to_date(text, fmt))
        return bind_once(F.datediff(parsed, F.lit(FIRST_DATE)), split_day_offset)

    def render_date(text: Column, numbers: Column) -> Column:
        new_date = F.date_add(
            F.lit(FIRST_DATE), (numbers[0] * days_per_block + numbers[1]).cast("int")
        )
        return apply_matching_format(text, lambda fmt: F.date_format(new_date, fmt))

    return PiiFormat(
        "date",
        "|".join(date_formats),
        parse_date,
        render_date,
        after=f"(?:(?=T[0-9])|{_RIGHT_BOUNDARY})",
    )

"""PII formats: how each type is detected, validated, encoded as digits and decoded back to text."""

import string
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.columns import let

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_LETTER = r"A-Za-zÀ-ÖØ-öø-ɏ"
_HEX = r"[\da-fA-F]"

# Month names in English, German, French and Spanish.
_MONTHS = {
    "en": "January February March April May June July August September October November December",
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre"
    " diciembre",
}


def _digit(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _numbers(text: Column, pattern: str = r"\d+") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


@dataclass(frozen=True)
class Format:
    """A PII type and the Java regex that matches candidate values."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Return whether a regex match is a valid value of this format."""
        return F.lit(True)

    def digits(self, value: Column) -> Column:
        """Return the mixed-radix digits to permute, as an array of ``(value, radix)``."""
        raise NotImplementedError

    def write(self, value: Column, new_digits: Column) -> Column:
        """Decode ``new_digits`` into a valid value formatted like ``value``."""
        raise NotImplementedError


@dataclass(frozen=True)
class Characters(Format):
    """A format that replaces each character in an alphabet with one from the same alphabet.

    ``prefix`` and ``suffix`` match the parts to preserve at either end. Separators and case are
    not encoded as digits, so formatting variants of a value get the same pseudonym.
    """

    alphabets: tuple[str, ...] = _DIGITS
    prefix: str = ""
    suffix: str = ""

    def digits(self, value: Column) -> Column:
        def encode_char(char: Column) -> Column:
            first_code, radix = self._alphabet(char)
            return _digit(self._code(char) - first_code, radix)

        return F.transform(
            self._places(value), lambda i: encode_char(value.substr(i, F.lit(1)))
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        def replace_chars(positions: Column) -> Column:
            def replace_char(char: Column, i: Column) -> Column:
                digit = F.get(
                    new_digits, F.array_position(positions, i + 1).cast("int") - 1
                )
                code = self._alphabet(char)[0] + digit
                return F.coalesce(
                    F.lit("".join(self.alphabets)).substr(code, F.lit(1)), char
                )

            return F.array_join(F.transform(F.split(value, ""), replace_char), "")

        return let(let(self._places(value), replace_chars), self._with_checksum)

    def _with_checksum(self, value: Column) -> Column:
        return value

    def _code(self, char: Column) -> Column:
        return F.position(char, F.lit("".join(self.alphabets)))

    def _alphabet(self, char: Column) -> tuple[Column, Column]:
        """Return the first code and the size of the alphabet containing ``char``."""
        sizes = [len(alphabet) for alphabet in self.alphabets]
        first_codes = F.lit(list(accumulate(sizes[:-1], initial=1)))
        index = F.size(F.filter(first_codes, lambda code: code <= self._code(char))) - 1
        return F.get(first_codes, index), F.get(F.lit(sizes), index)

    def _places(self, value: Column) -> Column:
        """Return the 1-based positions of the characters to replace."""
        prefix_length = F.length(F.regexp_extract(value, f"^(?:{self.prefix})", 0))
        suffix_length = F.length(F.regexp_extract(value, f"(?:{self.suffix})$", 0))
        positions = F.sequence(prefix_length + 1, F.length(value) - suffix_length)
        return F.filter(
            positions, lambda pos: self._code(value.substr(pos, F.lit(1))) > 0
        )


class CardNumber(Characters):
    """A card number. Pseudonyms preserve the first digit (the network) and pass the Luhn check."""

    def is_valid(self, value: Column) -> Column:
        return value == self._with_checksum(value)

    def _with_checksum(self, value: Column) -> Column:
        payload = F.left(value, F.length(value) - 1)
        terms = F.transform(
            F.reverse(_numbers(payload, r"\d")),
            lambda n, i: F.when(i % 2 == 1, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
        )
        check_digit = F.pmod(
            F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"))


class Iban(Characters):
    """An IBAN. Pseudonyms preserve the country code and pass the mod-97 check."""

    def is_valid(self, value: Column) -> Column:
        return value == self._with_checksum(value)

    def _with_checksum(self, value: Column) -> Column:
        country = value.substr(1, 2)
        account = value.substr(5, 64)
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        remainder = F.aggregate(
            F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )


class Ipv4Address(Format):
    """An IPv4 address. Pseudonyms preserve the number of digits in each octet."""

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_numbers(value)) < 256

    def digits(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            upper_bound = F.when(octet < 10, 10).when(octet < 100, 100).otherwise(256)
            return _digit(
                octet - self._lowest(octet), upper_bound - self._lowest(octet)
            )

        return F.transform(_numbers(value), encode_octet)

    def write(self, value: Column, new_digits: Column) -> Column:
        octets = F.zip_with(
            _numbers(value), new_digits, lambda old, new: self._lowest(old) + new
        )
        return F.array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _lowest(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


class Ipv6Address(Characters):
    """An IPv6 address. Pseudonyms preserve the group layout.

    Short addresses must contain a hex letter, to avoid matching slices such as ``1000::2``.
    """

    def is_valid(self, value: Column) -> Column:
        n_groups = F.regexp_count(value, F.lit(r"\w+"))
        has_valid_group_count = (n_groups < 8) == value.contains("::")
        return has_valid_group_count & ((n_groups > 3) | value.rlike("[a-fA-F]"))


class SocialSecurityNumber(Format):
    """A US SSN. No part may be zero, and the area may not be 666 or above 899."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000$")

    def digits(self, value: Column) -> Column:
        area, group, serial = (_numbers(value)[i] for i in range(3))
        area_index = area - 1 - (area > 666).cast("int")
        return F.array(
            _digit(area_index, 898), _digit(group - 1, 99), _digit(serial - 1, 9999)
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        area = new_digits[0] + 1 + (new_digits[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, new_digits[1] + 1, new_digits[2] + 1
        )


@dataclass(frozen=True)
class CalendarDate(Format):
    """A valid date in the years 1900 to 2099, formatted according to ``layout``."""

    layout: str = "yyyy-mm-dd"

    _FIRST_DAY = date(1900, 1, 1)
    # The 73,049 days in this range, factored into two radices.
    _RADICES = (17, 4297)
    _PARTS = ("yyyy", "mm", "dd")

    @classmethod
    def written_as(cls, layout: str) -> "CalendarDate":
        """Create a format from a layout of ``yyyy``, ``mm``, ``dd`` and separators."""
        return cls(
            "date", "".join(r"\d" if c.isalpha() else f"[{c}]" for c in layout), layout
        )

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(0, self._RADICES[0] * self._RADICES[1] - 1)

    def digits(self, value: Column) -> Column:
        days, (hi_radix, lo_radix) = self._day(value), self._RADICES
        return F.array(
            _digit(F.floor(days / lo_radix), hi_radix),
            _digit(days % lo_radix, lo_radix),
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        days = new_digits[0] * self._RADICES[1] + new_digits[1]
        return self._spell(F.date_add(F.lit(self._FIRST_DAY), days))

    def _spell(self, date_col: Column) -> Column:
        template = self.layout
        for group, part in enumerate(self._PARTS, 1):
            template = template.replace(part, f"${group}")
        return F.regexp_replace(date_col.cast("string"), r"(\d+)-(\d+)-(\d+)", template)

    def _parts(self, value: Column) -> list[Column]:
        return [
            value.substr(self.layout.index(part) + 1, len(part)) for part in self._PARTS
        ]

    def _day(self, value: Column) -> Column:
        parsed_date = F.concat_ws("-", *self._parts(value)).try_cast("date")
        return F.datediff(parsed_date, F.lit(self._FIRST_DAY))


@dataclass(frozen=True)
class SpelledDate(CalendarDate):
    """A date with a month name. Pseudonyms may differ in length and do not zero-pad the day."""

    months: tuple[str, ...] = ()

    @classmethod
    def spelled_as(cls, layout: str, language: str) -> "SpelledDate":
        """Create a format from a layout containing ``{month}``, and ``{day}`` before ``{year}``."""
        months = tuple(_MONTHS[language].split())
        patterns = {
            "day": r"\d\d?",
            "month": f"(?:{'|'.join(months)})",
            "year": r"\d{4}",
        }
        return cls(
            "date", layout.replace(".", r"\.").format(**patterns), layout, months
        )

    def _spell(self, date_col: Column) -> Column:
        template = self.layout.format(day="%1$d", month="%2$s", year="%3$d")
        month_name = F.element_at(F.lit(list(self.months)), F.month(date_col))
        return F.format_string(template, F.day(date_col), month_name, F.year(date_col))

    def _parts(self, value: Column) -> list[Column]:
        month_name = F.regexp_extract(value, "|".join(self.months), 0)
        month = F.array_position(F.lit(list(self.months)), month_name)
        return [
            part.cast("string")
            for part in (_numbers(value)[1], month, _numbers(value)[0])
        ]


class DayFirstDate(Format):
    """A ``dd/mm/yyyy`` date with a day above 12, which cannot be parsed as month-first.

    Pseudonyms are also unambiguously day-first, so they are consistent only within this format.
    Leap days map to leap days.
    """

    _COMMON_YEAR = tuple(date(1900, 1, 1) + timedelta(days) for days in range(365))
    _DAYS = tuple(f"{day:%d/%m}" for day in _COMMON_YEAR if day.day > 12)

    def is_valid(self, value: Column) -> Column:
        return CalendarDate.written_as("dd/mm/yyyy").is_valid(value) & (
            _numbers(value)[0] > 12
        )

    def digits(self, value: Column) -> Column:
        pos = F.array_position(self._days(), value.substr(1, 5))
        year = _numbers(value)[2] - 1900
        regular_digits = F.array(_digit(pos - 1, len(self._DAYS)), _digit(year, 200))
        # The 49 leap years, factored into two radices.
        leap_digits = F.array(
            _digit((year / 4 - 1) / 7, 7), _digit((year / 4 - 1) % 7, 7)
        )
        return F.when(value.startswith("29/02"), leap_digits).otherwise(regular_digits)

    def write(self, value: Column, new_digits: Column) -> Column:
        regular_date = F.format_string(
            "%s/%d", self._days()[new_digits[0]], 1900 + new_digits[1]
        )
        leap_date = F.format_string(
            "29/02/%d", 1904 + 4 * (7 * new_digits[0] + new_digits[1])
        )
        return F.when(value.startswith("29/02"), leap_date).otherwise(regular_date)

    def _days(self) -> Column:
        return F.split(F.lit(" ".join(self._DAYS)), " ")


# Order matters: when two formats match at the same position, the first takes precedence.
FORMATS = (
    Characters(
        "email",
        rf"[\w{_LETTER}.%+-]{{1,128}}+@(?:[\d{_LETTER}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        (*_ALPHANUMERIC, _ACCENTED, _ACCENTED.upper()),
        suffix=r"\.[A-Za-z]+",
    ),
    # Replace only the last ten digits, so pseudonyms match with or without the country code.
    Characters(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:[ ().-]{0,2}\d){7,14}",
        prefix=r"(?:\+\d)?+.*?(?=(?:\d\D*){1,10}$)",
    ),
    CardNumber(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        prefix=r"\d",
        suffix=r"\d",
    ),
    Iban(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){2,7})",
        _ALPHANUMERIC,
        prefix=r".{4}",
    ),
    SocialSecurityNumber("ssn", r"\d{3}-\d{2}-\d{4}"),
    Ipv4Address("ipv4", r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"),
    Ipv6Address(
        "ipv6",
        rf"(?=[a-fA-F]{{0,3}}\d){_HEX}{{4}}"
        rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
        _HEXADECIMAL,
    ),
    Characters(
        "mac",
        rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
        _HEXADECIMAL,
    ),
    *map(
        CalendarDate.written_as,
        ("yyyy-mm-dd", "yyyy/mm/dd", "dd.mm.yyyy", "mm/dd/yyyy"),
    ),
    DayFirstDate("date", r"\d\d/\d\d/\d{4}"),
    SpelledDate.spelled_as("{month} {day}, {year}", "en"),
    SpelledDate.spelled_as("{day} {month} {year}", "en"),
    SpelledDate.spelled_as("{day}. {month} {year}", "de"),
    SpelledDate.spelled_as("{day} {month} {year}", "fr"),
    SpelledDate.spelled_as("{day} de {month} de {year}", "es"),
    Characters(
        "access_key",
        r"A[KS]IA[A-Z\d]{16}|(?:gh[pousr]_|[sr]k_live_|sk-)[A-Za-z\d]{20,128}",
        _ALPHANUMERIC,
        prefix=r"A[KS]IA|.*[_-]",
    ),
    Characters("hex_secret", f"{_HEX}{{32,128}}", _HEXADECIMAL),
)

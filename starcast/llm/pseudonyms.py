"""Format-preserving pseudonymisation of PII in free text.

Each value is mapped through a keyed permutation of all values of its PII type. Equal values therefore stay linked
across documents regardless of punctuation, distinct values stay distinct, and no lookup table is stored or
shuffled. The implementation uses only built-in Spark expressions.
"""

import hashlib
import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    locate,
    lower,
    lpad,
    make_date,
    map_from_arrays,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from starcast.llm.corpus import deduplicate_by_key
from starcast.llm.feistel import bind_once, permute
from starcast.operators.layout import repartition_if_small

DIGIT = "[0-9]"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MONTHS = "January February March April May June July August September October November December".split()
MONTH = "(?:" + "|".join([*MONTHS, *(name[:3] for name in MONTHS)]) + ")"
DATE_PATTERNS = (
    r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?",
    r"\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}",
    rf"{MONTH}\.? \d\d?,? \d{{4}}",
    rf"\d\d? {MONTH}\.?,? \d{{4}}",
)
# Dates are permuted within 200-year eras, such as 1900 to 2099; the first and last eras span only 100 years.
# Maps each possible era length in days to one of its factors.
ERA_FACTORS = {73_049: 4297, 73_048: 397, 36_525: 487, 36_524: 397}
# Matches the continuation of a number, as in a date or a decimal fraction.
NUMBER_CONTINUATION = r"[-/.]\d"
EMAIL_LOCAL_CHAR = r"[\p{L}\p{M}\p{N}._%+-]"
# A card number can appear anywhere in a run of digit groups. Stop before a group that starts a date, an address, etc.
EXTRA_CARD_GROUPS = rf"(?:(?:-| (?!{EMAIL_LOCAL_CHAR}++@))\d{{4}}(?![\p{{L}}\p{{N}}]|[/.]\d|-\d\d?-|[ -]\d{{6}}[ -]))*+"
CARD_PATTERNS = (
    r"\d{13,19}",
    rf"(?!20)[2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}{EXTRA_CARD_GROUPS}(?:[ -]\d{{1,3}}(?!{NUMBER_CONTINUATION}))?",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
)
MAX_CARD_GROUPS = 5
# In a digit string, the n-th letter of the alphabet marks the start of an n-digit card. Markers inside it are skipped.
MARKED_CARD = "|".join(
    rf"{string.ascii_lowercase[n - 1]}(?:[a-z]?\d){{{n}}}" for n in range(13, 20)
)
# SSN area numbers range from 001 to 899, excluding 666. Group numbers start at 01 and serial numbers at 0001.
UNUSED_AREA, SSN_RADICES = 666, (898, 99, 9999)
# Code point ranges: accented Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Thai, kana, Han and Hangul.
SCRIPT_RANGES = (
    (0xE0, 0x17E),
    (0x3AC, 0x3CE),
    (0x430, 0x45F),
    (0x561, 0x586),
    (0x5D0, 0x5EA),
    (0x621, 0x64A),
    (0x905, 0x939),
    (0xE01, 0xE2E),
    (0x3041, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
NAME_ALPHABETS = (string.digits, string.ascii_lowercase) + tuple(
    "".join(
        char
        for char in map(chr, range(first, last + 1))
        if char.isalpha() and char.upper().lower() == char
    )
    for first, last in SCRIPT_RANGES
)
SECRET_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)


class PiiType(NamedTuple):
    """A PII regex, its lookarounds, and a function mapping a match and key to a pseudonym (null if invalid)."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    before: str = ""
    after: str = r"(?![\p{L}\p{N}])"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace labelled secrets and ``PII_TYPES`` matches with pseudonyms, and add the count as ``n_pseudonyms``.

    All other text is unchanged, including invalid dates and addresses, and card and account numbers that fail their
    checksum. Null text stays null, and a very long text is scanned in linear time by a single task. Other columns pass
    through. A value derived from ``key`` appears in query plans, so treat event logs as being as sensitive as the key.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    # Try labelled secrets first; otherwise a secret that starts like a card or a date would only match partially.
    patterns = [
        f"({_build_secret_pattern()})",
        *(
            f"{pii_type.before}(?:{pii_type.pattern}){pii_type.after}"
            for pii_type in PII_TYPES
        ),
    ]
    pattern = r"(?<![\p{L}\p{N}])(?:" + "|".join(patterns) + ")"
    text = col("row.text")

    def pseudonymise_match(value: Column, secret_match: Column) -> Column:
        pii_pseudonym = lit(None)
        for pii_type in reversed(PII_TYPES):
            candidate = pii_type.pseudonym(value, lit(f"{key_digest}|{pii_type.name}"))
            pii_pseudonym = when(
                value.rlike(f"^(?:{pii_type.pattern})$"), candidate
            ).otherwise(pii_pseudonym)
        secret_pseudonym = _permute_characters(
            SECRET_ALPHABETS, value, lit(f"{key_digest}|secret")
        )
        return coalesce(
            pii_pseudonym, when(secret_match != "", secret_pseudonym), value
        )

    rows = repartition_if_small(deduplicate_by_key(docs)).select(
        struct("*").alias("row")
    )
    rows = rows.withColumn(
        "values", when(text.rlike("[0-9@=:]"), _matches(text, pattern))
    )
    secret_matches = when(size("values") > 0, regexp_extract_all(text, lit(pattern), 1))
    rows = rows.withColumn(
        "images", zip_with("values", secret_matches, pseudonymise_match)
    )
    n_changed = array_size(
        array_remove(zip_with("values", "images", lambda old, new: old != new), False)
    )
    new_text = when(
        n_changed > 0, _replace_matches(text, pattern, col("images"))
    ).otherwise(text)
    result = (
        col("row")
        .withField("text", new_text)
        .withField("n_pseudonyms", coalesce(n_changed, lit(0)))
    )
    return rows.select(result.alias("row")).select("row.*")


def _build_secret_pattern() -> str:
    """Build a regex matching a labelled secret up to its closing quote, or up to whitespace if unquoted.

    A password can be any value. A token, secret or named key such as ``api_key`` must contain a digit, and a value
    labelled just "key" also needs at least 16 characters. Trailing punctuation is excluded, so a secret gets the same
    pseudonym when followed by a comma.
    """
    separator = r"""["']? ?[=:] ?["']?"""

    def value_pattern(char_pattern: str) -> str:
        end_char = r"[\p{L}\p{N}_-]"
        has_digit = rf"(?=(?:(?!\d){char_pattern})*+\d)"
        conditions = {
            "pass(?:word|wd|phrase)": "",
            "token|secret|[_-]key|apikey": has_digit,
            "key": f"(?={char_pattern}{{16}}){has_digit}",
        }
        label_checks = "|".join(
            f"(?<=(?i:{label}){separator}){condition}"
            for label, condition in conditions.items()
        )
        return rf"(?>{label_checks})(?:(?:(?!{end_char}){char_pattern})*+{end_char})++"

    def quoted_pattern(quote: str) -> str:
        char_pattern = rf"(?>\\[\\{quote}]|[^{quote}\n])"
        return f"(?<={quote})(?={char_pattern}*+{quote}){value_pattern(char_pattern)}"

    unquoted_pattern = r"""(?!["'])""" + value_pattern(
        r"""(?:[^\s"']|["'](?=[\p{L}\p{N}]))"""
    )
    # The cheap lookbehind rejects most words before the expensive ones run.
    return (
        r"""(?<=[=:] ?["']?)(?:"""
        + "|".join([quoted_pattern('"'), quoted_pattern("'"), unquoted_pattern])
        + ")"
    )


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, new: concat_ws("", segment, new),
        ),
        "",
    )


def _transform_numbers(
    value: Column, pattern: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the array of matched numbers or digits, preserving the text between them."""
    return _replace_matches(
        value, pattern, bind_once(_matches(value, pattern).cast("array<int>"), func)
    )


def _permute_suffix(digits: Column, prefix_length: Column | int, key: Column) -> Column:
    suffix_length = size(digits) - prefix_length
    suffix = permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
        key,
    )
    return concat(F.slice(digits, 1, prefix_length), suffix)


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    return aggregate(
        transform(reverse(digits), luhn_term), lit(0), lambda acc, x: acc + x
    )


def _longest_valid_prefix(
    groups: Column, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the longest valid concatenation of leading groups, or null. Later groups may be unrelated text."""
    prefixes = transform(
        groups, lambda _, index: array_join(F.slice(groups, 1, index + 1), "")
    )
    return try_element_at(F.filter(prefixes, lambda prefix: is_valid(prefix)), lit(-1))


def _restore_grouping(value: Column, ungrouped: Column) -> Column:
    return _replace_matches(value, r"\w", _matches(ungrouped, r"\w"))


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Pseudonymise Luhn-valid payment card numbers, preserving the first digit and Luhn validity.

    In a run of digit groups, any group except a year from 2000 to 2099 can start a card. If two cards overlap, the
    first takes precedence.
    """

    def is_valid(number: Column) -> Column:
        return number.rlike(r"^[2-6]\d{12,18}$") & (
            _luhn_sum(_matches(number, DIGIT).cast("array<int>")) % 10 == 0
        )

    def permute_card(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), 10))

        return bind_once(
            _permute_suffix(F.slice(digits, 1, size(digits) - 1), 1, key),
            append_check_digit,
        )

    def mark_card_starts(groups: Column) -> Column:
        def prepend_marker(group: Column, index: Column) -> Column:
            n_digits = length(
                _longest_valid_prefix(
                    F.slice(groups, index + 1, MAX_CARD_GROUPS), is_valid
                )
            )
            marker = when(
                ~group.rlike(r"^20\d\d$"),
                substr(lit(string.ascii_lowercase), n_digits, lit(1)),
            )
            return concat_ws("", marker, group)

        return array_join(transform(groups, prepend_marker), "")

    def replace_cards(marked: Column) -> Column:
        cards = transform(
            _matches(marked, MARKED_CARD),
            lambda card: _matches(card, DIGIT).cast("array<int>"),
        )
        pseudonyms = transform(
            cards,
            lambda digits: array_join(permute_card(digits).cast("array<string>"), ""),
        )
        return when(
            marked.rlike("[a-z]"),
            _restore_grouping(value, _replace_matches(marked, MARKED_CARD, pseudonyms)),
        )

    return bind_once(bind_once(split(value, "[ -]"), mark_card_starts), replace_cards)


def _iban_remainder(value: Column) -> Column:
    chars = _matches(concat(substr(value, lit(5)), left(value, lit(4))), r"\w")
    digits = _matches(
        array_join(transform(chars, lambda char: conv(char, 36, 10)), ""), DIGIT
    )
    return aggregate(
        digits.cast("array<int>"), lit(0), lambda acc, digit: (10 * acc + digit) % 97
    )


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, preserving the country code and checksum validity."""

    def permute_iban(iban: Column) -> Column:
        account = _permute_characters(
            (string.digits, string.ascii_lowercase), substr(iban, lit(5)), key
        )
        zero_check_iban = concat(left(iban, lit(2)), lit("00"), account)
        return bind_once(
            zero_check_iban,
            lambda new: overlay(
                new, format_string("%02d", 98 - _iban_remainder(new)), 3
            ),
        )

    def replace_iban(iban: Column) -> Column:
        ungrouped = concat(
            permute_iban(iban), substr(array_join(groups, ""), length(iban) + 1)
        )
        return when(iban.isNotNull(), _restore_grouping(value, ungrouped))

    groups = split(value, " ")
    return bind_once(
        _longest_valid_prefix(
            groups, lambda iban: (length(iban) >= 15) & (_iban_remainder(iban) == 1)
        ),
        replace_iban,
    )


def _pseudonymise_north_american_phone(value: Column, key: Column) -> Column:
    return _transform_numbers(
        value, DIGIT, lambda digits: _permute_suffix(digits, size(digits) - 10, key)
    )


def _pseudonymise_international_phone(value: Column, key: Column) -> Column:
    return _transform_numbers(
        value, DIGIT, lambda digits: _permute_suffix(digits, 2, key)
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    area, group, serial = (
        split_part(value, lit("-"), lit(part)).cast("int") for part in (1, 2, 3)
    )
    symbols = array(area - 1 - (area > UNUSED_AREA).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNUSED_AREA).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return bind_once(permute(symbols, lit(list(SSN_RADICES)), key), format_ssn)


def _pseudonymise_ip_address(value: Column, key: Column) -> Column:
    return _transform_numbers(
        value, f"{DIGIT}+", lambda octets: permute(octets, lit([256] * 4), key)
    )


def _permute_day(day: Column, key: Column) -> Column:
    era_start = (floor((F.year(day) + 100) / 200) * 200 - 100).cast("int")
    first_day = make_date(greatest(era_start, lit(0)), lit(1), lit(1))
    n_days = (
        datediff(
            make_date(least(era_start + 199, lit(9999)), lit(12), lit(31)), first_day
        )
        + 1
    )
    factors = map_from_arrays(lit(list(ERA_FACTORS)), lit(list(ERA_FACTORS.values())))

    def permute_within_era(factor: Column) -> Column:
        offset = datediff(day, first_day)
        radices = array(floor(n_days / factor), factor)
        symbols = permute(array(floor(offset / factor), offset % factor), radices, key)
        return date_add(
            first_day,
            bind_once(symbols, lambda permuted: permuted[0] * factor + permuted[1]),
        )

    return bind_once(factors[n_days], permute_within_era)


def _pseudonymise_date(value: Column, key: Column) -> Column:
    """Pseudonymise a date. Ambiguous dates are parsed month-first if slash-separated, and day-first otherwise."""
    field_pattern = r"\d+|[A-Za-z]+"

    def pseudonymise_fields(fields: Column) -> Column:
        first, second = (fields[index].try_cast("int") for index in range(2))
        is_month_first = first.isNull() | when(
            value.contains("/"), first <= 12
        ).otherwise(second > 12)
        order = when(
            length(fields[0]) == 4, when(first.isNull(), "mdy").otherwise("ymd")
        )
        return bind_once(
            order.when(is_month_first, "mdy").otherwise("dmy"),
            partial(replace_date, fields),
        )

    def replace_date(fields: Column, order: Column) -> Column:
        year, month, day = (element_at(fields, locate(unit, order)) for unit in "ymd")
        month_from_name = array_position(
            lit([name[:3] for name in MONTHS]), left(month, lit(3))
        )
        parsed_date = concat_ws(
            "-", year, coalesce(month.try_cast("int"), month_from_name), day
        ).try_cast("date")

        def format_field(new_date: Column, field: Column, index: Column) -> Column:
            unit = substr(order, index + 1, lit(1))
            number = (
                when(unit == "y", F.year(new_date))
                .when(unit == "m", F.month(new_date))
                .otherwise(F.day(new_date))
            )
            month_name = left(
                element_at(lit(MONTHS), number),
                when(field.isin(MONTHS), 9).otherwise(3),
            )
            is_padded = (
                (unit == "y") | field.startswith("0") | ~value.rlike(r"[a-z]|\b\d\b")
            )
            digits = when(is_padded, lpad(number.cast("string"), length(field), "0"))
            return when(field.rlike("[a-z]"), month_name).otherwise(
                digits.otherwise(number.cast("string"))
            )

        def format_date(new_date: Column) -> Column:
            return _replace_matches(
                value,
                field_pattern,
                transform(
                    fields, lambda field, index: format_field(new_date, field, index)
                ),
            )

        return bind_once(
            parsed_date,
            lambda date: when(
                date.isNotNull(), bind_once(_permute_day(date, key), format_date)
            ),
        )

    return bind_once(_matches(value, field_pattern), pseudonymise_fields)


def _permute_characters(
    alphabets: tuple[str, ...], value: Column, key: Column
) -> Column:
    """Permute a string, preserving each character's alphabet and case. Characters in no alphabet are unchanged."""

    def find_alphabet(char: Column) -> Column:
        candidates = (
            when(lit(alphabet).contains(lower(char)), alphabet)
            for alphabet in alphabets
        )
        return coalesce(*candidates, lower(char))

    def replace_chars(chars: Column, char_alphabets: Column) -> Column:
        def decode_symbol(symbol: Column, index: Column) -> Column:
            old = chars[index]
            new = substr(char_alphabets[index], symbol + 1, lit(1))
            return (
                when(char_alphabets[index] == lower(old), old)
                .when(old == lower(old), new)
                .otherwise(upper(new))
            )

        symbols = zip_with(
            chars,
            char_alphabets,
            lambda char, alphabet: position(lower(char), alphabet) - 1,
        )
        return array_join(
            transform(
                permute(symbols, transform(char_alphabets, length), key), decode_symbol
            ),
            "",
        )

    return bind_once(
        _matches(value, "(?s)."),
        lambda chars: bind_once(
            transform(chars, find_alphabet), partial(replace_chars, chars)
        ),
    )


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Pseudonymise the local part and keep the domain. The same local part gets unrelated pseudonyms across domains."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws(
        "@",
        _permute_characters(
            NAME_ALPHABETS, local_part, concat_ws("|", key, lower(domain))
        ),
        domain,
    )


# Order matters: the first matching pattern takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        rf"{EMAIL_LOCAL_CHAR}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)++",
        _pseudonymise_email,
        f"(?<!{EMAIL_LOCAL_CHAR})",
    ),
    PiiType(
        "iban",
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?(?!{NUMBER_CONTINUATION})",
        _pseudonymise_iban,
    ),
    PiiType("card", "|".join(CARD_PATTERNS), _pseudonymise_card, r"(?<!\d\.)"),
    PiiType(
        "ip",
        rf"{OCTET}(?:\.{OCTET}){{3}}",
        _pseudonymise_ip_address,
        r"(?<!\d\.)",
        r"(?!\.?\d)",
    ),
    PiiType("ssn", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn),
    PiiType(
        "date", "|".join(DATE_PATTERNS), _pseudonymise_date, r"(?<!\d\.)", r"(?!\.?\d)"
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _pseudonymise_north_american_phone,
    ),
    PiiType(
        "phone", r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymise_international_phone
    ),
)

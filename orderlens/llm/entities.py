"""Detect personally identifiable information (PII) in text using Spark regular expressions.

Addresses, numbers and secrets are matched by format. A person is a known given name followed by a capitalised
word, or a title followed by a name. Once a person is detected, every occurrence of any part of that name in the same
text is a mention. So is every known given name, since it could otherwise be mistaken for that person's surrogate.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

# Pools of given names. Names in the same pool can be substituted for each other.
NamePools = Mapping[Hashable, Sequence[str]]

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES: NamePools = {
    (
        "latin",
        "female",
    ): """Alice Amanda Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma Fatima Gabriela
        Helga Isabel Jennifer Jessica Julia Laura Linda Lisa Lucía Margaret Maria Mary Monika Olivia Patricia Priya
        Sarah Sophie Susan Ursula Jane Anna""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Christopher Daniel David Edward François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Matthew Michael Miguel Paul Peter Pierre Rajesh
        Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one entity format: an identifying prefix (``lead``) that is preserved, then the ``value``."""

    kind: str
    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}{1,4}+"
_COUNTRY_CODE = r"\+(?:[17]|\d\d\d(?=[ .(-])|\d\d)[ .-]?"
_NATIONAL_NUMBER = r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
_SECRET_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"

# Card numbers. Rarer schemes must not be followed by a fifth group, or a preceding year would hide the real number.
_CARD_NUMBERS = (
    r"[4-6]\d{16,18}|4\d{12}",  # 17 to 19 or 13 digits, without separators
    r"(?:2[2-7]|[3-6]\d)\d\d(?:[ -]?\d{4}){3}",  # 16 digits, international schemes
    r"\d{4}(?:[ -]?\d{4}){3}(?![ -]\d{4}\b)",  # 16 digits, national, fuel and store cards
    r"3\d{3}[ -]?\d{6}[ -]?\d{4,5}",  # 14 or 15 digits, travel cards
)

# When two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        rf"""{_SECRET_NAME}["']? {{0,3}}(?:=|:(?= {{0,3}}(?:["']|\S{{0,64}}\d))) {{0,3}}["']?""",
        r"""[^\s"']{5,}[\p{L}\p{N}]""",
    ),
    EntityPattern("secret", "A[KS]IA", "[0-9A-Z]{16}"),
    EntityPattern("secret", "gh[pousr]_|sk_live_|sk-|xox[abp]-", r"[\w-]{20,}+"),
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern("iban", "", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"),
    EntityPattern("card", "", rf"(?=\d)(?:{'|'.join(_CARD_NUMBERS)})"),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"{_HEX}:(?:(?:{_HEX}:){{6}}{_HEX}|(?:{_HEX}:){{1,5}}(?::{_HEX}){{1,5}})",
    ),
    EntityPattern("phone", f"(?:{_COUNTRY_CODE})?", _NATIONAL_NUMBER),
    EntityPattern("phone", _COUNTRY_CODE, r"\d(?:[ .-]?\d){6,10}"),
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
_NAME_PART = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_STRUCTURED_ENTITY_PATTERN = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)


def flatten_name_pools(pools: NamePools) -> list[str]:
    """Validate and flatten the pools. Each needs at least two names, and names must be unique capitalised words."""
    names = [name for pool in pools.values() for name in pool]
    if invalid_names := [
        name for name in names if not (name.isalpha() and name.istitle())
    ]:
        raise ValueError(
            f"a given name must be one capitalised word, not {invalid_names[0]!r}"
        )
    if len(set(names)) < len(names) or min(map(len, pools.values()), default=0) < 2:
        raise ValueError(
            "every pool needs two given names or more, and no name may occur twice"
        )
    return names


def may_contain_entity(text: Column, given_names: list[str]) -> Column:
    """Return whether the text matches any entity pattern. Null text returns false."""
    return coalesce(
        text.rlike(
            f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_person_name_pattern(given_names)}){_END}"
        ),
        lit(False),
    )


def with_mentions(df: DataFrame, given_names: list[str]) -> DataFrame:
    """Split the ``text`` column into n entity ``mentions`` and the n + 1 ``gaps`` around them.

    A mention has a ``kind``, a prefix (``lead``), the raw text after the prefix (``written``) and a canonical
    ``value`` that identifies the entity, such as a number without separators or a lowercased address. The value is
    null if checksum validation fails.
    """
    person_names = array_join(
        regexp_extract_all(
            "text", lit(f"{_START}{_person_name_pattern(given_names)}{_END}"), 0
        ),
        ",",
    )
    name_parts = array_distinct(
        regexp_extract_all(regexp_replace(person_names, _TITLE, ""), lit(_NAME_PART), 0)
    )
    detected_names = nullif(array_join(sort_array(name_parts, asc=False), "|"), lit(""))
    names_pattern = concat(lit("|"), detected_names, lit("|" + "|".join(given_names)))
    with_pattern = df.withColumn(
        "pattern",
        concat_ws(
            "",
            lit(f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}"),
            names_pattern,
            lit(f"){_END}"),
        ),
    )
    parsed = transform(
        regexp_extract_all("text", col("pattern"), 0),
        lambda match: _parse_mention(match, given_names),
    )
    mentions = transform(parsed, _with_canonical_value)
    return with_pattern.withColumns(
        {"mentions": mentions, "gaps": split("text", col("pattern"))}
    ).drop("pattern")


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder of an IBAN without spaces, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""),
        lit(0),
        update_remainder,
    )


def case_when(cases: list[tuple[Column, Column]], otherwise: Column) -> Column:
    """Build a CASE expression from (condition, value) pairs."""
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], when(*cases[0])
    ).otherwise(otherwise)


def _person_name_pattern(given_names: list[str]) -> str:
    return rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_TITLE}|(?:{'|'.join(given_names)}) ){{1,4}}{_NAME_PART}"


def _parse_mention(match: Column, given_names: list[str]) -> Column:
    def build_mention(kind: Column, prefix: Column, raw_value: Column) -> Column:
        return struct(
            kind.alias("kind"), prefix.alias("lead"), raw_value.alias("written")
        )

    cases = []
    for pattern in ENTITY_PATTERNS:
        anchored_regex = rf"^({pattern.lead})({pattern.value})\z"
        prefix, raw_value = regexp_extract(match, anchored_regex, 1), regexp_extract(
            match, anchored_regex, 2
        )
        cases.append(
            (
                match.rlike(anchored_regex),
                build_mention(lit(pattern.kind), prefix, raw_value),
            )
        )
    name_kind = when(match.isin(given_names), "given_name").otherwise("family_name")
    return case_when(cases, build_mention(name_kind, lit(""), match))


def _with_canonical_value(mention: Column) -> Column:
    kind = mention["kind"]
    raw_value = mention["written"]
    stripped = regexp_replace(raw_value, "[^0-9A-Z]", "")
    value = (
        when(kind.isin("phone", "ssn"), stripped)
        .when(kind == "card", when(luhn_checksum(stripped) == 0, stripped))
        .when(kind == "iban", when(iban_remainder(stripped) == 1, stripped))
        .when(kind.isin("email", "ipv6"), lower(raw_value))
        .otherwise(raw_value)
    )
    return mention.withField("value", value)

"""Pseudonymize personal data with format-preserving surrogates, using native Spark expressions.

Each surrogate is derived from a secret key and the original value. The format is preserved, so card numbers still
pass their checksum, names keep their script and gender, and the text still reads naturally.

The mapping is one-to-one across the corpus: all mentions of an entity share a surrogate, and no two entities do.
Surrogates never collide with values found in the corpus, except for given names, which are permuted among themselves.
"""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    isnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from orderlens.frames import create_small_df, union_all
from orderlens.functions.parsing import quoted
from orderlens.llm import entities
from orderlens.llm.entities import GIVEN_NAMES, NamePools, case_when
from orderlens.llm.relational import column, packed, unpack_row
from orderlens.session import materialize

# Lowercase character classes and their replacement alphabets. All other characters are left unchanged.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouy]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áéíóúäöü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουω]", "αεηιο"),
    ("[άέήίόύώ]", "άέήίό"),
    (r"\p{IsGreek}", "βγδκλμνπρστ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלמנסרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周明华文国平"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)

# Gendered family name suffixes in Russian, Polish, Czech and Greek.
GENDERED_ENDING = r"(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|[oe]v[aá]?|sk[iya]|skaya|[οόηήαά]ς|ο[υύ]|[ηή])$"

# If no unused surrogate is found in the original format after this many attempts, each retry generates a longer one.
DRAWS_IN_FORMAT = 8

_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    *,
    text: str = "text",
    given_names: NamePools = GIVEN_NAMES,
) -> DataFrame:
    """Replace every entity mention in ``text`` with its surrogate and add the count as ``n_replaced``.

    Anyone who knows ``secret`` can test guesses of the original values. A key derived from it appears in the query
    plan, and the originals remain under ``spark.checkpoint.dir`` until the application ends, so protect both.

    Person names are detected by a title or by a match in ``given_names``, which holds one name pool per script and
    gender. Each given name is replaced from its own pool. Pass names that are common in the corpus's locale.

    Only rows with a mention are materialized and shuffled. All others, including null and empty texts, pass through
    unchanged. No key column is required, and duplicate rows are preserved.
    """
    rows = packed(docs, text=column(text))
    names = entities.flatten_name_pools(given_names)
    has_mention = entities.may_contain_entity(col("text"), names)
    without_text = col("row").withField(quoted(text), lit(""))
    affected = entities.with_mentions(rows.filter(has_mention), names)
    affected = materialize(
        affected.select(
            without_text.alias("row"),
            "mentions",
            "gaps",
            monotonically_increasing_id().alias("row_id"),
        )
    )
    mentions = affected.select(
        "row_id", posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("row_id", "place", "mention.*")
    surrogates = assign_surrogates(
        mentions.filter("value IS NOT NULL"), secret, given_names
    )

    replacement = concat("lead", coalesce(_restore_formatting(), "written"))
    edits = mentions.join(surrogates, _ENTITY_KEY, "left").groupBy("row_id")
    edits = edits.agg(
        sort_array(collect_list(struct("place", replacement.alias("text")))).alias(
            "edits"
        ),
        F.count("surrogate").alias("n_replaced"),
    )
    replaced_text = _interleave(col("gaps"), col("edits.text")).alias("text")
    rewritten = affected.join(edits, "row_id").select(
        "row", replaced_text, "n_replaced"
    )
    unchanged = rows.filter(~has_mention).withColumn("n_replaced", lit(0).cast("long"))
    return unpack_row(
        unchanged.unionByName(rewritten),
        {text: col("text"), "n_replaced": col("n_replaced")},
    )


def assign_surrogates(
    mentions: DataFrame, secret: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Each round generates one candidate per unassigned entity. A candidate is rejected if it matches an original value
    or is already assigned. If candidates collide, the entity that sorts first wins. The rest retry until all are
    assigned.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    key = hashlib.sha256(secret.encode()).digest()
    schema = "kind string, value string, surrogate string"
    name_mapping = create_small_df(
        mentions.sparkSession, _build_name_mapping(key, given_names), schema
    )
    originals = materialize(
        mentions.filter("kind != 'given_name'").select(*_ENTITY_KEY).distinct()
    )
    assigned = [name_mapping]
    pending = originals
    n_pending = originals.count()
    for attempt in count():
        reserved = union_all(
            [
                originals.selectExpr("value AS surrogate"),
                *(df.select("surrogate") for df in assigned),
            ]
        )
        candidates = materialize(_generate_candidates(pending, key, attempt))
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct(*_ENTITY_KEY)).alias("entity")
        )
        assigned.append(
            materialize(
                deduplicated.join(reserved, "surrogate", "left_anti").select(
                    "entity.*", "surrogate"
                )
            )
        )
        n_pending -= assigned[-1].count()
        if not n_pending:
            return union_all(assigned)
        pending = candidates.join(assigned[-1], _ENTITY_KEY, "left_anti")


def _build_name_mapping(key: bytes, pools: NamePools) -> list[tuple[str, str, str]]:
    """Map each given name to the next in its pool, cycling in HMAC order, so none maps to itself or is reused."""
    cycles = [
        sorted(pool, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        for pool in pools.values()
    ]
    return [
        ("given_name", name, surrogate)
        for cycle in cycles
        for name, surrogate in zip(cycle, cycle[1:] + cycle[:1])
    ]


def _generate_candidates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    kind = col("kind")
    value = col("value")
    seed = col("seed")
    extra_attempts = max(attempt + 1 - DRAWS_IN_FORMAT, 0)

    # Capture groups: preserved prefix, randomized body, preserved suffix. Check digits are excluded from all three.
    pattern = case_when(
        [
            (kind == "email", lit(r"^()(.*)(\.[^.]*)$")),
            (kind == "card", lit("^(..)(.*)().$")),
            (kind == "iban", lit("^(..)..(.*)()$")),
            (kind == "family_name", lit(f"^()(.*?)({GENDERED_ENDING}|$)")),
        ],
        lit("(?s)^()(.*)()"),
    )
    parts = pending.select(
        *_ENTITY_KEY,
        _hmac(key, concat_ws(":", kind, lit(attempt), value)).alias("seed"),
        *(
            regexp_extract_all(value, pattern, n)[0].alias(name)
            for n, name in enumerate(["head", "body", "tail"], 1)
        ),
        (kind.isin("secret", "ipv6") & value.rlike(r"^[\p{XDigit}:]+$")).alias(
            "is_hex"
        ),
    )
    padding = repeat(
        when(kind.isin("family_name", "email"), "ta").otherwise("00"), extra_attempts
    )
    parts = parts.withColumn(
        "drawn", _randomize_characters(concat("body", padding), seed, col("is_hex"))
    )
    head, randomized = col("head"), col("drawn")
    card_check_digit = (
        10 - entities.luhn_checksum(concat(head, randomized, lit("0")))
    ) % 10
    iban_check_digits = 98 - entities.iban_remainder(
        concat(head, lit("00"), randomized)
    )
    surrogate = case_when(
        [
            (kind == "card", concat(head, randomized, card_check_digit.cast("string"))),
            (
                kind == "iban",
                concat(
                    head, lpad(iban_check_digits.cast("string"), 2, "0"), randomized
                ),
            ),
            (
                kind.isin("phone", "ssn"),
                overlay(
                    randomized, _pick_character(lit("2345678"), xxhash64(seed)), 1, 1
                ),
            ),
            (
                kind == "ipv4",
                (
                    _random_ipv4(value, seed, any_width=extra_attempts > 0)
                    if extra_attempts <= DRAWS_IN_FORMAT
                    else randomized
                ),
            ),
        ],
        concat(head, randomized, "tail"),
    )
    return parts.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class and case."""

    def replace_character(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        branches = [
            (lower.rlike(pattern), lit(alphabet)) for pattern, alphabet in ALPHABETS
        ]
        alphabet = case_when(
            [(is_hex & lower.between("a", "f"), lit("abcdef")), *branches], character
        )
        return _match_case(
            character, _pick_character(alphabet, xxhash64(seed, position))
        )

    return array_join(transform(split(text, ""), replace_character), "")


def _random_ipv4(value: Column, seed: Column, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving the digit count of each octet in ``value`` unless ``any_width`` is set."""

    def replace_octet(octet: Column, position: Column) -> Column:
        range_start, range_size = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        hash_value = xxhash64(seed, position)
        return (
            pmod(hash_value, lit(256))
            if any_width
            else range_start + pmod(hash_value, range_size)
        ).cast("string")

    return array_join(transform(split(value, "[.]"), replace_octet), ".")


def _restore_formatting() -> Column:
    """Apply the separators or capitalization of the original mention (``written``) to its ``surrogate``."""
    kind = col("kind")
    original = col("written")
    characters = split("surrogate", "")
    return (
        when(isnull("surrogate"), lit(None))
        .when(
            kind.isin("phone", "ssn", "card", "iban"),
            _interleave(split(original, "[0-9A-Z]"), characters),
        )
        .when(
            kind.isin("email", "ipv6"),
            array_join(zip_with(split(original, ""), characters, _match_case), ""),
        )
        .otherwise(col("surrogate"))
    )


def _interleave(gaps: Column, values: Column) -> Column:
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def _match_case(model: Column, character: Column) -> Column:
    return when(model != F.lower(model), upper(character)).otherwise(character)


def _pick_character(alphabet: Column, hash_value: Column) -> Column:
    return substr(alphabet, pmod(hash_value, length(alphabet)).cast("int") + 1, lit(1))


def _hmac(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 hex digest. The key must be at most 64 bytes."""
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )

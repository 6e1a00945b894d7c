"""Street-address cleaning as native Spark column expressions.

A raw listing address such as ``7 Oak Ave #12 Bsmt`` is split into a street
address (``7 Oak Avenue``) and unit details (``Bsmt, #12``) in five steps:

1. ``parentheticals``: strip, collapse whitespace, move every ``(...)`` note
   to the unit parts;
2. ``unit_rules``: apply the ordered unit-annotation rules, each collecting
   all its matches as unit parts and blanking them out;
3. ``abbreviations``: expand street-type abbreviations as whole words;
4. ``tidy``: collapse spaces, trim, fix commas;
5. ``unit_details``: drop case-insensitive repeats and join the parts.

All patterns are case-insensitive and Unicode-aware (``(?iU)``), so ``\\b``,
``\\d`` and ``\\s`` treat non-ASCII letters, digits and spaces as Python does.
Each rule becomes its own projection, so the plan grows linearly with the
number of rules and the rules run inside whole-stage generated code. A match
never starts or ends with whitespace (every pattern is anchored on a word
character, ``#`` or a bracket), so parts are only stripped once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separator controls.
WS = r"[\s\x1c-\x1f]"
_FLAGS = "(?iU)"

PARENTHETICAL = r"\([^)]*\)"

# Unit-annotation rules, applied in this order. Each match becomes a unit part
# and is replaced by a space before the next rule runs.
UNIT_RULES = [
    r"\b\d+(?:st|nd|rd|th)\s+floor\b",
    r"\b\d+(?:st|nd|rd|th)\s+fl\b",
    r"\b\d+F\b",
    r"\bmain\s+floor\b",
    r"\bmain\s+fl\b",
    r"\bupper\s+floor\b",
    r"\blower\s+floor\b",
    r"\bupper\b",
    r"\blower\b",
    r"\bgdns?\s+upper\b",
    r"\bgdns?\s+lower\b",
    r"\bgardens?\s+upper\b",
    r"\bgardens?\s+lower\b",
    r"\bbsmnt\b",
    r"\bbsmt\b",
    r"\bbasement\b",
    r"\bunit\s*#?\s*[A-Za-z0-9-]+\b",
    r"\bapt\.?\s*#?\s*[A-Za-z0-9-]+\b",
    r"#\s*[A-Za-z0-9-]+",
    r"\b\d+(?:st|nd|rd|th)\s+bedroom\b",
    r"\bbedroom\s+\d+\b",
]

# Street-type abbreviations and their expansions, matched as whole words.
ABBREVIATIONS = [
    ("Gdns", "Gardens"),
    ("Gdn", "Garden"),
    ("Crt", "Court"),
    ("Ct", "Court"),
    ("Terr", "Terrace"),
    ("Ter", "Terrace"),
    ("Ave", "Avenue"),
    ("Av", "Avenue"),
    ("Rd", "Road"),
    ("St", "Street"),
    ("Dr", "Drive"),
    ("Blvd", "Boulevard"),
    ("Cres", "Crescent"),
    ("Ln", "Lane"),
    ("Pl", "Place"),
    ("Pky", "Parkway"),
    ("Hwy", "Highway"),
]


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, f"{_FLAGS}^{WS}+|{WS}+$", "")


def collapse_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"{_FLAGS}{WS}+", " ")


def _extract_all(col: Column, pattern: str) -> Column:
    return F.regexp_extract_all(col, F.lit(f"{_FLAGS}{pattern}"), 0)


def with_parentheticals(df: DataFrame, raw: str, rest: str = "rest", parts: str = "parts") -> DataFrame:
    """Step 1: normalise whitespace and move ``(...)`` notes into ``parts``.

    NULL or empty input gives ``rest = ''`` and no parts.
    """
    s = strip(collapse_whitespace(strip(F.coalesce(F.col(raw), F.lit("")))))
    df = df.withColumn("_s", s)
    return df.withColumns(
        {
            rest: F.regexp_replace("_s", PARENTHETICAL, " "),
            parts: F.regexp_extract_all("_s", F.lit(PARENTHETICAL), 0),
        }
    ).drop("_s")


def with_unit_rules(
    df: DataFrame, rest: str = "rest", parts: str = "parts", rules: list[str] | None = None
) -> DataFrame:
    """Step 2: each rule in order appends its matches to ``parts`` and blanks them in ``rest``."""
    for pattern in rules if rules is not None else UNIT_RULES:
        df = df.withColumns(
            {
                parts: F.concat(F.col(parts), _extract_all(F.col(rest), pattern)),
                rest: F.regexp_replace(F.col(rest), f"{_FLAGS}{pattern}", " "),
            }
        )
    return df


def expand_abbreviations(col: Column, mapping: list[tuple[str, str]] | None = None) -> Column:
    """Step 3: replace each whole-word abbreviation, any case, by its expansion."""
    for short, full in mapping if mapping is not None else ABBREVIATIONS:
        col = F.regexp_replace(col, f"{_FLAGS}\\b{short}\\b", full)
    return col


def tidy(col: Column) -> Column:
    """Step 4: collapse spaces, trim, drop spaces before commas, merge comma runs once."""
    col = strip(collapse_whitespace(col))
    col = F.regexp_replace(col, f"{_FLAGS}{WS}+,", ",")
    return F.regexp_replace(col, f"{_FLAGS},{WS}*,+", ",")


def dedup_parts(parts: Column) -> Column:
    """Strip parts, drop empty ones and case-insensitive repeats, keep first spelling and order."""
    kept = F.filter(F.transform(parts, strip), lambda p: p != F.lit(""))
    lowered = F.transform(kept, F.lower)
    return F.filter(kept, lambda p, i: F.array_position(lowered, F.lower(p)) == i + 1)


def unit_details(parts: Column) -> Column:
    """Step 5: the unit-details string."""
    return F.array_join(dedup_parts(parts), ", ")


def normalize(df: DataFrame, raw: str, address: str = "address", unit: str = "unit_details",
              keep_parts: str | None = None) -> DataFrame:
    """All five steps: adds ``address`` and ``unit`` (and optionally the raw parts)."""
    df = with_parentheticals(df, raw, "_rest", "_parts")
    df = with_unit_rules(df, "_rest", "_parts")
    df = df.withColumns(
        {
            address: tidy(expand_abbreviations(F.col("_rest"))),
            unit: unit_details(F.col("_parts")),
        }
    )
    if keep_parts:
        df = df.withColumn(keep_parts, dedup_parts(F.col("_parts")))
    return df.drop("_rest", "_parts")

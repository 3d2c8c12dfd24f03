"""Personal data in text: e-mail and IP addresses, payment cards, phone numbers, bank accounts and secrets.

Regular expressions propose spans, checksums confirm them, and words just before a
span adjust its score.  Everything is a Spark column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a bank account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Accounts in one piece or in groups of four, as long as their country has them.

    The length tells where an account ends when a word in capitals or a number follows.
    """
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    kinds = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, codes in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{kinds})(?![A-Za-z0-9])"


# Names to which keys, tokens and passwords are assigned, and what such a value is made of.
SECRET_NAMES = "token|secret|passw(?:or)?d|(?:api|access|private)[_ -]?key"
SECRET_CHARS = "[A-Za-z0-9_+/.=-]"


# For each kind a pattern.  A match must begin where a run of its characters begins
# (or where the last match ended), so the search never scans a long run twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _account_pattern(),
    # The short tests come first, so that few places of a text are searched backwards for a name.
    "secret": rf"(?<=[ =:\"'])(?={SECRET_CHARS}{{16}})(?<=(?i:{SECRET_NAMES})[\"' ]{{0,2}}[=:][\"' ]{{0,2}}){SECRET_CHARS}++",
}
# Whole words that make a kind more likely when they stand just before a span.
CONTEXT = {
    "email": "e?mails?|contact|write to",
    "ip": "ip|address|hosts?|servers?",
    "card": "cards?|visa|master(card)?|credit|debit|pay(ment)?",
    "phone": "(tele)?phone|tel|call|mobile|fax",
    "iban": "iban|accounts?|bank|transfer",
    "secret": "keys?|tokens?|secrets?|passwords?",
}
CONTEXT_CHARS = 40
PLAIN_SCORE, CONTEXT_SCORE = 0.7, 0.3
BLOCK = 256  # matches placed together
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALUES = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_account(value: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97.

    The country and check digits move to the end and letters count as 10 to 35.
    """
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def add(rest, letter):
        worth = F.instr(F.lit(VALUES), letter) - 1
        return (rest * F.when(worth > 9, 100).otherwise(10) + worth) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
    "card": lambda value: F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
    "iban": valid_account,
    "secret": lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs in lambdas of ``use``."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(kind: str, gaps: Column, found: Column) -> Column:
    """Matches with their places, from the texts between the matches.

    Places add up the lengths before a match: first inside blocks of matches, then over
    the blocks.  One sum over all would copy its growing list for every match.
    """
    def place(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        near = F.lower(F.right(x["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b({CONTEXT[kind]})\b")
        score = F.lit(PLAIN_SCORE) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        score.alias("score"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block(pairs, first):
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.slice(pairs, first, F.lit(BLOCK)), start, place)

    def shifted(blocks):
        start = F.array(F.lit(0).cast("long"))
        shifts = F.aggregate(blocks, start, lambda ends, b: F.concat(ends, F.array(F.element_at(ends, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(shifts, F.lit(1), F.size(blocks)), lambda b, by: F.transform(
            b["spans"], lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    blocks = _once(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: block(p, i)))
    return F.filter(_once(blocks, shifted), lambda span: CHECKS[kind](span["value"]))


def with_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[str, ...] = tuple(PATTERNS)) -> DataFrame:
    """Add the array column ``personal_data`` of kind, start, end, value and score.

    Places count code points from 0, the end exclusive, ordered by kind as listed
    and then by start.  The score is 1.0 with a fitting word among the 40 characters
    before the span, back to the last match of its kind at most, and 0.7 without; nothing is
    left out for a low score.  A null or empty text gives an empty array.  An existing column of that name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_found_{k}": F.regexp_extract_all(whole, F.lit(PATTERNS[k]), 0) for k in kinds})
    spans = {k: F.when(F.size(f"_found_{k}") > 0,
                       _spans(k, F.split(whole, PATTERNS[k], -1), F.col(f"_found_{k}"))) for k in kinds}
    joined = F.concat(*(F.coalesce(spans[k], F.array().cast(SPANS)) for k in kinds))
    return found.withColumn("personal_data", joined).drop(*(f"_found_{k}" for k in kinds))

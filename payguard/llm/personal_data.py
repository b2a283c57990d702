"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.sources.tables import read_table

#: Characters before a span in which a context word raises its score.
CONTEXT_CHARS = 40
#: Matches whose spans are gathered in one array before the arrays are joined, so that time grows with their number.
BLOCK_MATCHES = 256
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

#: Length of a bank account number (IBAN) by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO DZ GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Luhn check: from the right, every second digit counts twice, less 9 above 9; tens remain."""
    total = F.aggregate(F.split(F.reverse(_digits(match)), ""), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("by")), lambda acc, d: F.struct(
        (acc["sum"] + d.cast("int") * acc["by"] - F.when((acc["by"] == 2) & (d.cast("int") > 4), 9).otherwise(0)).alias("sum"),
        (3 - acc["by"]).alias("by")), lambda acc: acc["sum"])
    return total % 10 == 0


def _mod97(match: Column) -> Column:
    """Bank account check: country and check digits last, letters as 10 to 35, remainder 1 by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(moved, F.lit(0), lambda acc, c: F.when(
        c.between("0", "9"), acc * 10 + F.ascii(c) - 48).otherwise(acc * 100 + F.ascii(c) - 55) % 97)
    return rest == 1


def _iban_pattern() -> str:
    """Numbers of exactly their country's length, in one piece or in groups of four, so that no word after them joins in."""
    forms = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}" + (f" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "")
             for size, codes in IBAN_LENGTHS.items()]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    """A pattern, its confirmation, and the score without and with a context word before it."""

    name: str
    pattern: str
    confirmed: object
    score: float
    context: str


#: Possessive quantifiers keep long texts linear.  A match may start inside a run of its own characters
#: only where the last match ended (\G); any other start within the run would fail like the first.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.rlike(m, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")), 0.6, r"\bip\b|address|host|server"),
    # Whole runs of digits with single separators; shorter and longer runs can't be card numbers.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", _luhn, 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|tel|call|mobile"),
    Kind("iban", _iban_pattern(), _mod97, 0.9, "iban|bank|account"),
]


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind with their places, counted in code points from 0."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    span = "array<struct<kind:string,start:int,end:int,score:double>>"
    pairs = F.arrays_zip(matches.alias("match"), F.split(text, kind.pattern, -1).alias("gap"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        near = F.rlike(F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))), F.lit(kind.context))
        score = F.lit(kind.score) + F.when(near, 1 - kind.score).otherwise(0.0) / 2
        found = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")))
        kept = pair["match"].isNotNull() & kind.confirmed(pair["match"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(acc["spans"], found.cast(span))).otherwise(acc["spans"]).alias("spans"))

    def shift(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"),
                                                     s["score"].alias("score")))

    def joined(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK_MATCHES).cast("int")), lambda b: F.aggregate(
            F.slice(pairs, b * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")), lambda acc, block: F.struct(
            (acc["at"] + block["at"]).alias("at"), F.concat(acc["spans"], F.array(shift(block["spans"], acc["at"]))).alias("spans")),
            lambda acc: F.flatten(acc["spans"]))

    none = F.array().cast(span)
    # The outer array of one element lets all blocks share one search through the text.
    return F.when(F.size(matches) > 0, F.transform(F.array(pairs), joined)[0]).otherwise(none)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of e-mail and IP addresses, card, phone and bank account numbers in every text.

    Returns one row per input row: doc_id and `found`, an array of (kind, start, end, score) by kind
    in that order, then start; ends are exclusive, places count code points.  The score lies between
    0 and 1 and is higher after words that announce such data.  Null texts hold nothing.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.select("doc_id", F.concat(*[_spans(F.col("text"), kind) for kind in KINDS]).alias("found"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole `documents` table: counts, a digest of the four common kinds, all spans."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    name = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("found", name), ",").alias("spans"), count("iban"), "found")

"""Personal data in texts, found from anchors and expanded by small local parsers.

One Aho-Corasick pass over a text stops at characters and cues that personal data can't lack: at-signs, plus
signs, digits, address schemes and words like IBAN. From there a parser for each kind finds the boundaries to
both sides and validates what lies between. Text without anchors costs nothing else, and every parser moves on
past what it has read, so the time stays in proportion to the text.

Kinds: ``email``, ``ip``, ``card`` (payment cards, Luhn-checked), ``phone`` (international form), ``account``
(numbers after an account cue, and IBANs with their check digits) and ``login`` (user names in web addresses).
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import in_small_batches
from fieldbook.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
ACCOUNT_CUES = ("account", "acct", "konto", "cuenta", "compte")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
NUMBER = re.compile(r"[0-9]+")
DIGIT_CHAIN = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?: ?(?:(?i:number|no\.?|nr\.?)|#|:|=) ?:? ?| )([0-9](?:[ -]?[0-9]){5,33})(?![0-9])")
# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
# An IBAN ends at its country's length; one of a country that isn't listed ends with its last group.
IBAN = re.compile(r"(?: ?: ?| )((?:%s|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))(?![A-Za-z0-9])" % "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])" for length, countries in IBAN_LENGTHS.items()))
LOGIN = re.compile(r"([A-Za-z0-9._%+-]+)(?::[^\s/@]*)?@[A-Za-z0-9-]")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, with the kind of parser that each one starts."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for word, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        automaton.add_word(word, (parser, len(word)))
    for cue, parser in (("iban", "iban"), *((c, "account") for c in ACCOUNT_CUES)):
        for word in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(word, (parser, len(word)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text: by kind as in KINDS, then by start; ends are exclusive.

    Spans of one kind don't overlap; the leftmost counts. A candidate that fails validation is passed over whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    after_email = after_number = after_ip = after_card = after_phone = after_account = 0
    for last, (parser, size) in anchors().iter(text):
        at, end = last - size + 1, last + 1
        if parser == "digit":
            if at >= after_card:
                if match := DIGIT_CHAIN.match(text, at):
                    after_card = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        found["card"].append(match.span())
            if at >= after_ip and at >= after_number:
                if match := FOUR_NUMBERS.match(text, at):
                    after_ip = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.groups()):
                        found["ip"].append(match.span())
                else:
                    after_number = NUMBER.match(text, at).end()
        elif parser == "email":
            before = text[after_email:at]
            start = after_email + len(before.rstrip(LOCAL_PART))
            after_email = end
            if start < at and (match := DOMAIN.match(text, end)):
                found["email"].append((start, match.end()))
                after_email = match.end()
        elif parser == "phone":
            if at >= after_phone and (match := PHONE.match(text, at)):
                after_phone = match.end()
                if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
        elif parser == "login":
            if match := LOGIN.match(text, end):
                found["login"].append(match.span(1))
        elif at >= after_account:
            match = (IBAN if parser == "iban" else ACCOUNT).match(text, end)
            if match and (parser == "account" or is_iban(match[1])):
                found["account"].append(match.span(1))
                after_account = match.end()
    return [(kind, a, b) for kind, spans in found.items() for a, b in spans]


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the spans of each whole text, in code points, as an array of (kind, start, end); null texts have none."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return in_small_batches(docs).withColumn(into, spans(text))


def masked(text: str) -> str:
    """The text with personal data replaced by its kind in brackets; of overlapping spans the first and longest names it."""
    pieces, done = [], 0
    for kind, start, end in sorted(personal_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in each whole text; null texts stay null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t.as_py() and masked(t.as_py()) for t in texts], pa.string())

    return in_small_batches(docs).withColumn(text, mask(text))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind in every document, a digest of the four base kinds' spans, and all spans."""
    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), into="found").drop("text")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
